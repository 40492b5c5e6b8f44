"""Toxicity scoring based on the likelihood ratio of a toxic and a non-toxic language model.

Both are Kneser-Ney models with shared backoff counts (see `kneser_ney`). The per-word
log-likelihood ratio is calibrated to a probability with logistic regression.

Toxic and non-toxic texts differ in only a few words, and noise from the remaining words would
dominate that signal. The vocabulary is therefore limited to words whose frequency differs
significantly between the classes. Any other word falls back to its stem if the stem is significant,
and otherwise to a single neutral token, whose spelling is equally likely in both models and
cancels out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    least,
    log,
    when,
    xxhash64,
)

from tailrace.llm.arrays import SortedKeyIndex, RaggedArray
from tailrace.llm.frames import select_texts_by_id, with_struct_fields
from tailrace.llm.kneser_ney import MAX_ORDER, TOKEN_BITS, ClassModels
from tailrace.llm.tasks import Columns, as_bytes, map_pieces, share, make_text_udf
from tailrace.llm.words import Words, hash_shingles
from tailrace.plans.skew import bloom_prefilter
from tailrace.sources.folders import Folder, new_scratch_folder

# Stem lengths in bytes, most specific first. None means the whole word.
STEM_LENGTHS = (None, 7, 5)
_NEAR_COPY_SHINGLE = 5
_MIN_TESTABLE_COUNT = 4
_COUNTS_SCHEMA = "key long, toxic long, ordinary long"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        order: N-gram order.
        sample_documents: Maximum number of training documents per class.
        min_ratio: Minimum frequency ratio between the classes for a token to be selected.
        max_tokens: Maximum vocabulary size. Together with `max_ngrams` (per class), it bounds the
            size of the broadcast model.
    """

    order: int = 3
    sample_documents: int = 20_000
    min_ratio: float = 4.0
    max_tokens: int = 100_000
    max_ngrams: int = 500_000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER or not 0 <= self.max_tokens < 2**TOKEN_BITS:
            raise ValueError(f"invalid settings: {self}")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: hashed vocabulary, per-class language models and calibration parameters."""

    tokens: SortedKeyIndex
    order: int
    classes: ClassModels
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the following columns, without a shuffle.

        - `log_ratio`: toxic minus non-toxic log-likelihood (natural log), per word.
        - `score`: the probability, from 0 to 1, that the text is toxic.

        Both are 0 if the text is null or has no words. Scoring is deterministic, ignores case and
        punctuation, and never truncates the text.
        """
        model = share(docs.sparkSession, self)
        fields = "log_ratio double, score double"
        score_udf = make_text_udf(
            docs.sparkSession, lambda texts: model.value._score(texts), fields
        )
        return with_struct_fields(docs, score_udf(col(text_column).cast("string")))

    def _score(self, texts: list[bytes]) -> Columns:
        ngrams = _extract_ngrams(texts, self.tokens, self.order)
        non_neutral = ngrams.keep(ngrams.values != 0)
        keys = np.append(non_neutral.values, 0)
        ratios = np.log(
            self.classes.probabilities(1, keys) / self.classes.probabilities(0, keys)
        )
        total = RaggedArray(ratios[:-1], non_neutral.bounds).reduce() + ratios[-1] * (
            ngrams.sizes - non_neutral.sizes
        )
        log_ratio = total / ngrams.sizes.clip(1)
        score = _sigmoid(self.slope * log_ratio + self.intercept) * (ngrams.sizes > 0)
        return {"log_ratio": log_ratio, "score": score}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents labelled 1 or 0 in `labels`.

    Both DataFrames must have the integer `id_column`. Null ids, null labels and texts without words
    are ignored. An id with conflicting labels is treated as toxic, and an id with several texts
    uses the maximum. Exact duplicates and most near-duplicates count once. If a class is missing or
    no word is discriminative, every text scores roughly the fraction of toxic documents, or 0 if
    there are no training documents.
    """
    doc_labels = (
        labels.select(
            col(id_column).cast("long").alias("id"), col(label_column).alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max(col("label").cast("boolean").cast("int")).alias("label"))
    )
    with new_scratch_folder(docs.sparkSession, "toxicity").draft() as scratch:
        sample = _sample_training_texts(
            select_texts_by_id(docs, id_column, text_column),
            doc_labels,
            config,
            scratch,
        )
        tokens = _select_significant_tokens(sample, config, scratch)
        ngram_counts = _count_ngrams(sample, tokens, config, scratch)
        class_models = ClassModels(ngram_counts, config.order, len(tokens.keys) + 1)
        model = ToxicityModel(tokens, config.order, class_models)
        ratios = model.score(sample).select("log_ratio", "label").toArrow()
    ratios = ratios.sort_by([("log_ratio", "ascending"), ("label", "ascending")])
    slope, intercept = _fit_logistic(*(column.to_numpy() for column in ratios.columns))
    return replace(model, slope=slope, intercept=intercept)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig, scratch: Folder
) -> DataFrame:
    """Sample (`label`, `text`) rows per class by MinHash, which removes most near-duplicates."""

    def compute_minhash(batch: pa.RecordBatch) -> Columns:
        hashes = hash_shingles(
            Words.folded(as_bytes(batch["text"])).hashes(), _NEAR_COPY_SHINGLE
        )
        min_hashes = hashes.reduce(np.minimum).view(np.int64)
        has_words = hashes.sizes > 0
        return {"id": batch["id"].filter(has_words), "least": min_hashes[has_words]}

    labels = (scratch / "marks").save(labels)
    candidates = map_pieces(
        bloom_prefilter(texts, labels, ["id"]), compute_minhash, "id long, least long"
    ).join(labels, "id")
    candidates = candidates.groupBy("label", xxhash64("least").alias("draw")).agg(
        F.min("id").alias("id")
    )
    candidates = (scratch / "drawn").save(candidates)
    non_toxic, toxic = (
        candidates.filter(col("label") == label)
        .orderBy("draw")
        .limit(config.sample_documents)
        for label in (0, 1)
    )
    sampled_ids = non_toxic.union(toxic)
    return (scratch / "sample").save(
        texts.join(broadcast(sampled_ids), "id").select("label", "text")
    )


def _select_significant_tokens(
    sample: DataFrame, config: TrainingConfig, scratch: Folder
) -> SortedKeyIndex:
    """Select the words and stems that pass a G-test corrected for multiple comparisons.

    A word counts once per document, and a stem once for each such word. The many very rare forms
    are excluded from testing, which keeps the correction less strict for the rest.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        forms = _hash_word_forms(as_bytes(batch["text"]))
        doc_word_keys = forms[0].values + forms[0].spread(np.arange(len(batch)))
        is_first = np.zeros(len(doc_word_keys), bool)
        is_first[np.unique(doc_word_keys, return_index=True)[1]] = True
        return _count_by_label(
            [form.keep(is_first) for form in forms], batch["label"].to_numpy()
        )

    counts = (scratch / "forms").save(
        _summed(map_pieces(sample, count_batch, _COUNTS_SCHEMA))
    )
    toxic = col("toxic")
    non_toxic = col("ordinary")
    total_toxic, total_non_toxic, n_forms = counts.agg(
        F.sum(toxic),
        F.sum(non_toxic),
        count_if(toxic + non_toxic >= _MIN_TESTABLE_COUNT),
    ).first()
    if not total_toxic or not total_non_toxic:
        return SortedKeyIndex(np.array([], np.int64))

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (toxic + non_toxic) * (class_total / (total_toxic + total_non_toxic))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    rates = (toxic / total_toxic, non_toxic / total_non_toxic)
    significant = (
        counts.filter(toxic + non_toxic >= _MIN_TESTABLE_COUNT)
        .filter(greatest(*rates) >= config.min_ratio * least(*rates))
        .withColumn(
            "surprise",
            g_test_term(toxic, total_toxic) + g_test_term(non_toxic, total_non_toxic),
        )
        .filter(col("surprise") > math.log(n_forms + 1))
        .orderBy(desc("surprise"), "key")
        .limit(config.max_tokens)
    )
    return SortedKeyIndex(np.sort(significant.toArrow()["key"].to_numpy()))


def _count_ngrams(
    sample: DataFrame, tokens: SortedKeyIndex, config: TrainingConfig, scratch: Folder
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the most frequent n-grams and their counts for each class, non-toxic first."""
    broadcast_tokens = share(sample.sparkSession, tokens)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ngrams = _extract_ngrams(
            as_bytes(batch["text"]), broadcast_tokens.value, config.order
        )
        return _count_by_label([ngrams], batch["label"].to_numpy())

    counts = (scratch / "ngrams").save(
        _summed(map_pieces(sample, count_batch, _COUNTS_SCHEMA))
    )
    class_counts = []
    for name in ("ordinary", "toxic"):
        top = (
            counts.filter(col(name) > 0)
            .orderBy(desc(name), "key")
            .limit(config.max_ngrams)
        )
        table = top.toArrow().sort_by("key")
        class_counts.append((table["key"].to_numpy(), table[name].to_numpy()))
    return class_counts


def _count_by_label(keys: list[RaggedArray], labels: np.ndarray) -> Columns:
    toxic = np.concatenate([arr.spread(labels) for arr in keys])
    occurrences = pa.table(
        {"key": np.concatenate([arr.values for arr in keys]), "toxic": toxic}
    )
    counts = occurrences.group_by("key", use_threads=False).aggregate(
        [("toxic", "sum"), ("toxic", "count")]
    )
    key, n_toxic, n_total = (
        counts[name].to_numpy() for name in ("key", "toxic_sum", "toxic_count")
    )
    return {"key": key, "toxic": n_toxic, "ordinary": n_total - n_toxic}


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    )


def _hash_word_forms(texts: list[bytes]) -> list[RaggedArray]:
    """Hash the words at each of the `STEM_LENGTHS`, salting stems to differ from whole words."""
    words = Words.folded(texts)
    return [
        RaggedArray(
            words.hashes(stem_length).values.view(np.int64) ^ (stem_length or 0),
            words.bounds,
        )
        for stem_length in STEM_LENGTHS
    ]


def _extract_ngrams(
    texts: list[bytes], tokens: SortedKeyIndex, order: int
) -> RaggedArray:
    """Return the n-gram ending at each word. Texts are left-padded with the neutral token, 0."""
    forms = _hash_word_forms(texts)
    token_ids = np.zeros(len(forms[0].values), np.int64)
    for form in forms:
        token_ids = np.where(token_ids > 0, token_ids, tokens.find(form.values) + 1)
    text_starts = forms[0].bounds[:-1][forms[0].sizes > 0]
    ngrams = token_ids
    for _ in range(order - 1):
        context = np.roll(ngrams, 1)
        context[text_starts] = 0
        ngrams = context << TOKEN_BITS | token_ids
    return RaggedArray(ngrams, forms[0].bounds)


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept with Platt scaling. Label smoothing keeps both finite."""
    if not len(labels):
        return 0.0, -math.inf
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.column_stack([values, np.ones(len(values))])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        new_weights = min((weights + step / 4**n for n in range(5)), key=loss)
        if loss(new_weights) > loss(weights) - 1e-6:
            break
        weights = new_weights
    return float(weights[0]), float(weights[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
