"""Predefined jobs that apply each corpus operator to a directory of Parquet tables.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `benchmark` | `item_id`, `text` |
| `labels` | `doc_id`, `toxic` |
| `pages` | `page_id`, `url` |
| `embeddings` | `vec_id`, `embedding` |

Jobs that train a model hold out documents by the CRC-32 of their id and flag them in the result for
evaluation. `sql/` contains DuckDB reference queries for the exact parts of some results.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    size,
    sort_array,
)

from tailrace.llm.bit_slices import BitSlicedIndex
from tailrace.llm.decontamination import find_leaks
from tailrace.llm.frames import word_count
from tailrace.llm.jaccard import find_jaccard_components
from tailrace.llm.language import fit_languages
from tailrace.llm.lattice import Vocabulary
from tailrace.llm.license_rules import RULES, Signature
from tailrace.llm.licenses import scan_licenses
from tailrace.llm.likelihood import count_words, fit_vocabulary, score_likelihood
from tailrace.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tailrace.llm.passages import remove_passages, find_repeated_passages
from tailrace.llm.toxicity import fit_toxicity
from tailrace.llm.urls import ALLOW, BLOCK, Rule, fit_url_model, apply_url_rules
from tailrace.sources.folders import new_scratch_folder

VOCABULARY_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.3
TRAINING_MIX = MixConfig(round_robin_weights([3, 1, 2]), total_share=1.5, max_copies=2)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# License families that the report counts at every mention, even inside a more specific match.
BASE_LICENSES = (
    Signature("gpl", "gnu", "gnu general public license"),
    Signature("apache", "apache", "apache license"),
    Signature("cc-by", "cc", "cc by"),
    Signature("mit", "license", "mit license"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, listing matched items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing passages of 50 words or more that occur in an earlier one."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_passages(docs, find_repeated_passages(docs))
    return deduplicated.select("doc_id", "has_repeat", "n_removed", "passages", "text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    predictions = fit_languages(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "phrase_bytes"
    )


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its subword lattice and by word counts, training on 6/7 of them.

    The vocabulary is loaded from `VOCABULARY_FILE` in the `$TOKENIZER_DIR` directory.
    """
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_sentencepiece(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    counts = count_words(docs.filter(~_is_held_out(7)))
    return score_likelihood(docs, fit_vocabulary(vocabulary, counts), counts).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "score_per_token",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by `URL_RULES`, falling back to a tree model trained on them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = fit_url_model(apply_url_rules(pages, URL_RULES)).judge(
        pages, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licenses and the positions where it mentions `BASE_LICENSES`."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), (*BASE_LICENSES, *RULES)
    )
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_LICENSES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to `TRAINING_MIX`."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    mix_plan = plan_mix(
        new_scratch_folder(spark, "sizes").save(sizes), TRAINING_MIX, col("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training on three quarters of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit_toxicity(docs, labels.filter(~_is_held_out(4))).score(docs)
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(4).alias("held_out"), "score", predicted, "log_ratio"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, find the five others with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return BitSlicedIndex.build(vectors, scale=256).top_k(queries, 5, skip_own_id=True)


JOBS = (
    near_duplicates,
    repeated_passages,
    benchmark_leaks,
    languages,
    likelihoods,
    toxicity_scores,
    url_verdicts,
    license_report,
    source_mix,
    nearest_vectors,
)


def _is_held_out(n_folds: int) -> Column:
    """Flag one of `n_folds` folds as held out. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
