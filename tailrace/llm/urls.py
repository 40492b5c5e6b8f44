"""Rule-based URL filtering, falling back to gradient-boosted trees on lexical features.

Both training and inference use only Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tailrace.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from tailrace.llm.frames import (
    ascii_lower,
    let,
    get_unused_column_name,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
# Pseudocount for smoothing each suffix's block rate towards the overall rate.
PRIOR_URLS = 5
MASK_ONE_IN = 4
MAX_SUFFIX_LENGTH = 255

_SITE_SUFFIX_KINDS = ("top_level", "domain", "section")

SuffixStats = dict[str, dict[str, tuple[float, float]]]


class Rule(NamedTuple):
    """An allow or block rule matching a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add or replace the columns `host`, `path`, and the matching `rule` and its `verdict`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lower-cased, and the path
    continues up to a `?` or `#`. Both are empty if the URL is null or has no `://`. The longest
    matching rule applies, with ties going to the earlier rule. If none matches, `rule` and
    `verdict` are null.
    """
    return with_struct_fields(pages, _match_rules(col(url_column), rules))


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier: boosted trees on lexical features, plus suffix statistics for lookups.

    `suffixes` maps each suffix kind to the (block rate, fraction of URLs) of its frequent values.
    """

    block_rate: float
    suffixes: SuffixStats
    trees: BoostedTrees

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        url_column: str = "url",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add the `apply_url_rules` columns and `score`, the predicted block probability.

        If no rule matches, `verdict` is block when the score exceeds `threshold` and allow
        otherwise. Rows are classified independently, with no length limit and no shuffle. A null
        URL is treated as an empty string. Existing columns with the same names are replaced.
        """
        url = col(url_column)
        result_column = get_unused_column_name(pages, "result")
        inputs = pages.select(
            struct("*").alias("page"),
            _match_rules(url, rules).alias("ruled"),
            _extract_features(url, self.block_rate, self.suffixes, lit(False)).alias(
                "features"
            ),
        )
        scored = inputs.select("page", "ruled", "features.*").withColumn(
            "score", self.trees.probability()
        )
        predicted = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
        result = col("ruled").withField("verdict", coalesce("ruled.verdict", predicted))
        result = scored.select(
            "page.*", result.withField("score", col("score")).alias(result_column)
        )
        return with_struct_fields(result, col(result_column)).drop(result_column)


def fit_url_model(
    labelled: DataFrame,
    url_column: str = "url",
    verdict_column: str = "verdict",
    boosting: BoostingConfig = BoostingConfig(),
    max_suffixes: int = 300,
) -> UrlModel:
    """Train a model on all rows labelled allow or block, without deduplicating them.

    The `max_suffixes` most frequent suffixes are target-encoded, and the rest fall back to the
    overall block rate. Site-level statistics are masked for a subset of URLs so that the trees
    generalise to unseen sites. With no labelled rows, every URL scores 0.5 and is allowed.
    """
    urls = labelled.filter(col(verdict_column).isin(ALLOW, BLOCK)).select(
        col(url_column).alias("url"), (col(verdict_column) == BLOCK).alias("blocked")
    )
    total, total_blocked = urls.agg(F.count("*"), count_if("blocked")).first()
    block_rate = total_blocked / max(total, 1)
    suffix_columns = _extract_suffixes(_parse_url(col("url")))
    suffix_map = create_map(
        *(part for kind, value in suffix_columns.items() for part in (lit(kind), value))
    )
    suffix_counts = (
        urls.select(explode(suffix_map), "blocked")
        .filter(F.length("value") <= MAX_SUFFIX_LENGTH)
        .groupBy("key", "value")
        .agg(F.count("*").alias("n"), count_if("blocked"))
        .orderBy(desc("n"), "key", "value")
    )
    suffixes: SuffixStats = {kind: {} for kind in suffix_columns}
    for kind, suffix, n, n_blocked in suffix_counts.take(max_suffixes):
        rate = (n_blocked + PRIOR_URLS * block_rate) / (n + PRIOR_URLS)
        suffixes[kind][suffix] = (rate, n / total)
    mask_site_stats = pmod(xxhash64("url"), lit(MASK_ONE_IN)) == 0
    features = _extract_features(
        col("url"), block_rate, suffixes, mask_site_stats
    ).alias("features")
    train_df = urls.select(features, "blocked").select("features.*", "blocked")
    return UrlModel(
        block_rate,
        suffixes,
        fit_trees(train_df, train_df.columns[:-1], "blocked", boosting),
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    length = F.length(text)

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(replace(text, character)) / length
        return acc - let(frequency, lambda p: coalesce(p * log2(p), lit(0.0)))

    characters = array_distinct(split(text, ""))
    return when(
        length > 0, aggregate(characters, lit(0.0), add_entropy_term)
    ).otherwise(0.0)


def _parse_url(url: Column) -> Column:
    url = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(url.alias("url"), ascii_lower(host).alias("host"), path.alias("path"))


def _match_rules(url: Column, rules: Sequence[Rule]) -> Column:
    def find_longest_match(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]
        matches = [
            when(
                concat(lit("."), host).endswith(f".{rule.host}")
                & path.startswith(rule.path),
                array(lit(rule.host + rule.path), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        return let(
            coalesce(*matches, lit(None).cast("array<string>")),
            lambda best_match: struct(
                host.alias("host"),
                path.alias("path"),
                best_match[0].alias("rule"),
                best_match[1].alias("verdict"),
            ),
        )

    return let(_parse_url(url), find_longest_match)


def _extract_suffixes(parts: Column) -> dict[str, Column]:
    """Extract the TLD, domain, file extension and first path segment (alone and with the TLD)."""
    top_level = substring_index(parts["host"], ".", -1)
    first_segment, file_name = (
        substring_index(parts["path"], "/", count) for count in (2, -1)
    )
    return {
        "top_level": top_level,
        "domain": substring_index(parts["host"], ".", -2),
        "extension": ascii_lower(regexp_extract(file_name, r"\.(\w{1,8})$", 1)),
        "folder": first_segment,
        "section": concat(top_level, first_segment),
    }


def _extract_features(
    url: Column, block_rate: float, suffixes: SuffixStats, mask_site_stats: Column
) -> Column:
    def build_features(parts: Column) -> Column:
        url = parts["url"]
        host = parts["host"]
        path = parts["path"]
        query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
        digit_count = regexp_count(url, lit("[0-9]"))
        features = {
            "length": F.length(url),
            "host_length": F.length(host),
            "host_depth": regexp_count(host, lit("[^.]+")),
            "path_depth": regexp_count(path, lit("[^/]+")),
            "digit_ratio": digit_count / greatest(F.length(url), lit(1)),
            "entropy": entropy(url),
            "parameters": regexp_count(query, lit("[^&]+")),
        }
        for kind, suffix in _extract_suffixes(parts).items():
            stats = suffixes[kind]
            index = array_position(lit(list(stats)).cast("array<string>"), suffix)
            if kind in _SITE_SUFFIX_KINDS:
                index = when(mask_site_stats, 0).otherwise(index)
            rates, frequencies = zip((block_rate, 0.0), *stats.values(), strict=True)
            features[f"{kind}_block_rate"] = lit(list(rates))[index]
            features[f"{kind}_share"] = lit(list(frequencies))[index]
        return struct(*(value.alias(name) for name, value in features.items()))

    return let(_parse_url(url), build_features)
