"""Detect license statements with ordered signature rules, using only built-in Spark functions.

Each text is tokenized once into words: runs of letters, digits and non-ASCII characters, with A-Z
lowercased. Rules are prefiltered by keyword, so texts with no keywords skip pattern matching. Each
word is then prefixed with its index, so a match's span can be parsed from the matched text.

When spans overlap, the higher priority takes precedence. At equal priority, a match contained in
another is suppressed. If the spans are identical, the later rule's match is suppressed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    ltrim,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tailrace.llm.frames import ascii_lower, let, with_struct_fields
from tailrace.llm.license_rules import RULES, Signature

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = (
    "struct<number int, label string, keyword string, regex string, priority int>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Signature] = RULES, text_column: str = "text"
) -> DataFrame:
    """Detect licenses in each document, without a shuffle.

    Adds the following columns, replacing any with the same name:

    - `n_words`: the number of words.
    - `detections`: all matches in text order, each with `first_word` and `last_word` (zero-based),
      `rule` (its index in `rules`), `label`, `priority` and a `suppressed` flag.
    - `licenses`: the sorted, distinct labels of the unsuppressed matches.
    - `confidence`: a score from 0 to 1. Each label in `licenses` counts as independent evidence,
      with its highest priority as its probability in percent (noisy-OR).

    Null or empty texts have no words, no matches and confidence 0. Rows are scanned independently,
    and texts are never truncated.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    words = regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)

    def scan_words(words: Column) -> Column:
        detections = let(_find_matches(words, rules), _resolve_overlaps)
        return let(
            detections, lambda detections: _summarise_detections(words, detections)
        )

    return with_struct_fields(docs, let(words, scan_words))


def _find_matches(words: Column, rules: Sequence[Signature]) -> Column:
    """Return all matches of the rules whose keyword is in `words`, in text order."""
    compiled_rules = [
        {
            **rule._asdict(),
            "number": index,
            "regex": _to_numbered_word_regex(rule.pattern),
        }
        for index, rule in enumerate(rules)
    ]
    rule_array = _nested_literal(compiled_rules, f"array<{_RULE_SCHEMA}>")
    keywords = _nested_literal(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )

    def apply_rule(rule: Column, numbered_text: Column) -> Column:
        def parse_match(match: Column) -> Column:
            first = ltrim(match)
            last = substring_index(match, " ", -1)
            return struct(
                substring_index(first, ":", 1).cast("long").alias("first_word"),
                substring_index(last, ":", 1).cast("long").alias("last_word"),
                rule["number"].alias("rule"),
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
            )

        return transform(
            regexp_extract_all(numbered_text, rule["regex"], 0), parse_match
        )

    def apply_candidate_rules(found_keywords: Column) -> Column:
        candidates = F.filter(
            rule_array, lambda rule: array_contains(found_keywords, rule["keyword"])
        )
        numbered_text = array_join(
            transform(
                words,
                lambda word, i: concat(lit(" "), i.cast("string"), lit(":"), word),
            ),
            "",
        )
        matches = let(
            numbered_text,
            lambda text: transform(candidates, lambda rule: apply_rule(rule, text)),
        )
        return when(size(found_keywords) > 0, sort_array(flatten(matches))).otherwise(
            array()
        )

    return let(array_intersect(words, keywords), apply_candidate_rules)


def _resolve_overlaps(matches: Column) -> Column:
    """Flag each match as `suppressed` if an overlapping match takes precedence.

    A rule has at most one match per start position, which bounds the distance between overlapping
    matches in the array. This keeps the cost linear in the number of matches.
    """
    max_span = array_max(
        transform(matches, lambda m: m["last_word"] - m["first_word"] + 1)
    )
    radius = coalesce(max_span * size(array_distinct(matches["rule"])), lit(0)).cast(
        "int"
    )

    def flag_suppressed(match: Column, i: Column, radius: Column) -> Column:
        nearby = F.slice(matches, greatest(i - radius, lit(0)) + 1, 2 * radius + 1)
        return match.withField(
            "suppressed", exists(nearby, lambda other: _takes_precedence(other, match))
        )

    return let(
        radius,
        lambda radius: transform(
            matches, lambda match, i: flag_suppressed(match, i, radius)
        ),
    )


def _takes_precedence(left: Column, right: Column) -> Column:
    def tiebreak_key(match: Column) -> Column:
        return array(match["last_word"] - match["first_word"], -match["rule"])

    overlaps = (left["first_word"] <= right["last_word"]) & (
        right["first_word"] <= left["last_word"]
    )
    contains = (left["first_word"] <= right["first_word"]) & (
        right["last_word"] <= left["last_word"]
    )
    return when(
        left["priority"] == right["priority"],
        contains & (tiebreak_key(left) > tiebreak_key(right)),
    ).otherwise(overlaps & (left["priority"] > right["priority"]))


def _summarise_detections(words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    labels = sort_array(array_distinct(unsuppressed["label"]))

    def multiply_error_probability(acc: Column, label: Column) -> Column:
        label_detections = F.filter(
            unsuppressed, lambda detection: detection["label"] == label
        )
        return acc * (1 - array_max(label_detections["priority"]) / 100)

    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        labels.alias("licenses"),
        (1 - aggregate(labels, lit(1.0), multiply_error_probability)).alias(
            "confidence"
        ),
    )


def _to_numbered_word_regex(pattern: str) -> str:
    """Convert a rule pattern to a regex that matches whole words prefixed with `<index>:`."""
    return f" (?:{pattern})".replace(" ", r"(?: \d+:)") + r"(?![^ ])"


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal as a single node in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)
