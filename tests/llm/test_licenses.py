"""Tests for license detection against a brute-force scan of every text with every rule."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailrace.llm.license_rules import RULES, Signature
from tailrace.llm.licenses import scan_licenses
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import plan

# The statements are made up for this test.
LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "CC BY-NC-SA 4.0, and the code has the MIT\nLicense": ["cc-by-nc-sa", "mit"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-Share Alike": ["cc-by-nc-sa"],
    "© 2001. Tous droits réservés.": ["all-rights-reserved"],
    "Permit license plates, émit license, bcc by mail, Apache licenses": [],
}


def generate_matching_texts(pattern: str) -> list[str]:
    """Generate a few distinct texts that match `pattern`."""
    samples = set()

    @settings(max_examples=4, derandomize=True, database=None, deadline=None)
    @given(
        st.from_regex(pattern.replace(r"\S+", "w").replace(r"\d", "4"), fullmatch=True)
    )
    def collect_sample(sample):
        samples.add(sample)

    collect_sample()
    return sorted(samples)


def every_rule(text: str) -> list[tuple]:
    matches = []
    for rule_id, rule in enumerate(RULES):
        for match in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", text):
            first = text.count(" ", 0, match.start())
            matches.append(
                (first, first + match[0].count(" "), rule_id, rule.label, rule.priority)
            )

    def is_suppressed(first, last, rule_id, _, priority):
        return any(
            (p > priority and a <= last and first <= b)
            or (
                p == priority
                and a <= first
                and last <= b
                and (b - a, -n) > (last - first, -rule_id)
            )
            for a, b, n, _, p in matches
        )

    return [(*match, is_suppressed(*match)) for match in sorted(matches)]


def test_keyword_prefilter_misses_no_matches_and_overlaps_are_resolved(small):
    rng = random.Random(1)
    samples = [
        sample for rule in RULES for sample in generate_matching_texts(rule.pattern)
    ]
    texts = samples + [" ".join(rng.choices(samples, k=6)) for _ in range(60)]
    actual = scan_licenses(documents(small, enumerate(texts))).collect()
    assert [row.detections for row in actual] == list(map(every_rule, texts))
    assert {match.rule for row in actual for match in row.detections} == set(
        range(len(RULES))
    )
    assert len(set(RULES)) == len(RULES) > 250


def test_assigns_most_specific_license_label(small):
    scanned_df = scan_licenses(documents(small, enumerate(LICENSE_STATEMENTS)))
    assert {
        row.text: row.licenses for row in scanned_df.collect()
    } == LICENSE_STATEMENTS
    assert not re.search("Python|Pandas|Arrow|Exchange", plan(scanned_df))


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(small):
    rules = [
        Signature("first", "a", "a b", 50),
        Signature("twin", "a", "a b", 50),
        Signature("inner", "b", "b", 50),
        Signature("crossing", "c", "b c", 50),
        Signature("weak", "c", "c d e", 20),
    ]
    row = scan_licenses(documents(small, [(1, "a b c d e")]), rules).first()
    assert (row.licenses, row.confidence) == (
        ["crossing", "first"],
        pytest.approx(0.75),
    )


def test_handles_edge_case_rows_and_long_text_with_many_matches(small):
    texts = [*BLANK_TEXTS, *["word " * 400_000 + "MIT license. " * 20_000] * 2]
    actual = scan_licenses(
        with_conflicting_columns(documents(small, ((None, doc) for doc in texts)))
    ).collect()
    summaries = [
        (row.n_words, len(row.detections), row.licenses, row.confidence)
        for row in actual
    ]
    assert (
        summaries
        == [(0, 0, [], 0)] * 3 + [(440_000, 20_000, ["mit"], pytest.approx(0.7))] * 2
    )
    assert actual[-1].detections[-1][:2] == (439_998, 439_999)
    assert_conflicting_columns_preserved(actual, replaced=["n_words", "detections"])
