"""Tests for the DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import pytest

from tailrace.llm.frames import deduplicate_by_id
from tailrace.session import BROADCAST_SETTING
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import FORCE_SKEW_SETTINGS, bag, plan, with_settings


@pytest.mark.parametrize("filter_words", [1, 1_000])
def test_deduplicate_by_id_keeps_max_text_without_sort_merge_join(spark, filter_words):
    session = with_settings(
        spark, FORCE_SKEW_SETTINGS | {BROADCAST_SETTING: str(filter_words)}
    )
    expected = [*((n, "z") for n in range(600)), (600, None), *[(None, "z")] * 3]
    duplicates = [
        *((n, None) for n in range(300)),
        *((0, f"a{n}") for n in range(450)),
        (600, None),
    ]
    deduped_df = deduplicate_by_id(
        with_conflicting_columns(documents(session, expected + duplicates)),
        "doc_id",
        "text",
    )
    assert "SortMergeJoin" not in plan(deduped_df)
    actual = deduped_df.collect()
    assert bag(row[:2] for row in actual) == bag(expected)
    assert_conflicting_columns_preserved(actual)
