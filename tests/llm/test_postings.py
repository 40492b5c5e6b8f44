"""Tests for finding the first occurrence of each shared key, regardless of partitioning."""

from __future__ import annotations

import random

import pytest

from tailrace.llm import postings
from tailrace.llm.postings import Postings, SharedPostings, summarise_shared
from tailrace.llm.tasks import BATCH_BYTES_SETTING, map_pieces
from tests.support import bag, capture_return_values, make_df, with_settings


@pytest.mark.parametrize(("fan_out", "hot_keys"), [(100, 100), (3, 1)])
def test_shared_postings_are_paired_with_first_occurrence(
    small, monkeypatch, fan_out, hot_keys
):
    rng = random.Random(1)
    holders = [-(2**63), -1, 0, 2**63 - 1, *range(250, 300)]
    rows = [
        (rng.choice([7, -7, rng.randrange(900)]), rng.choice(holders), n)
        for n in range(2_000)
    ]
    rows += [(-1, 0, n) for n in range(50)]
    expected = []
    for key in {row[0] for row in rows}:
        key_postings = sorted(row[1:] for row in rows if row[0] == key)
        expected += [
            (*posting, *key_postings[0])
            for posting in key_postings
            if key_postings[0][0] != key_postings[-1][0]
        ]

    settings = {"BUCKET_POSTINGS": 100, "FAN_OUT": fan_out, "MAX_HOT_KEYS": hot_keys}
    for name, value in settings.items():
        monkeypatch.setattr(postings, name, value)
    hot_key_results = capture_return_values(postings, "_hot_keys", monkeypatch)
    actual = summarise_shared(
        make_df(small, rows, "key long, holder long, place long").selectExpr(
            "*", "'' AS text"
        ),
        lambda batch: Postings(*(batch[name].to_numpy() for name in Postings._fields)),
        lambda shared: shared._asdict(),
        ", ".join(f"{name} long" for name in SharedPostings._fields),
        len(rows),
    )
    assert bag(actual) == bag(expected)
    assert len(hot_key_results[0].holder) == min(3, hot_keys)


@pytest.mark.parametrize("own", [{}, {BATCH_BYTES_SETTING: "99000000"}])
def test_batches_are_bounded_and_session_batch_size_is_preserved(spark, own):
    session = with_settings(spark, own)
    texts = session.range(0, 900, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    sizes = [
        n
        for (n,) in map_pieces(
            texts, lambda batch: {"n": [len(batch)]}, "n long"
        ).collect()
    ]
    assert sum(sizes) == 900 and max(sizes) < 160
    assert session.conf.get(BATCH_BYTES_SETTING) == own.get(
        BATCH_BYTES_SETTING, str(4 << 20)
    )
