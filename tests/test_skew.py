"""Test that skew-aware plans match standard plans and distribute hot groups across partitions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tailrace import Folder
from tailrace.operators.exchange import Inboxes, assign_balanced_consumers, by_key
from tailrace.plans import skew, windows
from tailrace.plans.numbering import ROW_NUMBER, sort_into_runs, with_row_number
from tailrace.plans.windows import SplitWindow, aggregate_as_of, highest, lowest, total
from tailrace.session import BROADCAST_SETTING
from tests.expectations import assert_balanced
from tests.support import (
    FORCE_SKEW_SETTINGS,
    bag,
    capture_return_values,
    make_df,
    values,
    with_settings,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, **column_exprs: str):
    """Return 3,000 rows in eight partitions, with about a third of them in group 0."""
    df = spark.range(0, 3_000, numPartitions=8).withColumn(
        "g", F.expr("if(id % 3 = 0, 0, id % 40)")
    )
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def max_partition_fraction(df) -> float:
    rows_per_partition = Counter(
        row.task
        for row in df.withColumn("task", spark_partition_id()).collect()
        if row.g == 0
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize(
    ("order", "is_spilled"),
    [
        ("hash(id)", False),
        (
            "if(id % 100 = 0, NULL, to_timestamp_ntz(timestamp_seconds(id)))",
            False,
        ),
        ("if(id % 2 = 0, 7, id)", True),
        ("string(hash(id))", True),
    ],
)
def test_row_numbers_follow_sort_order(skewed, tmp_path, order, is_spilled):
    spill_dir = Folder(skewed, tmp_path / "spill")
    df = make_skewed_df(skewed, o=order)
    result_df = with_row_number(df, skew.find_groups(df, ["g"]), ["o", "id"], spill_dir)
    expected_row_number = F.expr(
        "row_number() OVER (PARTITION BY g ORDER BY o, id) - 1"
    )
    assert bag(result_df) == bag(df.withColumn(ROW_NUMBER, expected_row_number))
    assert spill_dir.exists() == is_spilled
    assert max_partition_fraction(result_df) < 0.6


def test_row_numbering_handles_mixed_hot_and_cold_groups(skewed, tmp_path):
    df = make_skewed_df(skewed, g="if(id % 3 = 0, -1, id div 4)")
    groups = skew.find_groups(df, ["g"])
    assert groups.hot_sizes == [1_000]
    expected_df = df.withColumn(
        ROW_NUMBER, F.expr("row_number() OVER (PARTITION BY g ORDER BY id) - 1")
    )
    for predicate in ("true", "g >= 0"):
        result_df = with_row_number(
            df.filter(predicate), groups, ["id"], Folder(skewed, tmp_path / "spill")
        )
        assert bag(result_df) == bag(expected_df.filter(predicate))


@pytest.mark.parametrize("payload", ["id", "0", "map(id, id)"])
def test_unordered_row_numbering_distributes_even_identical_rows(
    skewed, tmp_path, payload
):
    df = make_skewed_df(skewed, payload=payload).drop("id").coalesce(1)
    result_df = with_row_number(
        df, skew.find_groups(df, ["g"]), [], Folder(skewed, tmp_path / "spill")
    )
    group_sizes = Counter(values(df, "g"))
    assert bag(result_df.select("g", ROW_NUMBER)) == bag(
        (g, n) for g in group_sizes for n in range(group_sizes[g])
    )
    assert bag(result_df.drop(ROW_NUMBER)) == bag(df)
    assert max_partition_fraction(result_df) < 0.6


@pytest.mark.parametrize("order", [[], ["coarse"], ["constant"]])
def test_row_numbering_is_consistent_across_task_retries(skewed, tmp_path, order):
    """Simulate executor loss by combining partitions from two evaluations of the plan."""
    df = make_skewed_df(skewed, coarse="id div 7", constant="0").repartition(5, "id")
    result_df = with_row_number(
        df, skew.find_groups(df, ["g"]), order, Folder(skewed, tmp_path / "spill")
    )
    combined_rows = [
        row
        for n in (0, 1)
        for row in result_df.filter(spark_partition_id() % 2 == n).collect()
    ]
    group_sizes = Counter(values(df, "g"))
    assert sorted(row.id for row in combined_rows) == list(range(3_000))
    assert {(r.g, r[ROW_NUMBER]) for r in combined_rows} == {
        (g, n) for g in group_sizes for n in range(group_sizes[g])
    }


@pytest.mark.parametrize("listed_groups", [2_000, 2])
def test_running_aggregates_match_standard_windows(either, monkeypatch, listed_groups):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", listed_groups)
    df = make_skewed_df(
        either, v="if(id % 7 = 0 OR id BETWEEN 500 AND 900, NULL, hash(id) % 100)"
    )
    df = df.withColumn("g", F.expr("if(id % 50 = 1, id, g)"))
    value = col("v")
    result_df = SplitWindow(
        skew.find_groups(df, ["g"]), ["id"], F.expr("id div 100")
    ).running(
        df,
        so_far=total(value),
        top=highest(value).before(),
        least_later=lowest(value).after(),
    )
    over_clause = "OVER (PARTITION BY g ORDER BY id ROWS BETWEEN {} AND {})".format
    expected_df = df.selectExpr(
        "*",
        f"sum(v) {over_clause('UNBOUNDED PRECEDING', 'CURRENT ROW')}",
        f"max(v) {over_clause('UNBOUNDED PRECEDING', '1 PRECEDING')}",
        f"min(v) {over_clause('1 FOLLOWING', 'UNBOUNDED FOLLOWING')}",
    )
    assert bag(result_df) == bag(expected_df)


def test_split_window_and_salted_join_distribute_hot_group(spark):
    session = with_settings(spark, FORCE_SKEW_SETTINGS | NO_COALESCING)
    df = make_skewed_df(session)
    window = SplitWindow(skew.find_groups(df, ["g"]), ["id"], F.expr("id div 50"))
    assert max_partition_fraction(window.running(df, n=total(lit(1)))) < 0.6

    lookup_df = session.range(0, 30).selectExpr("id AS g", "-id AS found")
    joined_df = skew.salted_join(df, lookup_df, skew.find_groups(df, ["g"]))
    assert bag(joined_df) == bag(df.join(lookup_df, "g", "left"))
    assert max_partition_fraction(joined_df) < 0.6


@pytest.mark.parametrize(
    ("bitmap_words", "lookup_rows"), [(skew.BITMAP_WORDS, 1_000), (1, 1)]
)
def test_splits_hot_groups_beyond_max_hot_groups_limit(
    spark, tmp_path, monkeypatch, bitmap_words, lookup_rows
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 1)
    monkeypatch.setattr(skew, "BITMAP_WORDS", bitmap_words)
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", lookup_rows)
    shuffle_settings = {"spark.sql.shuffle.partitions": "32"}
    session = with_settings(
        spark, FORCE_SKEW_SETTINGS | NO_COALESCING | shuffle_settings
    )
    df = make_skewed_df(
        session, g="CASE WHEN id % 10 = 0 THEN id + 1 ELSE -(id % 2) END"
    )
    groups = skew.find_groups(df, ["g"])
    assert groups.hot_sizes == [1_500]

    numbered_df = with_row_number(
        df, groups, ["id"], Folder(session, tmp_path / "spill")
    )
    expected_row_number = F.expr("row_number() OVER (PARTITION BY g ORDER BY id) - 1")
    lookup_df = session.range(-1, 30).selectExpr("id AS g", "-id AS found")
    for result_df, expected_df in [
        (numbered_df, df.withColumn(ROW_NUMBER, expected_row_number)),
        (sort_into_runs(df, groups, ["id"]), df),
        (skew.salted_join(df, lookup_df, groups), df.join(lookup_df, "g", "left")),
    ]:
        assert bag(result_df) == bag(expected_df)
        assert max_partition_fraction(result_df) < 0.9


def test_group_with_one_slice_per_row_uses_multilevel_aggregation(skewed, monkeypatch):
    monkeypatch.setattr(windows, "MAX_SLICES", 100)
    levels = capture_return_values(windows, "find_groups", monkeypatch)
    df = make_skewed_df(skewed, v="if(id % 7 = 0, NULL, hash(id) % 100)")
    window = SplitWindow(
        skew.find_groups(df, ["g"]), ["id"], F.expr("(id - 1500) * 5000")
    )
    result_df = window.running(
        df, so_far=total(col("v")), later=lowest(col("v")).after()
    )
    expected_df = df.selectExpr(
        "*",
        "sum(v) OVER (PARTITION BY g ORDER BY id)",
        "min(v) OVER (PARTITION BY g ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert bag(result_df) == bag(expected_df)
    assert [max(level.hot_sizes, default=0) for level in levels] == [1_050, 230, 0]


@pytest.mark.parametrize("crowd", [0, 40])
def test_aggregate_as_of_includes_facts_at_or_before_each_point(either, crowd):
    randrange = random.Random(3).randrange
    facts = {(randrange(3), randrange(-50, 50)): randrange(9) for _ in range(60)}
    query_points = [(randrange(4), randrange(-60, 60)) for _ in range(60)]
    query_points += [(0, 7), (1, None)] * crowd + [(0, None)]
    result_df = aggregate_as_of(
        make_df(either, query_points, "g int, at int"),
        make_df(
            either, [(*point, v) for point, v in facts.items()], "g int, at int, v int"
        ),
        ["g"],
        "at",
        F.expr("at div 10"),
        so_far=total(col("v")),
    )

    def sum_as_of(group, as_of):
        matching_values = [
            v
            for (g, at), v in facts.items()
            if g == group and as_of is not None and at <= as_of
        ]
        return sum(matching_values) if matching_values else None

    assert bag(result_df) == bag((*point, sum_as_of(*point)) for point in query_points)


@pytest.mark.parametrize(("words", "most_kept"), [(100_000, 40), (1, 3_001)])
def test_bloom_prefilter_has_no_false_negatives(spark, words, most_kept):
    session = with_settings(spark, {BROADCAST_SETTING: str(words)})
    history_df = session.range(-1, 3_000).selectExpr("nullif(id, -1) AS id")
    batch_df = history_df.filter("id IS NULL OR id % 100 = 0")
    candidates = bag(skew.bloom_prefilter(history_df, batch_df, ["id"]))
    assert bag(batch_df) <= candidates
    assert candidates.total() <= most_kept


@pytest.mark.parametrize("words", [1, 1_000])
def test_sparse_join_matches_left_join_regardless_of_filter_saturation(spark, words):
    session = with_settings(spark, {BROADCAST_SETTING: str(words)})
    df = session.range(-1, 900).selectExpr("nullif(id, -1) % 450 AS id")
    lookup_df = session.range(0, 600, 3).selectExpr("id", "-id AS found")
    assert bag(skew.sparse_join(df, lookup_df, ["id"])) == bag(
        df.join(lookup_df, "id", "left")
    )
    candidates_df, _ = skew.split_match_candidates(df, lookup_df, ["id"])
    assert (None,) not in bag(candidates_df)


def test_by_key_sorts_each_key_by_offset(spark):
    records_df = spark.range(300).selectExpr(
        "string(id % 7) AS record_key",
        "0 AS partition_code",
        "id * 37 % 300 AS record_offset",
    )
    last_offsets = {}
    for key, _, offset in by_key(records_df, tasks=3).collect():
        assert last_offsets.get(key, -1) < offset
        last_offsets[key] = offset


def test_by_key_assigns_each_key_to_one_task(spark):
    records_df = by_key(make_skewed_df(spark, record_key="string(g)"), tasks=5)
    assignments = (
        records_df.select("record_key", spark_partition_id()).distinct().collect()
    )
    assert len(assignments) == 40
    assert len({task for _, task in assignments}) == 5


def test_key_is_routed_to_same_inbox_in_every_batch(spark, folder):
    records_df = make_skewed_df(spark, record_key="string(g)")
    inboxes = Inboxes(folder, records_df.schema, consumers=4)
    for batch_id in (0, 1, 1):
        inboxes.write(records_df.filter(F.expr("id div 1500") == batch_id), batch_id)
    assert bag(inboxes.read().drop("consumer")) == bag(records_df)
    assignments = inboxes.read().select("record_key", "consumer").distinct().collect()
    assert len(assignments) == 40
    assert {consumer for _, consumer in assignments} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("keys", "size"),
    [
        (1, "5"),
        (3, "1"),
        (5_000, "1"),
        (5_000, "if(id = 0, 90000, 20000 div (id + 1))"),
        (900, "1 + id"),
    ],
)
def test_consumer_assignment_is_balanced_and_deterministic(either, keys, size):
    key_counts_df = either.range(keys).selectExpr(
        "string(id) AS record_key", f"bigint({size}) AS records"
    )
    assignments = assign_balanced_consumers(key_counts_df, 8).collect()
    assert bag(row[:2] for row in assignments) == bag(key_counts_df)
    assert_balanced(assignments, 8)
    assert bag(assign_balanced_consumers(key_counts_df.repartition(3), 8)) == bag(
        assignments
    )
