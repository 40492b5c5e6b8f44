"""Tests for the built-in corpus jobs and the pipeline, on sample data and empty tables."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tailrace.llm import queries
from tailrace.llm.queries import JOBS
from tests.llm.corpus import (
    assert_matches_sql,
    replace_words,
    split,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import make_arrow_table, bag, make_df

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings")
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_jobs_concurrently(spark, jobs, data_dir) -> dict:
    """Run jobs concurrently, since small jobs mostly wait, and return a future for each."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, str(data_dir)).collect(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def table(data_dir):
    def read_column_by_id(name: str, column: str) -> dict:
        arrow_table = pq.read_table(data_dir / f"{name}.parquet")
        return dict(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )

    return read_column_by_id


@pytest.fixture(scope="module")
def result(small, data_dir):
    futures = run_jobs_concurrently(small, JOBS, data_dir)
    return lambda job: futures[job].result()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.likelihoods, "word_count_baseline"),
        (queries.url_verdicts, "url_rules"),
        (queries.license_report, "base_licenses"),
        (queries.source_mix, "source_targets"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.nearest_vectors, "nearest_vectors"),
    ],
)
def test_job_matches_reference_sql(result, data_dir, job, sql):
    assert_matches_sql(sql, result(job), data_dir)


def test_held_out_languages(result, table):
    labels = table("documents", "lang")
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in result(queries.languages)
        if row.held_out
    ]
    assert len(correct) > 200 and sum(correct) >= 0.99 * len(correct)


def test_held_out_toxicity(result, table):
    labels = table("labels", "toxic")
    held_out = [
        row
        for row in result(queries.toxicity_scores)
        if row.held_out and row.doc_id in labels
    ]
    confusion = bag((labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        confusion[1, 1] >= 4 * (confusion[1, 0] + confusion[0, 1]) and confusion[1, 1]
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    result, table
):
    items = [item.casefold() for item in table("benchmark", "text").values()]
    texts = table("documents", "text")
    expected_ids = {
        n
        for n, doc_text in texts.items()
        if any(item in doc_text.casefold() for item in items)
    }
    assert expected_ids == {
        row.doc_id for row in result(queries.benchmark_leaks) if row.contaminated
    }


def test_no_fifty_word_ngram_remains_in_multiple_documents(result, table):
    first_doc_ids = {}
    texts = table("documents", "text")
    for row in result(queries.repeated_passages):
        tokens = split(row.text)
        assert len(tokens) + row.n_removed == len(split(texts[row.doc_id]))
        for start in range(len(tokens) - 49):
            ngram_hash = hash(tuple(tokens[start : start + 50]))
            assert first_doc_ids.setdefault(ngram_hash, row.doc_id) == row.doc_id


def test_source_totals_are_within_tolerance_of_targets(result):
    totals = defaultdict(int)
    for row in result(queries.source_mix):
        totals[row.source, row.target] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        total == pytest.approx(target, rel=0.1) for (_, target), total in totals.items()
    )


def test_empty_tables_give_empty_results(small, data_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(data_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    for future in run_jobs_concurrently(
        small, (corpus_pipeline.run, *JOBS), tmp_path
    ).values():
        assert future.result() == []


def test_each_stage_removes_only_the_expected_content(small, folder, tmp_path):
    base = words("base", 200)
    passage = words("passage", 60)
    item = words("item", 30)
    benchmark = make_arrow_table([(0, text(item))], "item_id bigint, text string")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    clean = {
        1: text(base, passage),
        2: text(words(2, 300_000)),
        None: text(base),
        3: "abc",
    }
    dropped_by_stage = [
        {10: None, 11: "", 12: "1234"},
        {20: text(base, passage), 21: text(replace_words(base, [9]), passage)},
        {30: text(passage)},
        {40: text(words(40, 9), item)},
    ]
    texts = clean | {4: text(words(4, 70), passage)}
    texts |= {
        n: doc_text for dropped in dropped_by_stage for n, doc_text in dropped.items()
    }
    langs, sources = {3: None}, {4: None}
    rows = [
        (n, doc_text, langs.get(n, "en"), sources.get(n, "web"), None)
        for n, doc_text in texts.items()
    ]
    docs = make_df(small, [*rows, rows[0]], DOCUMENT_SCHEMA)
    *filters, (_, mix) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(filters, dropped_by_stage, strict=True):
        docs = (folder / name).save(
            stage(small, with_conflicting_columns(docs), str(tmp_path))
        )
        texts = {n: doc_text for n, doc_text in texts.items() if n not in dropped}
        assert docs.dtypes == make_df(small, [], DOCUMENT_SCHEMA).dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == texts.keys()

    deduplicated_text = text(words(4, 70))
    expected = [(n, doc_text, None) for n, doc_text in clean.items()] + [
        (4, deduplicated_text, len(deduplicated_text))
    ]
    assert bag(docs.select("doc_id", "text", "n_chars")) == bag(expected)
    copies = bag(
        mix(small, with_conflicting_columns(docs), str(tmp_path)).select("doc_id")
    )
    assert len(copies) == len(expected) and copies[4,] == max(copies.values()) == 2


def test_readme_example_runs(small):
    doc_text = text(words(1, 20))
    item = text(words(2, 20))
    texts = [doc_text, doc_text, "Licensed under CC BY-NC", f"Answer: {item}"]
    namespace = {
        "docs": make_df(
            small,
            [(n, doc_text, "en", "web", 0) for n, doc_text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        ),
        "benchmark": make_df(small, [(0, item)], "item_id bigint, text string"),
        "weights": make_df(small, [("web", 1)], "source string, weight int"),
    }
    readme = (resources.files("tailrace.llm") / "README.md").read_text(encoding="utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert bag(namespace["mixed"].select("doc_id", "copy")) == bag([(0, 1)])
