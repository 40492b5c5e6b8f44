"""Synthetic text generators and shared assertions for the corpus operator tests."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

BLANK_TEXTS = [None, "", " \t\r\n"]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key own size score label copies rank draw bucket region holder source_size words leaks "
    "passages features page host verdict n_words detections lang_pred block vector _word _bits "
    "_salt _result0 _key0 _own0 _leaks0 _row0 a.b"
).split()


def words(seed: object, count: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate random words, with very little overlap between seeds."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(count)]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    original: list[str], positions: Iterable[int], seed: object = 0
) -> list[str]:
    to_replace = dict.fromkeys(positions)
    return [
        f"{seed}x{n}" if n in to_replace else word for n, word in enumerate(original)
    ]


def split(given: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (given or "").encode().lower())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra = (
        lit("kept").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra)


def assert_conflicting_columns_preserved(
    rows: list, replaced: Iterable[str] = ()
) -> None:
    assert rows and all(
        row[name] == "kept"
        for row in rows
        for name in {*CONFLICTING_COLUMNS} - {*replaced}
    )


def assert_matches_sql(name: str, rows: list, data_dir: Path) -> None:
    """Assert that `rows` match the result of `sql/<name>.sql`, ignoring any extra columns."""
    conn = duckdb.connect()
    for file in data_dir.glob("*.parquet"):
        conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    ids = [
        str(doc_id)
        for (doc_id,) in conn.execute("SELECT doc_id FROM documents").fetchall()
    ]
    conn.register(
        "sums", pa.table({"id": ids, "crc": [zlib.crc32(i.encode()) for i in ids]})
    )
    conn.execute("CREATE MACRO crc32(given) AS (SELECT crc FROM sums WHERE id = given)")
    expected = conn.sql(
        (resources.files("tailrace.llm") / "sql" / f"{name}.sql").read_text()
    )
    actual = sorted(tuple(row[column] for column in expected.columns) for row in rows)
    assert actual == [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in sorted(expected.fetchall())
    ]
