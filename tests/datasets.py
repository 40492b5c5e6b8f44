"""Small, complete datasets for the jobs, covering the edge cases that table constraints allow.

All values, including the malformed cells and checkpoint entries, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tailrace.sources.dataset import DEVICE_COLUMNS, READING_COLUMNS, SCHEMAS
from tests.support import make_arrow_table

ALARM_COLUMNS = "site string, raised_at timestamp_ntz, severity bigint, note string"
TYPED_COLUMNS = (
    "row_key string, flag boolean, n bigint, x double, amount decimal(18,4), on_day date, "
    "ts timestamp_ntz, raw_bytes binary, tags array<string>, attrs map<string,int>, "
    "spot struct<x:double,y:double>"
)
ALL_SCHEMAS = SCHEMAS | {
    "typed_rows": TYPED_COLUMNS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string",
    "lineitem": "l_orderkey bigint, l_quantity double, l_returnflag string",
}
CATALOG = [
    (name, key, count, [tuple(column.split(" ")) for column in columns.split(", ")])
    for name, key, count, columns in [
        ("reading_log", "device_id", 16, READING_COLUMNS),
        ("device_log", "device_id", 8, DEVICE_COLUMNS),
        ("device_mirror", "device_id", 4, DEVICE_COLUMNS),
        ("alarm_log", "site", 3, ALARM_COLUMNS),
        ("typed_log", "row_key", 4, TYPED_COLUMNS),
    ]
]

DEVICE_IDS = [5] * 8 + [
    -1,
    -16,
    0,
    2,
    9,
    18,
    21,
    25,
    37,
    53,
    2**40 + 9,
    2**63 - 1,
    -(2**63),
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "a\nb",
    "\xe9",
    "é",
    "温度",
    "a/b=4",
    "😀",
    "￿",
]
AMOUNTS = [None, *map(Decimal, ["0", "-0.0001", "12.5", "99999999999999.9999"])]
DOUBLES = [None, 0.0, 1.5, -1e308, math.nan, math.inf, -math.inf]
# This hour does not exist in New York because of the daylight saving transition.
DST_GAP_START = datetime(2025, 3, 9, 2)
EDGE_CASE_TIMES = [
    None,
    None,
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 45),
    datetime(1970, 1, 1, 0, 20),
]
EXTREME_TIMES = [
    datetime(1500, 6, 1, 0, 0, 0, 1),
    datetime(9000, 1, 1, 0, 0, 0, 7),
    datetime(2025, 3, 17),
]
TIME_JITTERS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=1),
]
RAW_VALUES_BY_TYPE = {
    "bigint": [
        "5",
        "5",
        "007",
        "-0",
        "-16",
        "9" * 18,
        "9" * 19,
        "+1",
        " 1",
        "1\n",
        "１",
        "1.0",
        "",
    ],
    "decimal(18,4)": [
        "1",
        "-0.5",
        "1.2345",
        "9" * 14,
        "1.23456",
        "1.",
        ".5",
        "1e3",
        "9" * 15,
    ],
    "boolean": ["true", "false", "true", "false", "TRUE", "1", "true "],
    "timestamp_ntz": [
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:59",
        "2025-03-10 00:00:00",
        "1582-10-10 00:00:00",
        "2025-02-29 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09T08:05:00",
        "2025-3-9 8:05:00",
        "2025-03-09",
    ],
    "string": TEXTS,
}
MALFORMED_CURSOR_ENTRIES = [
    None,
    "",
    "1_5\n",
    " 1_5",
    "1_5_9",
    "-1_5",
    "1_+5",
    "１_5",
    f"{'9' * 10}_1",
    f"1_{'9' * 19}",
]


def write(tables: dict[str, list[tuple]], folder: Path) -> Path:
    """Write every dataset table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def awkward(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate data with hot keys, duplicates, offset gaps, boundary values and unusual strings."""
    generator = _DataGenerator(seed)
    readings = generator.with_copies([generator.reading() for _ in range(300)])
    versions = generator.with_copies([generator.version() for _ in range(90)])
    mirrored = (
        generator.sample(versions, 60)
        + [generator.version() for _ in range(5)]
        + versions[-20:]
    )
    logs = {
        "reading_log": generator.log(readings, 16),
        "device_log": generator.log(versions, 8),
        "device_mirror": generator.log([row for row in mirrored if row[1] != 21], 4),
    }
    readers = generator.readers()
    return logs | {
        "store_tables": CATALOG,
        "readers": readers,
        "reader_cursors": generator.cursors(
            [*readers, ("stranger", "reading_log")], logs
        ),
        "reader_checkpoints": generator.checkpoints(
            [name for name, *_ in readers[::2]]
        ),
        "writers": [generator.writer(writer_id) for writer_id in range(-3, 12)],
        "inbound_readings": generator.with_copies(
            [generator.arrival(n, readings) for n in range(250)]
        ),
        "writer_buffers": [
            (n // 7, n % 7, n % 3, DST_GAP_START, *generator.offer(readings))
            for n in range(80)
        ],
        "insert_batches": generator.with_copies(
            [generator.raw_batch(n) for n in range(-20, 200)]
        ),
        "typed_rows": generator.with_copies([generator.typed_row() for _ in range(40)]),
        "events": generator.with_copies([generator.event() for _ in range(600)]),
        "lineitem": generator.with_copies(
            [generator.pick(DEVICE_IDS, DOUBLES, TEXTS) for _ in range(60)]
        ),
    }


class _DataGenerator(random.Random):
    def pick(self, *choices: list) -> tuple:
        return tuple(map(self.choice, choices))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Duplicate the first row to about a third of the output, repeat a sample, and shuffle."""
        with_duplicates = (
            rows + [rows[0]] * (len(rows) // 2) + self.sample(rows, len(rows) // 10)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def time(self) -> datetime:
        half_hours = self.choice([self.randrange(-14, 14), self.randrange(-300, 1100)])
        return (
            DST_GAP_START
            + timedelta(minutes=30 * half_hours)
            + self.choice(TIME_JITTERS)
        )

    def any_time(self) -> datetime | None:
        return (
            self.choice(EDGE_CASE_TIMES + EXTREME_TIMES)
            if self.random() < 0.15
            else self.time()
        )

    def reading(self) -> tuple:
        statuses = ["ok", "ok", "warn", "fault", "fault", "Fault", " ok", "", None]
        reading_id = self.choice([None, *self.sample(range(500), 9)])
        return (
            reading_id,
            self.choice(DEVICE_IDS),
            self.any_time(),
            *self.pick(TEXTS, AMOUNTS, statuses, TEXTS),
        )

    def version(self) -> tuple:
        attributes = self.pick(TEXTS[:5], [None, "1.0"], [None, False, False, True])
        return (
            self.choice([None, 1, 2, 3]),
            self.choice(DEVICE_IDS[:-2]),
            self.any_time(),
            *attributes,
        )

    def log(self, payloads: list[tuple], partition_count: int) -> list[tuple]:
        next_offsets = [
            self.choice([0, 0, 32_760, 2**32 + 5, 2**61])
            for _ in range(partition_count)
        ]
        records = []
        for payload in payloads:
            device_id = payload[1]
            malformed_keys = [f" {device_id}", f"0{device_id}", ""]
            key = (
                self.choice(malformed_keys) if self.random() < 0.08 else str(device_id)
            )
            partition = (device_id + (self.random() < 0.08)) % partition_count
            records.append((key, partition, next_offsets[partition], *payload))
            next_offsets[partition] += self.choice([1] * 12 + [2, 63, 32_768, 10**12])
        return self.sample(records, len(records))

    def readers(self) -> list[tuple]:
        tables = [
            "reading_log",
            "reading_log",
            "device_mirror",
            "alarm_log",
            "Reading_Log",
        ]
        fixed = [
            ("billing", "reading_log", 7, None),
            ("archive", "reading_log", 2**31 - 1, True),
        ]
        generated = [
            (f"r{n}", *self.pick(tables, [-1, 0, 1, 50], [None, False]))
            for n in range(10)
        ]
        return [*fixed, ("registry", "device_log", 3, True), *generated]

    def cursors(
        self, readers: list[tuple], logs: dict[str, list[tuple]]
    ) -> list[tuple]:
        entries = []
        for reader, table, *_ in readers:
            for partition in self.sample([-1, *range(17), 10**9], 17):
                offsets = [
                    offset
                    for _, part, offset, *_ in logs.get(table, [])
                    if part == partition
                ]
                if offsets and self.random() < 0.75:
                    entries.append(
                        (
                            reader,
                            partition,
                            self.choice(offsets) + self.choice([-2, -1, 0, 0, 1]),
                        )
                    )
                else:
                    entries.append(
                        (
                            reader,
                            partition,
                            self.choice([None, -1, -7, 0, 2**63 - 1, -(2**63)]),
                        )
                    )
        return entries

    def checkpoints(self, readers: list[str]) -> list[tuple]:
        def make_entry() -> str | None:
            partition, offset = self.pick(
                ["0", "2", "5", "005", "999999999"], [-5, -1, 3, 32_770, 10**17]
            )
            return (
                self.choice(MALFORMED_CURSOR_ENTRIES)
                if self.random() < 0.3
                else f"{partition}_{offset}"
            )

        def make_checkpoint(index: int) -> tuple:
            reader = self.choice(["billing", *readers])
            entries = [make_entry() for _ in range(self.randrange(9))]
            return (index * 400_000, reader, self.time(), self.random() < 0.8, entries)

        return [make_checkpoint(index) for index in range(-5, 45)]

    def column_list(self, declared_columns: list[str]) -> list | None:
        names = self.sample(declared_columns, len(declared_columns) - self.randrange(3))
        invalid_lists = [
            None,
            [],
            [*names, names[0]],
            [*names, None],
            [*names, "Amount"],
        ]
        return self.choice(invalid_lists) if self.random() < 0.25 else names

    def writer(self, writer_id: int) -> tuple:
        if writer_id == 1:
            return (1, DST_GAP_START, ["amount", "device_id"], 4, 1_800_000)
        flush_settings = self.pick(
            [None, 0, -1, 1, 2, 3, 2**31 - 1], [None, 0, 1, 7, 3_600_000, 2**63 - 1]
        )
        return (
            writer_id,
            self.time(),
            self.column_list([name for name, _ in CATALOG[0][3]]),
            *flush_settings,
        )

    def offer(self, existing: list[tuple]) -> tuple:
        reading_id, device_id, *rest = (
            self.choice(existing) if self.random() < 0.3 else self.reading()
        )
        return (reading_id, None if self.random() < 0.1 else device_id, *rest)

    def arrival(self, arrival_id: int, existing: list[tuple]) -> tuple:
        writer_id = 1 if arrival_id % 4 == 0 else self.randrange(-3, 14)
        return (arrival_id, writer_id, self.time(), *self.offer(existing))

    def raw_batch(self, batch_id: int) -> tuple:
        table, _, _, columns = self.choice([*CATALOG, CATALOG[1]])
        column_types = dict(columns)
        names = self.column_list(list(column_types))

        def make_cell(name: str | None) -> str | None:
            raw_values = RAW_VALUES_BY_TYPE.get(
                column_types.get(name), [None] * 4 + ["1"]
            )
            return self.choice(
                [*raw_values, None] if self.random() < 0.25 else raw_values[:4]
            )

        def make_row() -> list | None:
            cells = [make_cell(name) for name in names or []]
            return (
                self.choice([None, cells[1:], [*cells, "x"]])
                if self.random() < 0.08
                else cells
            )

        rows = (
            None
            if self.random() < 0.05
            else [make_row() for _ in range(self.randrange(5))]
        )
        return (
            batch_id,
            f"{table} " if self.random() < 0.05 else table,
            self.time(),
            names,
            rows,
        )

    def typed_row(self) -> tuple:
        return self.pick(
            TEXTS,
            [None, True, False],
            [None, *DEVICE_IDS],
            [*DOUBLES, -0.0],
            AMOUNTS,
            [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
            [*EDGE_CASE_TIMES, *EXTREME_TIMES, DST_GAP_START],
            [None, b"", b"\x00\xff"],
            [None, [], [None], TEXTS],
            [None, [], [("😀", 1), ("￿", 2), ("b", None), ("", 0), ("B", -(2**31))]],
            [None, (None, None), (math.nan, -math.inf)],
        )

    def event(self) -> tuple:
        user_ids = [None, -4, -1, 0, 4, 8, 2, 3]
        return (
            self.randrange(4),
            *self.pick(EDGE_CASE_TIMES, user_ids, TEXTS, DOUBLES, TEXTS),
        )
