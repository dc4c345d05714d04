"""Small synthetic test datasets. The malformed text in them is intentional."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cdcflow.sources.datasets import TABLE_SCHEMAS, declared_schema

ORIGINS = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "a  b",
        "A b",
        "b, c",
        'say "hi"',
        "null",
        "x" * 2000,
    ),
    *("é", "é", "É", "ΟΔΟΣ", "οδος"),
    *("～", "\U0001f600", "\U0001f600\U0001f600z", *(f"place {n}" for n in range(25))),
]
AMOUNTS = [None, 0, -5, 1, 7, 999, 1000, 1001, 50_000, 2**53 + 1, 2**63 - 1, -(2**63)]
FEED_TYPES = [
    *["insert", "delete", "update_preimage", "update_postimage"] * 4,
    *("update", "update_other", "DELETE", " insert", ""),
]
STAGED_TYPES = [*["insert", "update", "delete"] * 3, "upsert", "UPDATE", None]
VERSIONS = [0, *range(3, 121, 3), 59, 61, 79, 80, 89, 91, 100, 101, 110]
CSV_ORIGINS = [
    "a",
    "A",
    " a ",
    '"b, c"',
    r'"say \"hi\""',
    "",
    '""',
    "#1",
    "null",
    "Ж",
    "d'e",
]
CSV_TAILS = [
    *(
        ",1",
        ",2",
        ",+3",
        ",-4",
        ",007",
        ',"5"',
        ",9223372036854775807",
        ",-9223372036854775808",
    ),
    *(
        "",
        ",",
        ',""',
        ",,",
        ",6,extra",
        ",6,",
        ",n/a",
        ",1.5",
        ",1e3",
        ", 12",
        ",12 ",
        ',"1,204"',
    ),
    *(",9223372036854775808", ",١٢", ",+", ",1L"),
]
START = datetime(2024, 1, 1)
# This local time does not exist in New York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table of the traffic dataset; those missing from ``tables`` are left empty."""
    for name in TABLE_SCHEMAS:
        schema = to_arrow_schema(declared_schema(name))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    """Write random low-cardinality rows that combine nulls, ties, duplicates and unknown types."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(version: int) -> datetime:
        base_ts = START + timedelta(hours=6 * version)
        return choice(
            [base_ts] * 12
            + [base_ts + timedelta(microseconds=1), START, DST_GAP_TIMESTAMP]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    def random_traffic_rows(count: int, *extra_choices: Sequence) -> list[tuple]:
        origins = rng.choices(ORIGINS, [rng.random() ** 3 for _ in ORIGINS], k=count)
        return [
            (origin, choice(AMOUNTS), *map(choice, extra_choices)) for origin in origins
        ]

    def with_timestamps(rows: list[tuple]) -> list[tuple]:
        return [(*row, random_timestamp(row[-1])) for row in rows]

    def random_route_key(table_ids: Sequence[int]) -> tuple:
        return choice(table_ids), choice(ORIGINS[:5]), choice([*ORIGINS[:3], "nowhere"])

    changes = [
        (
            random_route_key([1, 1, 2, 3, 4, 6]),
            choice(FEED_TYPES),
            choice([0, 1, 2, 40, 41, 85, 100]),
        )
        for _ in range(500)
    ]
    route_feed = [
        (
            *key,
            *_random_route_values(rng),
            choice([None, "", "late\nagain"]),
            change_type,
            version,
        )
        for key, change_type, version in dict.fromkeys(changes)
        if key[0] != 6 or version > 2
    ]
    versions_by_table = {
        1: [None, 1, 40],
        2: [2, 100],
        3: [None],
        4: [41, 130],
        5: [3],
        6: [1],
    }
    route_replica = [
        (*key, *_random_route_values(rng), choice(versions_by_table[key[0]]))
        for key in (random_route_key(list(versions_by_table)) for _ in range(90))
    ]
    events = [
        (
            choice([None, *range(12)]),
            choice([1, 2]),
            choice([None, START, DST_GAP_TIMESTAMP]),
            choice([None, "～", "\U0001f600"]),
            choice([None, float("nan"), float("inf"), -1.5]),
            choice([None, "", "{}"]),
        )
        for _ in range(200)
    ]
    operations = ["append", "merge", "create", "optimize"]
    return write_dataset(
        output_dir,
        {
            "landing_lines": _random_landing_lines(rng),
            "change_feed": with_duplicates(
                with_timestamps(random_traffic_rows(700, [*FEED_TYPES, None], VERSIONS))
            ),
            "commit_history": [
                (v, random_timestamp(v), choice(operations))
                for v in rng.sample(range(125), 60)
            ],
            "source_snapshots": with_duplicates(
                random_traffic_rows(200, [0, 40, 80, 110, 115])
            ),
            "refresh_replica": with_duplicates(random_traffic_rows(40)),
            "sync_replica": with_duplicates(
                random_traffic_rows(70, [None, 3, 60, 79, 80])
            ),
            "staged_changes": with_duplicates(
                with_timestamps(random_traffic_rows(80, STAGED_TYPES, [3, 79, 80, 90]))
            ),
            "route_feed": with_duplicates(with_timestamps(route_feed)),
            "route_replica": with_duplicates(route_replica),
            "share_tables": [
                (
                    table_id,
                    share,
                    "traffic",
                    f"routes_{table_id % 3}",
                    rng.random() < 0.7,
                )
                for table_id in range(1, 8)
                for share in rng.sample(["open", "Open", "closed", "extra"], 2)
            ],
            "share_grants": [
                *(
                    ("north_desk", "open"),
                    ("north_desk", "extra"),
                    ("North_Desk", "closed"),
                ),
                *(
                    ("", "open"),
                    ("../a=b/%20 [*]", "extra"),
                    ("Ж", "open"),
                    ("idle", "none"),
                ),
            ],
            "events": with_duplicates(events),
        },
    )


def _random_route_values(rng: random.Random) -> tuple:
    def weighted_choice(common_value: object, *rare_values: object) -> object:
        return common_value if rng.random() < 0.8 else rng.choice(rare_values)

    return (
        weighted_choice(1, None, 2**63 - 1),
        weighted_choice(Decimal("1.50"), None, Decimal("-99999999.99")),
        weighted_choice(
            {"code": None, "seats": None}, None, {"code": "X", "seats": None}
        ),
        weighted_choice([], None, [None], ["a", "b"], ["b", "a"]),
    )


def _random_landing_lines(rng: random.Random) -> list[tuple]:
    def random_csv_lines(count: int) -> list[str]:
        rows = [rng.choice(CSV_ORIGINS) + rng.choice(CSV_TAILS) for _ in range(count)]
        return [*rows, "", "   ", " \t", "origin,amount", rows[0]]

    duplicate_file_lines = ["origin,amount", *random_csv_lines(8)]
    later_ts = START + timedelta(days=20)
    files = {
        "b/2.csv": (START, duplicate_file_lines),
        "a/2.csv": (later_ts, duplicate_file_lines),
        "a-b/tie.csv": (later_ts, ["Origin,Amount", *random_csv_lines(30)]),
        "a/header only.csv": (later_ts, ["origin,amount"]),
        "a/0.csv": (
            later_ts + timedelta(microseconds=5),
            ["amount,origin", *random_csv_lines(30)],
        ),
        "_hidden/../[x].csv": (START + timedelta(days=1), ["", *random_csv_lines(30)]),
        "loose.csv": (DST_GAP_TIMESTAMP, ["a,5", *random_csv_lines(30)]),
        "b/no first line.csv": (START, [None, *random_csv_lines(5)]),
        "b/last.csv": (DST_GAP_TIMESTAMP + timedelta(days=1), ["origin,amount ", " "]),
    }
    rows = [
        (
            path,
            landed_at - timedelta(days=9 * (line_number % 2 == 0)),
            line_number,
            text,
        )
        for path, (landed_at, lines) in files.items()
        for line_number, text in enumerate(lines, 1)
        if text is not None
    ]
    return rng.sample(rows, len(rows))
