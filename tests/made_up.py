"""Generators for small input tables that cover edge cases. All data, including malformed text, is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from ledgerlens.operators.features import LEAN_FEATURES
from ledgerlens.schemas import INPUT_TABLE_SCHEMAS, LINE_COLUMNS, TREE_NODE_SCHEMA

KEYWORDS = [
    (1, "Kitchen", "Mug"),
    (9, "Fashion", "Mirror"),
    (2, "Home", "Mirror"),
    (3, "Home", "Lantern"),
    (4, "Home", "Light"),
    (5, "Stationery", "Pencil"),
    (6, "Holiday", "Xmas"),
    (7, "Others", "Postage"),
    (8, "Pet's Corner", "Leash"),
    (10, "Toys", "Unknown"),
    (11, "Toys", "YOYO"),
]

DESCRIPTIONS = [
    "Red Mug",
    "RED MUG",
    "Two Mugs",
    "Mug_Xl",
    "Mini-Mug Lantern",
    "Heart Mirror",
    "Postage Mug",
    "Dog Leash",
    "Blue Pencil",
    "YOYO",
    "Unknown",
    "Adjust Bad Debt",
    "?",
    "Wet, Rotting",
    "Wetland Foundation",
    "ÉWet Écru Lantern",
    'Tray 7" \\ wide,\nsecond line',
    " Xmas  Light | set ",
    "Лесной Mug 小",
    "Null",
    "",
    "note " * 900 + "Missing Pencil",
]

# 02:30 on this date falls in the daylight saving time gap of the test session's time zone.
START = datetime(2023, 3, 12, 2, 30)
_DAY_OFFSETS = [
    0,
    0,
    1,
    2,
    45,
    89,
    90,
    90,
    91,
    92,
    135,
    180,
    181,
    182,
    238,
    293,
    294,
    295,
    296,
    385,
    475,
    476,
]
_PRICES = ["2.5", "0.1", "0", "-7.125", "1000", "1000.001", "999999999.999"]
_TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1)] + [
    timedelta(hours=h) for h in (-3, -1, 5, 9, 21)
]


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows of Python values using the given Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows of Python values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each input table as a single Parquet file and return the data directory.

    Tables missing from ``tables`` are written empty. Tables already stored as directories are skipped.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema in INPUT_TABLE_SCHEMAS.items():
        if not (data_dir / f"{table_name}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(tables.get(table_name, []), schema),
                data_dir / f"{table_name}.parquet",
            )
    return str(data_dir)


def add_part_file(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, INPUT_TABLE_SCHEMAS[table_name]),
        table_dir / f"part{len(list(table_dir.iterdir()))}.parquet",
    )


def _make_random_line(rng: random.Random) -> tuple:
    """Generate a random invoice line.

    About a third of the lines belong to one customer, and timestamps often hit the 90- and 180-day boundaries.
    """
    customer = rng.choices(
        ["busy", "Guest", "guest", "", f"c{rng.randrange(60)}"], [35, 10, 1, 1, 53]
    )[0]
    day_offsets = (
        _DAY_OFFSETS
        if customer in ("busy", "Guest")
        else random.Random(customer).sample(_DAY_OFFSETS, 4)
    )
    return (
        rng.choice(["A1", "A1", "a1", "B2", "C3", "", "é4", f"N{rng.randrange(300)}"]),
        rng.choice(["M", "B", "10", "10", "10a", "10A", "20", ""]),
        rng.choice(DESCRIPTIONS),
        rng.choices(
            [rng.randint(1, 6), -2, 0, 1000, 1001, 2**31 - 1, -(2**31)],
            [80, 8, 3, 2, 5, 1, 1],
        )[0],
        START + timedelta(days=rng.choice(day_offsets)) + rng.choice(_TIME_OFFSETS),
        Decimal(rng.choices(_PRICES, [60, 20, 6, 3, 3, 7, 1])[0]),
        customer,
        rng.choice(
            ["United Kingdom"] * 6
            + ["united kingdom", "France", "Éire", "Spain", "Peru", "Fiji", ""]
        ),
    )


def _inject_nulls(rng: random.Random, row: Sequence) -> tuple:
    return tuple(None if rng.random() < 0.03 else value for value in row)


def make_ledger_rows(rng: random.Random) -> list[tuple]:
    """Generate distinct, complete invoice lines with one large visit and some incorrect, null or malformed flags."""
    lines = [_make_random_line(rng) for _ in range(900)]
    lines += [
        (*line[:4], START + timedelta(days=90), line[5], "busy", line[7])
        for line in lines[:300]
    ]

    def make_noisy_flag(value: bool) -> str | None:
        return rng.choices(
            ["ft"[value], "tf"[value], None, "T", "f "], [92, 4, 2, 1, 1]
        )[0]

    return [
        (
            *line,
            make_noisy_flag(line[3] < 0),
            make_noisy_flag(line[2] == "Adjust Bad Debt"),
            make_noisy_flag(line[5] == 0),
            make_noisy_flag(line[2] == "?"),
        )
        for line in dict.fromkeys(lines)
    ]


def make_raw_rows(rng: random.Random) -> list[tuple]:
    """Generate raw invoice lines with nulls in any column and duplicates, some of which differ only in case."""
    lines = [_inject_nulls(rng, _make_random_line(rng)) for _ in range(500)] + [
        (None,) * 8
    ] * 2
    case_variants = [
        (*line[:2], line[2] and line[2].swapcase(), *line[3:])
        for line in rng.sample(lines, 60)
    ]
    lines += case_variants + [lines[0]] * 200
    rng.shuffle(lines)
    return lines


def _make_csv_record(rng: random.Random, line: Sequence) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.2
            else text
        )

    record = ",".join(map(format_field, line))
    return rng.choices(
        [record, record + ",extra", '"' + record, record[:25], ""], [90, 3, 3, 3, 1]
    )[0]


def make_delivery_rows(rng: random.Random, raw_rows: Sequence[tuple]) -> list[tuple]:
    """Generate rows of CSV files that arrive out of ID order and duplicate lines from the raw table and each other."""
    line_pool = [_inject_nulls(rng, _make_random_line(rng)) for _ in range(120)] + list(
        raw_rows[:40]
    )
    rows = []
    for file_id, arrival_day in [(7, 1), (3, 2), (2, 2), (5, 20), (1, 30)]:
        csv_lines = [
            ",".join(LINE_COLUMNS),
            *(_make_csv_record(rng, line) for line in rng.choices(line_pool, k=70)),
        ]
        rows += [
            (file_id, line_number, datetime(2025, 1, arrival_day), text)
            for line_number, text in enumerate(csv_lines, start=1)
        ]
    return rows


def make_upload_rows(rng: random.Random) -> list[tuple]:
    """Generate uploaded purchase rows with duplicates, reused invoice numbers, nulls and malformed dates."""
    malformed_dates = [
        "2025-02-30",
        "2025-1-05",
        "20250105",
        " 2025-01-05",
        "2025-01-05\n",
        "0000-01-01",
        "",
    ]
    rows = []
    for _ in range(500):
        invoice, _, description, quantity, timestamp, price, customer, _ = (
            _make_random_line(rng)
        )
        date_str = (
            rng.choice(malformed_dates)
            if rng.random() < 0.05
            else str(date(2025, 1, 1) + (timestamp - START))
        )
        rows.append(
            _inject_nulls(
                rng, (customer, date_str, invoice, quantity, price, description)
            )
        )
    return rows + rows[:30]


def generate_score_rows(rng: random.Random) -> list[tuple]:
    """Generate score log rows with tied, tightly clustered and invalid probabilities, including single-class models."""
    rows = [
        (-1, "single", "c1", START, 0.25, 1),
        (0, "never valid", "c1", START, float("nan"), 1),
    ]
    for score_id in range(1, 900):
        model = rng.choices(
            ["good", "crowded", "coarse", "no churn", "all churn"], [45, 20, 25, 5, 5]
        )[0]
        score = {
            "crowded": 0.5 + rng.randrange(-40, 40) * 1e-12,
            "coarse": rng.randrange(11) / 10,
        }.get(model, rng.random())
        label = {
            "no churn": 0,
            "all churn": 1,
            "crowded": int(rng.random() < 0.05),
        }.get(model, int(rng.random() < score**4))
        rows.append(
            (
                score_id,
                model,
                rng.choices(
                    [None, "busy", "Guest", f"c{rng.randrange(70)}"], [3, 33, 2, 62]
                )[0],
                START + timedelta(days=rng.randrange(0, 80, 10)),
                rng.choices(
                    [score, None, float("nan"), float("inf"), -0.1, 1.5],
                    [94, 2, 1, 1, 1, 1],
                )[0],
                rng.choices([label, None, 2], [92, 6, 2])[0],
            )
        )
    return rows


def generate_random_tree(
    rng: random.Random, features: Sequence[str], num_leaves: int
) -> list[dict]:
    """Generate a decision tree of random shape, allowing repeated and contradictory splits on the same feature."""
    nodes: list[dict] = []

    def build_subtree(subtree_leaves: int) -> dict:
        node = dict.fromkeys(TREE_NODE_SCHEMA.names) | {"node": len(nodes)}
        nodes.append(node)
        if subtree_leaves == 1:
            node.update(leaf_value=rng.uniform(-1, 1), cover=rng.randint(1, 50))
            return node
        left_leaves = rng.randrange(1, subtree_leaves)
        left = build_subtree(left_leaves)
        right = build_subtree(subtree_leaves - left_leaves)
        node.update(
            feature=rng.choice(features),
            threshold=rng.choice([0.0, 0.5, 1.0, 2.0, 7.301, 30.701]),
            left_node=left["node"],
            right_node=right["node"],
            cover=left["cover"] + right["cover"],
        )
        return node

    build_subtree(num_leaves)
    rng.shuffle(nodes)
    return nodes


def generate_training_feature_rows(rng: random.Random) -> list[tuple]:
    """Generate feature rows with tied deciles and non-finite values. The last feature is always null."""
    values = [0.0] * 6 + [
        0.5,
        1.0,
        2.0,
        7.301,
        30.701,
        None,
        float("nan"),
        float("-inf"),
    ]
    return [(row_id, *rng.choices(values, k=5), None) for row_id in range(73)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. No tree splits on the last feature."""
    rng = random.Random(seed)
    raw_rows = make_raw_rows(rng)
    return {
        "invoice_lines": raw_rows,
        "invoice_files": make_delivery_rows(rng, raw_rows),
        "ledger_export": make_ledger_rows(rng),
        "scoring_uploads": make_upload_rows(rng),
        "score_log": generate_score_rows(rng),
        "category_keywords": KEYWORDS,
        "deployed_trees": [
            (i, generate_random_tree(rng, LEAN_FEATURES[:-1], n))
            for i, n in enumerate([1, 2, 9, 31, 70])
        ],
        "deployed_training_rows": generate_training_feature_rows(rng),
    }
