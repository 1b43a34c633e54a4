"""Helpers for comparing Spark results with the reference SQL, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.definitions import build_sql_definition
from ledgerlens.schemas import INPUT_TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``name``."""
    return run_sql(build_sql_definition(name), data_dir)


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use the relative ``tolerance``."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_reference_sql(
    actual_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the reference SQL for ``name``."""
    actual = actual_df.toArrow()
    expected = run_reference_sql(name, data_dir)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} should be {schemas[1]}"
    has_float32 = pa.float32() in actual.schema.types
    assert_rows_equal(actual, to_sorted_rows(expected), 2e-7 if has_float32 else 1e-9)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def compute_pairwise_auc(
    scores: Sequence[float], labels: Sequence[int]
) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pair_signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float(pair_signs.mean() + 1) / 2 if pair_signs.size else None
