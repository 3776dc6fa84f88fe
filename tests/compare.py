"""Helpers for comparing Spark DataFrames with expected results, ignoring row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples. Floats only break ties, so rounding cannot reorder rows."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    tuples = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        tuples,
        key=lambda row: (str([v for v in row if type(v) is not float]), str(row)),
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _normalize_schema(table: pa.Table) -> list[tuple]:
    def normalize_type(data_type: pa.DataType):
        return (
            [normalize_type(data_type.value_type)]
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def read_report(output_dir: Path, name: str) -> pd.DataFrame:
    """Read a CSV report from a job's output directory."""
    part_files = sorted((output_dir / "reports" / f"{name}.csv").glob("part-*"))
    return pd.concat(map(pd.read_csv, part_files), ignore_index=True)


def pairwise_auroc(y: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUROC by comparing every positive case with every negative case."""
    y, scores = np.asarray(y), np.asarray(scores)
    return (np.sign(scores[y == 1][:, None] - scores[y == 0]).mean() + 1) / 2


def macro_auroc(cases: pd.DataFrame, split: str, score_col: str = "score") -> float:
    """Compute the mean per-label AUROC over the scored cases in one split."""
    scored_cases = cases[(cases.split == split) & cases[score_col].notna()]
    return np.mean(
        [
            pairwise_auroc(group.y, group[score_col])
            for _, group in scored_cases.groupby("label")
        ]
    )
