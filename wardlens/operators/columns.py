"""Helpers for validating, selecting and reshaping DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing)}."
        )


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing ones, ignoring case."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, overwriting existing columns of the same name."""
    temp_col = unused_name(df, "_fields")
    with_struct = df.withColumn(temp_col, struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def extended_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the DataFrame's schema with the fields in ``extra_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``mapping`` and rename them."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    Spark inlines a regular column's expression into every filter that references it. It cannot
    inline the output of a generator, even one that yields a single value.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given data types."""
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def fill_missing(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace null and NaN in the given columns, typically after a left join."""
    return df.fillna(value, list(columns))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any given column. Null checks are pushed down to the scan."""
    non_null = reduce(
        DataFrame.where, [F.col(name).isNotNull() for name in columns], df
    )
    return non_null.dropna(subset=list(columns))


def select_features(
    df: DataFrame,
    prefix: str,
    names: Sequence[str],
    required: Sequence[str] = ("subject_id",),
) -> DataFrame:
    """Select ``required`` and the numbered ``prefix`` columns, renaming the latter to ``names``.

    Raises a ``ValueError`` unless there is exactly one numbered column per name.
    """
    renames = {f"{prefix}{i}": name for i, name in enumerate(names)}
    n_found = sum(name.startswith(prefix) for name in df.columns)
    if n_found != len(names):
        raise ValueError(f"Expected {len(names)} {prefix} columns but found {n_found}.")
    require_columns(df, [*required, *renames])
    return project_rename(df, {name: name for name in required} | renames)


def array_to_columns(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one named column per element."""
    element_exprs = [f"`{column}`[{i}] AS `{name}`" for i, name in enumerate(names)]
    return df.selectExpr("*", *element_exprs).drop(column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)
