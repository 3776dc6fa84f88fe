"""Aggregate and deduplicate groups of any size. Every operator reduces map-side before shuffling."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wardlens.functions.numbers import nan_to_null
from wardlens.session import create_small_df


def distinct_keys(df: DataFrame, keys: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return df.select(*keys).distinct()


def first_non_null(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return each column's first non-null, non-NaN value per key.

    Columns are aggregated independently, so an output row may combine several source rows.
    """
    dtypes = dict(df.dtypes)

    def first_valid(name: str) -> Column:
        value = (
            nan_to_null(F.col(name))
            if dtypes[name] in ("float", "double")
            else F.col(name)
        )
        return F.min_by(value, F.when(value.isNotNull(), F.col(order_by))).alias(name)

    return df.groupBy(key).agg(*map(first_valid, columns))


def limit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a task sends at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ``order_by`` order."""
    return limit_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def stage_counts(
    stages: Mapping[str, DataFrame], observed_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Count rows and distinct patients per stage, numbering the stages from 1 in the given order.

    To avoid recomputing an expensive stage, count its rows during the write and pass the result in
    ``observed_counts``. Any DataFrame with the same patients can then be passed for that stage.
    """
    names, observed_counts = list(stages), observed_counts or {}
    stage_dfs = [
        df.select(
            F.lit(stage_no), "subject_id", F.lit(int(name not in observed_counts))
        )
        for stage_no, (name, df) in enumerate(stages.items(), start=1)
    ]
    # These rows carry the observed counts and also keep empty stages in the result.
    base_rows = [
        (i, None, observed_counts.get(name, 0)) for i, name in enumerate(names, 1)
    ]
    schema = "stage_no int, subject_id bigint, weight bigint"
    return (
        reduce(
            DataFrame.union,
            stage_dfs,
            create_small_df(stage_dfs[0].sparkSession, base_rows, schema),
        )
        .groupBy("stage_no", "subject_id")
        .agg(F.sum("weight").alias("n_rows"))
        .groupBy("stage_no")
        .agg(
            F.element_at(F.lit(names), F.col("stage_no")).alias("stage"),
            F.sum("n_rows").alias("n_rows"),
            F.count("subject_id").alias("n_patients"),
        )
        .sortWithinPartitions("stage_no")
    )


def write_and_count(write_fn: Callable[[DataFrame], object], df: DataFrame) -> int:
    """Write a DataFrame and return its row count. Retried tasks are counted only once."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("n_rows")))
    return observation.get["n_rows"]


def pool_sequence(
    df: DataFrame, key: str, vector: Column, vector_size: int
) -> DataFrame:
    """Mean- and max-pool each key's vectors element-wise into ``pooled``, with the means first.

    Null and NaN elements are skipped; ``n_vectors`` is the row count.
    """
    elements = [nan_to_null(vector[i]) for i in range(vector_size)]
    pooled = F.array(*map(F.avg, elements), *map(F.max, elements))
    return df.groupBy(key).agg(F.count("*").alias("n_vectors"), pooled.alias("pooled"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: row, null and distinct counts, and total length for strings."""

    def build_entry(name: str, dtype: str) -> Column:
        # Adding 0 normalises -0.0 to 0.0; they are equal but cast to different strings.
        value = F.col(name) + 0 if dtype == "double" else F.col(name)
        return F.struct(
            F.lit(name), F.lit(dtype == "string"), value.cast("string"), F.lit(1)
        )

    unpivoted = [
        df.select(
            F.lit(table),
            F.inline(F.array(*[build_entry(*field) for field in df.dtypes])),
        )
        for table, df in tables.items()
    ]
    # Zero-weight placeholder rows keep the columns of empty tables in the result.
    placeholders = [
        (table, name, dtype == "string", None, 0)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    schema = "table_name string, column_name string, is_text boolean, value string, weight int"
    keys = ["table_name", "column_name", "is_text"]
    frequency = F.col("times")
    value = F.col("value")
    n_chars = F.sum(frequency * F.coalesce(F.length(value), F.lit(0)))
    return (
        reduce(
            DataFrame.union,
            unpivoted,
            create_small_df(unpivoted[0].sparkSession, placeholders, schema),
        )
        .groupBy(*keys, value)
        .agg(F.sum("weight").alias("times"))
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(frequency * value.isNull().cast("int")).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.when(F.col("is_text"), n_chars).alias("n_chars"),
        )
        .drop("is_text")
    )
