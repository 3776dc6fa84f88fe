"""Deterministic, exact-size sampling and dataset splits.

Rows are ranked by a seeded hash of a unique key and selected up to a quota, so results depend only
on the keys and the seed, never on partitioning or row order.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.clinical import SEED
from wardlens.functions.draws import random_sort_key
from wardlens.functions.encoding import map_category
from wardlens.operators.ordering import assign_index, rank_in_strata

# Samples up to this size use a top-k query to avoid a full sort.
_TOP_K_ROWS = 10_000


def _draw(
    df: DataFrame, key: str, stratum: Column, salt: str, seed: int
) -> tuple[DataFrame, dict]:
    return rank_in_strata(df, stratum, [random_sort_key(salt, seed, key), key], "_draw")


def _allocate_quotas(sizes: Mapping, share: float) -> dict:
    """Allocate ``share`` of all rows, rounded up, across strata by the largest remainder method."""
    total = sum(sizes.values())
    n_sampled = math.ceil(total * Fraction(str(share)))
    exact = {
        stratum: Fraction(n_sampled * size, total or 1)
        for stratum, size in sizes.items()
    }
    quotas = {stratum: math.floor(quota) for stratum, quota in exact.items()}
    by_remainder = sorted(sizes, key=lambda stratum: quotas[stratum] - exact[stratum])
    for stratum in by_remainder[: n_sampled - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _within_quota(stratum: Column, quotas: Mapping) -> Column:
    return F.col("_draw") < map_category(stratum, quotas)


def shuffle_rows(df: DataFrame, key: str = "subject_id", seed: int = SEED) -> DataFrame:
    """Add ``row_idx``, each row's zero-based index in a uniformly random order."""
    return assign_index(df, [random_sort_key("shuffle", seed, key), key])


def balance_classes(
    df: DataFrame, is_positive: Column, key: str = "subject_id", seed: int = SEED
) -> DataFrame:
    """Undersample negatives: flag all positives and up to as many random negatives as ``kept``.

    ``n_kept`` is the number of flagged rows.
    """
    ranked, sizes = _draw(df, key, is_positive, "balance", seed)
    n_positive = sizes.get(True, 0)
    n_negative = sizes.get(False, 0)
    return ranked.select(
        *df.columns,
        (F.col("_draw") < n_positive).alias("kept"),
        F.lit(n_positive + min(n_positive, n_negative)).cast("bigint").alias("n_kept"),
    )


def sample_exact(
    df: DataFrame,
    n: int,
    key: str = "subject_id",
    seed: int = SEED,
    allow_fewer: bool = False,
) -> DataFrame:
    """Sample ``n`` rows without replacement and add a zero-based ``sample_idx``.

    If there are fewer than ``n`` rows, raise ``ValueError``, or return them all if ``allow_fewer``.
    """
    pool = (
        df.orderBy(random_sort_key("sample", seed, key), key).limit(n)
        if n <= _TOP_K_ROWS
        else df
    )
    ranked, sizes = _draw(pool, key, F.lit(True), "sample", seed)
    available = sum(sizes.values())
    if available < n and not allow_fewer:
        raise ValueError(f"Cannot draw {n} rows from a table of {available}.")
    sample = ranked.filter(F.col("_draw") < n)
    return sample.select(F.col("_draw").cast("int").alias("sample_idx"), *df.columns)


def split_stratified(
    df: DataFrame,
    stratum: Column,
    key: str = "subject_id",
    share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'validation' for ``share`` of the rows, rounded up, and 'train' for the rest.

    Validation rows are allocated to strata in proportion to their size.
    """
    ranked, sizes = _draw(df, key, stratum, "split", seed)
    split = F.when(
        _within_quota(stratum, _allocate_quotas(sizes, share)), "validation"
    ).otherwise("train")
    return ranked.select(*df.columns, split.alias("split"))


def split_random(
    df: DataFrame, key: str, share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split`` as in :func:`split_stratified`, but without stratification."""
    return split_stratified(df, F.lit(True), key, share, seed)


def split_three_way(
    df: DataFrame,
    stratum: Column,
    key: str = "subject_id",
    share: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: hold out ``share`` of the rows from 'train', half of them as 'test' and the
    rest as 'validation'. Both splits are stratified, round up and use the same random ranking.
    """
    ranked, sizes = _draw(df, key, stratum, "split", seed)
    holdout_quotas = _allocate_quotas(sizes, share)
    split = (
        F.when(_within_quota(stratum, _allocate_quotas(holdout_quotas, 0.5)), "test")
        .when(_within_quota(stratum, holdout_quotas), "validation")
        .otherwise("train")
    )
    return ranked.select(*df.columns, split.alias("split"))
