"""Build, normalise and summarise fixed-length hourly time series.

A grid has one row per patient. ``readings`` is a nested array indexed by hour and then channel,
with null for missing values; ``series`` has the same shape with the nulls filled. Because the shape
is fixed, transformations after :func:`densify` are row-wise and need no further shuffle.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.clinical import CHANNELS, HOURS, SEED
from wardlens.functions.arrays import array_mean, array_std
from wardlens.functions.draws import random_sort_key
from wardlens.functions.numbers import format_metric
from wardlens.operators.columns import array_to_columns
from wardlens.session import repartition_for_aggregation, get_parallelism

SCALE_SCHEMA = "channel int, mean double, std double"
STATISTICS = ("mean", "std", "min", "max")
_EPSILON = 1e-6


class ChannelScale(NamedTuple):
    """Mean and standard deviation used to normalise a channel; both None for an empty cohort."""

    channel: int
    mean: float | None
    std: float | None


def densify(
    cells: DataFrame,
    spine: DataFrame,
    n_channels: int = len(CHANNELS),
    hours: int = HOURS,
    keys: Sequence[str] = ("subject_id",),
) -> DataFrame:
    """Build dense ``readings`` for every key in ``spine``, including keys with no events.

    Values are not forward-filled. The spine keys are unioned with the cells, so one shuffle covers
    both the aggregation and the join. Each key has at most ``hours * n_channels`` cells, so skew
    is not a concern.
    """
    channel = F.col("channel")
    value = F.col("value")
    hour = F.col("hour")
    hour_values = F.array(
        *[F.max(F.when(channel == i, value)) for i in range(n_channels)]
    )
    by_hour = F.map_from_entries(
        F.collect_list(F.when(hour.isNotNull(), F.struct(hour, "values")))
    )
    null_values = F.array_repeat(F.lit(None).cast("double"), n_channels)
    readings = F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)),
        lambda hour_idx: F.coalesce(F.try_element_at("by_hour", hour_idx), null_values),
    )
    return (
        cells.select(*keys, hour, channel, value)
        .unionByName(spine.select(*keys), allowMissingColumns=True)
        .repartition(get_parallelism(cells.sparkSession), *keys)
        .groupBy(*keys, hour)
        .agg(hour_values.alias("values"))
        .groupBy(*keys)
        .agg(by_hour.alias("by_hour"), F.bool_or(hour.isNull()).alias("in_spine"))
        .filter("in_spine")
        .select(*keys, readings.alias("readings"))
    )


def or_zero(value: Column) -> Column:
    """Replace a null value with 0."""
    return F.coalesce(value, F.lit(0.0))


def zero_fill(readings: Column) -> Column:
    """Fill null readings with 0, keeping the original units."""
    return F.transform(readings, lambda hour: F.transform(hour, or_zero))


def fit_scales(grid: DataFrame, block_sizes: Iterable[int]) -> list[ChannelScale]:
    """Fit a mean and population standard deviation per block of channels, counting nulls as 0."""
    block_ids = [block for block, size in enumerate(block_sizes) for _ in range(size)]
    cells = grid.select(F.explode("readings").alias("hour")).select(
        F.posexplode("hour")
    )
    value = or_zero(F.col("col"))
    stats = cells.groupBy(F.lit(block_ids)[F.col("pos")]).agg(
        F.avg(value), F.stddev_pop(value)
    )
    stats_by_block = {block: (mean, std) for block, mean, std in stats.collect()}
    return [
        ChannelScale(channel, *stats_by_block.get(block, (None, None)))
        for channel, block in enumerate(block_ids)
    ]


def get_channel_scale(
    scales: Sequence[ChannelScale], channel: Column
) -> tuple[Column, Column]:
    """Look up the mean and standard deviation for a channel."""
    _, means, stds = zip(*sorted(scales))
    return tuple(
        F.lit(list(values)).cast("array<double>")[channel] for values in (means, stds)
    )


def zscore_global(grid: DataFrame, scales: Sequence[ChannelScale]) -> DataFrame:
    """Add ``series``: the zero-filled readings, z-score normalised with ``scales``.

    ``padding`` holds each channel's normalised fill value, to distinguish it from real readings.
    """

    def normalise(value: Column, channel: Column) -> Column:
        mean, std = get_channel_scale(scales, channel)
        return (or_zero(value) - mean) / (std + _EPSILON)

    series = F.transform("readings", lambda hour: F.transform(hour, normalise))
    null_values = F.array_repeat(F.lit(None).cast("double"), len(scales))
    return grid.withColumns(
        {"series": series, "padding": F.transform(null_values, normalise)}
    )


def select_series(grid: DataFrame) -> DataFrame:
    """Select ``subject_id``, ``series`` and, if the series is normalised, ``padding``."""
    return grid.select("subject_id", "series", *{"padding"}.intersection(grid.columns))


def concat_channels(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join two ``series`` tables by patient, appending the right channels to the left ones."""
    left = select_series(left_df).alias("left")
    right = select_series(right_df).alias("right")
    combined = F.zip_with("left.series", "right.series", lambda x, y: F.concat(x, y))
    columns = [combined.cast("array<array<double>>").alias("series")]
    if "padding" in left.columns and "padding" in right.columns:
        padding = F.concat("left.padding", "right.padding").cast("array<double>")
        columns.append(padding.alias("padding"))
    # Use a sort-merge join: padded series compress so well that their on-disk size could trigger
    # an unsafe broadcast.
    return left.join(right.hint("merge"), "subject_id").select("subject_id", *columns)


def explode_cells(grid: DataFrame) -> DataFrame:
    """Explode a normalised grid into one row per patient, hour and channel."""
    hourly = grid.select("subject_id", F.posexplode(F.arrays_zip("readings", "series")))
    cells = hourly.select(
        "subject_id",
        F.col("pos").alias("hour"),
        "col.series",
        F.posexplode("col.readings").alias("channel", "reading"),
    )
    return cells.select(
        "subject_id",
        "hour",
        "channel",
        F.col("reading").isNotNull().alias("observed"),
        or_zero(F.col("reading")).alias("raw_value"),
        F.col("series")[F.col("channel")].alias("value"),
    )


def explode_hours(
    grid: DataFrame, series: Column, keys: Sequence[str] = ("subject_id",)
) -> DataFrame:
    """Explode a series into one row per key and ``hour``, with the channels in ``values``."""
    return grid.select(*keys, F.posexplode(series).alias("hour", "values"))


def transpose_series(series: Column) -> Column:
    """Transpose a series from shape (hours, channels) to (channels, hours)."""
    return F.transform(
        series[0], lambda _, channel: F.transform(series, lambda hour: hour[channel])
    )


def channel_summary(
    cells: DataFrame,
    spine: DataFrame | None = None,
    n_channels: int = len(CHANNELS),
    hours: int = HOURS,
) -> DataFrame:
    """Compute statistics per patient and channel over all hours, treating missing hours as 0.

    The zeros are accounted for arithmetically rather than materialised. Patients in ``spine`` get
    a row for every channel, including channels with no readings.
    """
    if spine is not None:
        channels = F.explode(F.sequence(F.lit(0), F.lit(n_channels - 1))).alias(
            "channel"
        )
        cells = cells.unionByName(
            spine.select("subject_id", channels), allowMissingColumns=True
        )
        cells = repartition_for_aggregation(cells, "subject_id")
    n_observed = F.count("value")
    mean = or_zero(F.avg("value"))
    observed_frac = n_observed / hours
    padding = F.when(n_observed < hours, 0.0)
    variance = observed_frac * (
        or_zero(F.var_pop("value")) + (1 - observed_frac) * mean * mean
    )
    return cells.groupBy("subject_id", "channel").agg(
        n_observed.cast("int").alias("n_observed"),
        (observed_frac * mean).alias("mean_value"),
        F.sqrt(variance).alias("std_value"),
        F.least(F.min("value"), padding).alias("min_value"),
        F.greatest(F.max("value"), padding).alias("max_value"),
    )


def add_summary_features(grid: DataFrame) -> DataFrame:
    """Add ``features``: all ``series`` channel means, then standard deviations, minima, maxima."""
    features = F.concat(
        "_means",
        F.zip_with("_channels", "_means", array_std),
        F.transform("_channels", F.array_min),
        F.transform("_channels", F.array_max),
    )
    return (
        grid.withColumn("_channels", transpose_series(F.col("series")))
        .withColumn("_means", F.transform("_channels", array_mean))
        .select(*grid.columns, features.alias("features"))
    )


def series_summary(grid: DataFrame) -> DataFrame:
    """Replace ``series`` with its shape and the mean and standard deviation of all its values."""
    series, values = F.col("series"), F.col("_values")
    return (
        grid.withColumns({"n_hours": F.size(series), "n_channels": F.size(series[0])})
        .withColumn("_values", F.flatten(series))
        .withColumn("series_mean", array_mean(values))
        .withColumn("series_std", array_std(values, F.col("series_mean")))
        .drop("series", "_values")
    )


def coverage(grid: DataFrame, n_channels: int, hours: int = HOURS) -> DataFrame:
    """Return one row with the grid's shape, observed and non-zero cell counts, and coverage.

    Uses the raw readings, because normalisation would make the padding look like observed data.
    """
    observed = F.array_compact(F.flatten("readings"))
    nonzero = F.filter(observed, lambda value: value != 0)
    totals = grid.agg(
        F.count("*").alias("n_patients"),
        F.lit(hours).alias("n_hours"),
        F.lit(n_channels).alias("n_channels"),
        (F.count("*") * hours * n_channels).alias("total_cells"),
        F.coalesce(F.sum(F.size(nonzero)), F.lit(0)).alias("nonzero_cells"),
        F.coalesce(F.sum(F.size(observed)), F.lit(0)).alias("observed_cells"),
    )
    nonzero_frac = F.try_divide("nonzero_cells", "total_cells")
    return totals.withColumn("coverage", format_metric(nonzero_frac, 4))


def coverage_by_cell(
    cells: DataFrame,
    n_patients: int,
    n_channels: int = len(CHANNELS),
    hours: int = HOURS,
) -> DataFrame:
    """Count patients with a reading per channel and hour, including combinations with none."""
    spine = cells.sparkSession.range(n_channels, numPartitions=1).select(
        F.col("id").cast("int").alias("channel"),
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"),
    )
    n_nonzero = F.count_if(F.col("value") != 0)
    patient_count = F.lit(n_patients).cast("bigint")
    return (
        cells.unionByName(spine, allowMissingColumns=True)
        .groupBy("channel", "hour")
        .agg(
            patient_count.alias("n_patients"),
            F.count("value").alias("n_observed"),
            n_nonzero.alias("n_nonzero"),
            F.try_divide(n_nonzero, patient_count).alias("coverage"),
        )
    )


def preview_entity(
    grid: DataFrame, channels: Sequence[str], seed: int = SEED, hours: int = 10
) -> DataFrame:
    """Preview the first ``hours`` hours of one randomly sampled patient's ``series``."""
    patient = grid.orderBy(
        random_sort_key("preview", seed, "subject_id"), "subject_id"
    ).limit(1)
    return array_to_columns(
        explode_hours(patient, F.slice("series", 1, hours)), "values", channels
    )
