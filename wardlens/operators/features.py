"""Build the patient feature table and scale model inputs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.clinical import CHANNELS, LABELS, LOG_ITEMS
from wardlens.functions.numbers import format_metric
from wardlens.operators.cohort import first_curated_path
from wardlens.operators.columns import array_to_columns, select_features
from wardlens.operators.events import (
    LogItems,
    Logs,
    filter_first_day_events,
    get_latest_per_cell,
    get_stay_anchors,
)
from wardlens.operators.groups import distinct_keys
from wardlens.operators.joins import align_to_spine, lookup_entities, lookup_or_default
from wardlens.operators.series import (
    STATISTICS,
    ChannelScale,
    densify,
    fit_scales,
    select_series,
    series_summary,
    add_summary_features,
    zscore_global,
)
from wardlens.session import checkpoint, materialize

FEATURE_NAMES = tuple(
    f"{channel}_{statistic}" for statistic in STATISTICS for channel in CHANNELS
)
FEATURE_COLUMNS = tuple(f"feat_{i}" for i in range(len(FEATURE_NAMES)))
SCALING_SCHEMA = "feature string, mean double, deviation double"


class FeatureScale(NamedTuple):
    """Fitted scaling statistics for one feature; both are None if no training row has a value."""

    feature: str
    mean: float | None
    deviation: float | None


def normalise_cells(
    cells: DataFrame, members: DataFrame, channel_counts: Sequence[int]
) -> tuple[DataFrame, list[ChannelScale]]:
    """Return the members' normalised grid and the fitted scales, for reuse on new patients."""
    grid = checkpoint(densify(cells, members, sum(channel_counts)))
    scales = fit_scales(grid, channel_counts)
    return zscore_global(grid, scales), scales


def build_series(
    logs: Logs,
    stays: DataFrame,
    cohort: DataFrame,
    items: LogItems = LOG_ITEMS,
    scales: list[ChannelScale] | None = None,
) -> tuple[DataFrame, list[ChannelScale]]:
    """Return each member's time series for the first ICU day, normalised per log, and the scales.

    The scales are fitted on the cohort unless ``scales`` is provided.
    """
    members = materialize(distinct_keys(cohort))
    cells = get_latest_per_cell(
        filter_first_day_events(logs, get_stay_anchors(stays, members), items)
    )
    if scales is not None:
        return zscore_global(densify(cells, members, len(scales)), scales), scales
    return normalise_cells(cells, members, [len(items[log]) for log in logs])


def assemble_feature_table(
    cohort: DataFrame, patients: DataFrame, series: DataFrame, images: DataFrame
) -> DataFrame:
    """Join each member's labels, ``image_path``, ``series`` and features onto the cohort.

    A member without a patient row or a series fails the job; one without images gets an empty path.
    """
    labelled = align_to_spine(
        patients.select("subject_id", *LABELS), cohort, "patient row"
    )
    with_image = lookup_or_default(
        labelled, first_curated_path(images), "image_path", ""
    )
    series_features = add_summary_features(select_series(series))
    joined = align_to_spine(series_features, with_image, "series")
    return array_to_columns(joined, "features", FEATURE_COLUMNS)


def build_display_cards(
    features: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return formatted channel means and a series summary per requested patient (default: all)."""
    renamed = select_features(
        features, "feat_", FEATURE_NAMES, ["subject_id", "series"]
    )
    mean_columns = FEATURE_NAMES[: len(CHANNELS)]
    selected = lookup_entities(
        requests, [renamed.select("subject_id", *mean_columns, "series")]
    )
    metric_columns = [*mean_columns, "series_mean", "series_std"]
    return series_summary(selected).withColumns(
        {name: format_metric(F.col(name), 3) for name in metric_columns}
    )


def fit_scaling(train_df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute each feature's mean and population standard deviation (1 if constant), skipping nulls."""

    def mean_and_stddev(name: str) -> Column:
        stddev = F.when(F.min(name) == F.max(name), 1.0).otherwise(F.stddev_pop(name))
        return F.struct(F.avg(name), stddev)

    stats = train_df.agg(*map(mean_and_stddev, features)).first()
    return [FeatureScale(name, *values) for name, values in zip(features, stats)]


def standard_scale(df: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Standardise features using previously fitted statistics, preserving nulls."""

    def standardise(scale: FeatureScale) -> Column:
        mean, stddev = (F.lit(value).cast("double") for value in scale[1:])
        return (F.col(scale.feature) - mean) / stddev

    return df.withColumns({scale.feature: standardise(scale) for scale in scales})
