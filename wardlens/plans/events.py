"""Jobs that align events to stay start times, aggregate them by hour, and audit the event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.events import (
    attach_anchor,
    channel_quantiles,
    extract_channel_readings,
    count_outcomes,
    filter_first_day_events,
    in_horizon,
    approx_item_counts,
    get_latest_per_cell,
    get_stay_anchors,
)
from wardlens.operators.groups import distinct_keys, first_non_null
from wardlens.operators.series import coverage_by_cell
from wardlens.plans.inputs import load_event_logs
from wardlens.session import repartition_for_aggregation
from wardlens.sources.delivery import Delivery


def load_valid_events(source: Delivery) -> DataFrame:
    """Load the chart and lab readings that fall within the first day of any stay."""
    return filter_first_day_events(
        load_event_logs(source), get_stay_anchors(source["stays"])
    )


def anchor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid readings with their hour offset from the start of the stay.

    Readings outside the first-day window are included.
    """
    source = Delivery(spark, data_dir)
    events = attach_anchor(
        extract_channel_readings(load_event_logs(source)),
        get_stay_anchors(source["stays"]),
    )
    timestamped_events = events.filter(F.col("charttime").isNotNull()).withColumn(
        "in_window", in_horizon()
    )
    return (
        repartition_for_aggregation(timestamped_events, "seq")
        .distinct()
        .select(
            "channel",
            "seq",
            "subject_id",
            "hadm_id",
            "anchor",
            "charttime",
            "hour",
            "in_window",
            "valuenum",
        )
    )


def hourly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last logged reading and event count per patient, first-day hour and channel."""
    event_count = F.count_distinct("seq").alias("n_events")
    return get_latest_per_cell(
        repartition_for_aggregation(
            load_valid_events(Delivery(spark, data_dir)), "seq"
        ),
        event_count,
    )


def event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by outcome: kept in a series, overwritten, or dropped (by reason)."""
    source = Delivery(spark, data_dir)
    return count_outcomes(load_event_logs(source), get_stay_anchors(source["stays"]))


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of patients with a reading per channel and hour.

    Useful for detecting incorrect item IDs.
    """
    source = Delivery(spark, data_dir)
    cells = get_latest_per_cell(load_valid_events(source))
    return coverage_by_cell(cells, distinct_keys(source["stays"]).count())


def first_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each column per patient in ``chart_events``."""
    columns = ["seq", "hadm_id", "charttime", "valuenum", "valueuom"]
    chart_events = Delivery(spark, data_dir).read(
        "chart_events", ["subject_id", *columns]
    )
    return first_non_null(chart_events, "subject_id", columns, "seq").withColumnRenamed(
        "seq", "first_seq"
    )


def approx_item_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and admission counts per item to guide channel selection."""
    return approx_item_counts(load_event_logs(Delivery(spark, data_dir)))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's range and percentiles to detect outliers that skew normalisation."""
    return channel_quantiles(
        extract_channel_readings(load_event_logs(Delivery(spark, data_dir)))
    )
