"""Hourly cells, series and summaries streamed from the event logs. Stays and cohort are static."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import HOURS, LAB_ITEMS, LOG_ITEMS
from wardlens.functions.numbers import nan_to_num
from wardlens.operators.events import (
    CELL_KEYS,
    CELL_SCHEMA,
    attach_anchor,
    extract_channel_readings,
    filter_horizon,
    filter_first_day_events,
    get_latest_per_cell,
    merge_cells,
    get_stay_anchors,
)
from wardlens.operators.features import normalise_cells
from wardlens.operators.groups import distinct_keys
from wardlens.operators.series import explode_cells, channel_summary
from wardlens.plans.inputs import load_icu_xrays
from wardlens.session import materialize
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs
from wardlens.sources.snapshots import SnapshotTable
from wardlens.sources.updates import UpsertTable
from wardlens.streaming.feed import Feed, BatchWriter

SUMMARY_SCHEMA = """
    subject_id bigint, channel int, n_observed int,
    mean_value double, std_value double, min_value double, max_value double"""


def get_cell_table(outputs: Outputs) -> UpsertTable:
    """Return a job's cell table, where the highest ``seq`` wins regardless of arrival order."""
    return UpsertTable(
        outputs.spark, outputs.path("cells"), CELL_SCHEMA, CELL_KEYS, precedence="seq"
    )


def _stream_log_cells(
    source: Delivery,
    feed: Feed,
    outputs: Outputs,
    log_name: str,
    members: DataFrame,
    write_batch: BatchWriter,
) -> None:
    """Pass the latest reading per cell in each micro-batch of a log to ``write_batch``."""
    anchors = materialize(get_stay_anchors(source["stays"], members))

    def write_cells(number: int, readings: DataFrame) -> None:
        write_batch(
            number,
            get_latest_per_cell(filter_horizon(attach_anchor(readings, anchors))),
        )

    feed.run(
        extract_channel_readings({log_name: feed.read(source.spark, log_name)}),
        outputs,
        write_cells,
    )


def stream_vital_cells(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Upsert each candidate's hourly vital signs from the chart events stream into ``cells``."""
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "vital-stream")
    cell_table = get_cell_table(outputs)
    members = distinct_keys(load_icu_xrays(source))
    _stream_log_cells(source, feed, outputs, "chart_events", members, cell_table.write)
    return cell_table.read()


def stream_lab_series(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Upsert the candidates' raw lab cells and publish the full normalised series as ``labs``.

    Any new reading shifts the global mean, so the series is republished in full: after every
    micro-batch if the feed has a trigger interval, otherwise once at the end. Readers open it as a
    :class:`SnapshotTable`, which serves the previous snapshot until the new one is complete.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "lab-stream")
    cell_table = get_cell_table(outputs)
    members = materialize(distinct_keys(load_icu_xrays(source)))
    snapshots = SnapshotTable(spark, outputs.path("labs"))

    def publish_snapshot() -> DataFrame:
        grid, _ = normalise_cells(cell_table.read(), members, [len(LAB_ITEMS)])
        return snapshots.publish(grid)

    def write_batch(number: int, batch_df: DataFrame) -> None:
        cell_table.write(number, batch_df)
        if feed.interval:
            publish_snapshot()

    _stream_log_cells(source, feed, outputs, "lab_events", members, write_batch)
    return explode_cells(publish_snapshot())


def _get_latest_per_hour(readings: DataFrame) -> DataFrame:
    """Collect each hour's last logged reading into an ``hours`` array per patient and channel."""
    seq_by_hour = (F.when(F.col("hour") == hour, F.col("seq")) for hour in range(HOURS))
    hourly_values = F.array(*[F.max_by("valuenum", seq) for seq in seq_by_hour])
    return readings.groupBy("subject_id", "channel").agg(hourly_values.alias("hours"))


def stream_channel_summary(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Upsert first-day statistics per patient and channel from both event logs into ``summaries``.

    The state holds the 24 cells of each patient and channel. Statistics are recomputed from them
    for every channel a micro-batch updates, so superseded readings do not affect the result.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "summary-stream")
    keys = ["subject_id", "channel"]
    summary_table = UpsertTable(spark, outputs.path("summaries"), SUMMARY_SCHEMA, keys)

    def write_batch(number: int, channels: DataFrame) -> None:
        cells = channels.select(
            *keys, F.posexplode("hours").alias("hour", "value")
        ).dropna()
        cells = cells.withColumn("value", nan_to_num(F.col("value")))
        summary_table.write(number, channel_summary(cells))

    logs = {log_name: feed.read(spark, log_name) for log_name in LOG_ITEMS}
    readings = filter_first_day_events(
        logs, materialize(get_stay_anchors(source["stays"]))
    )
    feed.run_with_state(
        readings.select(*CELL_KEYS, "seq", "valuenum"),
        _get_latest_per_hour,
        outputs,
        write_batch,
    )
    return summary_table.read()


def merge_delivery(
    cell_table: UpsertTable, number: int, events: DataFrame, stays: DataFrame
) -> DataFrame:
    """Merge the chart events of delivery ``number`` (0-based) into the cell table.

    Earlier deliveries' events are not read, and only changed cells are written. Returns the merged
    table with each cell's ``merge_action``. An interrupted merge is safe to rerun.
    """
    incoming = get_latest_per_cell(
        filter_first_day_events({"chart_events": events}, get_stay_anchors(stays))
    )
    merged = merge_cells(cell_table.read(number - 1), materialize(incoming))
    changed = merged.filter(F.col("merge_action").isin("inserted", "updated"))
    cell_table.write(number, changed.drop("merge_action"))
    return merged


def upsert_cells(
    spark: SparkSession, data_dir: str, output_dir: str, number: int
) -> DataFrame:
    """Upsert the chart events of delivery ``number`` (0-based) into the ``cells`` table."""
    source = Delivery(spark, data_dir)
    cell_table = get_cell_table(Outputs(spark, output_dir, "cell-merge"))
    return merge_delivery(cell_table, number, source["chart_events"], source["stays"])
