"""Aggregate event logs into cells, with one reading per patient, hour and channel.

The logs are by far the largest tables. They are filtered at the scan, joined once, and partially
aggregated before the shuffle, so even a patient with very many events contributes at most 24
shuffled rows per channel and task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.clinical import HOURS, LOG_ITEMS
from wardlens.functions.encoding import map_category
from wardlens.functions.numbers import is_finite, nan_to_null, nan_to_num
from wardlens.functions.times import bucket_offset, parse_timestamp
from wardlens.operators.columns import (
    drop_missing,
    union_all,
    with_column_evaluated_once,
)
from wardlens.operators.joins import lookup_join, hint_hash_join

Logs = Mapping[str, DataFrame]
LogItems = Mapping[str, Mapping[str, int]]

ADMISSION_KEYS = ("subject_id", "hadm_id")
CELL_KEYS = ("subject_id", "hour", "channel")
CELL_SCHEMA = "subject_id bigint, hour int, channel int, seq bigint, value double"


def build_channel_map(
    log_names: Sequence[str], items: LogItems = LOG_ITEMS
) -> dict[str, dict[int, int]]:
    """Map each log's item ids to channel indices, numbered from 0 across the logs in order."""
    channel_map, offset = {}, 0
    for log in log_names:
        channel_map[log] = {
            item_id: offset + i for i, item_id in enumerate(items[log].values())
        }
        offset += len(items[log])
    return channel_map


def select_channels(events: DataFrame, item_map: Mapping[int, int]) -> DataFrame:
    """Filter events to the item ids in ``item_map`` and add their ``channel``."""
    item_id = F.col("itemid")
    return events.filter(item_id.isin(*item_map)).withColumn(
        "channel", map_category(item_id, item_map)
    )


def extract_channel_readings(logs: Logs, items: LogItems = LOG_ITEMS) -> DataFrame:
    """Union the logs, keeping events that have a value and map to a channel of their own log."""
    channel_map = build_channel_map(list(logs), items)
    columns = ["channel", "seq", *ADMISSION_KEYS, "charttime", "valuenum"]
    events = union_all(
        select_channels(logs[log], channel_map[log]).select(columns) for log in logs
    )
    return drop_missing(events, ["valuenum"])


def get_stay_anchors(stays: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return each admission's ``anchor``: the start of its last stay by ``seq``, not its earliest.

    ``members`` must have one row per patient. Filtering the anchors by it also filters the events
    they are joined to, which avoids a separate join on the events.
    """
    if members is not None:
        stays = lookup_join(
            stays, members.select("subject_id"), ["subject_id"], "left_semi"
        )
    last_intime = F.max(F.struct("seq", "intime"))["intime"]
    return stays.groupBy(*ADMISSION_KEYS).agg(last_intime.alias("anchor"))


def attach_anchor(
    events: DataFrame, anchors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``anchor`` and the ``hour`` offset from it, parsing ``charttime`` (null if invalid)."""
    if dict(events.dtypes)["charttime"] == "string":
        events = with_column_evaluated_once(
            events, "charttime", parse_timestamp(F.col("charttime"))
        )
    anchored = lookup_join(events, hint_hash_join(anchors), ADMISSION_KEYS, how)
    return with_column_evaluated_once(
        anchored, "hour", bucket_offset(F.col("charttime"), F.col("anchor"))
    )


def in_horizon(hours: int = HOURS) -> Column:
    """Return a predicate for whether ``hour`` falls within the first ``hours`` hours."""
    return F.col("hour").between(0, hours - 1)


def filter_horizon(events: DataFrame, hours: int = HOURS) -> DataFrame:
    """Keep anchored events in the first ``hours`` hours, dropping those with invalid timestamps."""
    return events.filter(in_horizon(hours))


def get_latest_per_cell(
    events: DataFrame, *extra_aggs: Column, keys: Sequence[str] = ("subject_id",)
) -> DataFrame:
    """Return the ``seq`` and ``value`` of the last logged event per key, hour and channel.

    Events are ordered by ``seq``, not measurement time, because a correction restates a reading
    with a higher ``seq``.
    """
    latest_value = nan_to_num(F.max_by("valuenum", "seq"))
    return events.groupBy(*keys, "hour", "channel").agg(
        F.max("seq").alias("seq"), latest_value.alias("value"), *extra_aggs
    )


def filter_first_day_events(
    logs: Logs, anchors: DataFrame, items: LogItems = LOG_ITEMS
) -> DataFrame:
    """Return the valid readings from the first day in the ICU."""
    return filter_horizon(attach_anchor(extract_channel_readings(logs, items), anchors))


def merge_cells(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cells, keeping the higher ``seq`` per key and recording the ``merge_action``."""

    def pack_values(cells: DataFrame, name: str) -> DataFrame:
        return cells.select(*CELL_KEYS, F.struct("seq", "value").alias(name))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(new["seq"] > old["seq"], "updated")
        .otherwise("stale")
    )
    joined = pack_values(existing, "old").join(
        pack_values(updates, "new"), list(CELL_KEYS), "full"
    )
    merged = joined.select(
        *CELL_KEYS, F.greatest(old, new).alias("winner"), action.alias("merge_action")
    )
    return merged.select(*CELL_KEYS, "winner.*", "merge_action")


def _union_logs(logs: Logs) -> DataFrame:
    return union_all(
        log.withColumn("log_name", F.lit(name)) for name, log in logs.items()
    )


def count_outcomes(
    logs: Logs, anchors: DataFrame, items: LogItems = LOG_ITEMS
) -> DataFrame:
    """Count rows and patients per log and outcome: kept, overwritten, or the drop reason.

    The logs are scanned once. A cell with n valid rows has one kept row and n - 1 overwritten
    rows, so no ranking is needed.
    """
    channel_map = build_channel_map(list(logs), items)
    n_logs = len(logs)
    events = union_all(
        log.withColumns(
            {
                "log_no": F.lit(log_no),
                "channel": map_category(F.col("itemid"), channel_map[name]),
            }
        )
        for log_no, (name, log) in enumerate(logs.items())
    )
    hour, channel, slot, n_rows = map(F.col, ("hour", "channel", "slot", "count"))
    drop_reasons = {
        "other_item": channel.isNull(),
        "no_value": nan_to_null(F.col("valuenum")).isNull(),
        "no_anchor": F.col("anchor").isNull(),
        "bad_time": hour.isNull(),
        "too_early": hour < 0,
        "too_late": hour >= HOURS,
    }
    # Encode the log and the drop reason or cell as one integer key to keep the hash tables small.
    drop_codes = [
        F.when(condition, code) for code, condition in enumerate(drop_reasons.values())
    ]
    event_code = F.coalesce(*drop_codes, len(drop_reasons) + channel * HOURS + hour)
    kept_slot = len(drop_reasons) * n_logs + slot % n_logs
    cell_outcomes = F.create_map(kept_slot, F.lit(1), kept_slot + n_logs, n_rows - 1)
    outcomes = F.when(slot >= kept_slot, cell_outcomes).otherwise(
        F.create_map(slot, n_rows)
    )
    return (
        attach_anchor(events, anchors, "left")
        .groupBy("subject_id", (event_code * n_logs + F.col("log_no")).alias("slot"))
        .count()
        .select("subject_id", F.explode(outcomes).alias("slot", "n_rows"))
        .filter(F.col("n_rows") > 0)
        .groupBy("slot")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("subject_id").alias("n_patients"),
        )
        .select(
            F.lit(list(logs))[slot % n_logs].alias("log_name"),
            F.lit([*drop_reasons, "kept", "overwritten"])[
                (slot / n_logs).cast("int")
            ].alias("outcome"),
            "n_rows",
            "n_patients",
        )
    )


def approx_item_counts(logs: Logs, sketch_bits: int = 14) -> DataFrame:
    """Return exact row counts and approximate patient and admission counts per log and item.

    The default HyperLogLog sketch has a standard error below 1%.
    """

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits))

    return (
        _union_logs(logs)
        .groupBy("log_name", "itemid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(nan_to_null(F.col("valuenum"))).alias("n_values"),
            approx_distinct("subject_id").alias("n_patients"),
            approx_distinct("hadm_id").alias("n_admissions"),
        )
    )


def channel_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact range and approximate percentiles of each channel's finite readings.

    The relative rank error of a percentile is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("valuenum", fractions, accuracy)
    return (
        readings.filter(is_finite(F.col("valuenum")))
        .groupBy("channel")
        .agg(
            F.count("*").alias("n_values"),
            F.min("valuenum").alias("min_value"),
            *[
                quantiles[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(percentiles)
            ],
            F.max("valuenum").alias("max_value"),
        )
    )
