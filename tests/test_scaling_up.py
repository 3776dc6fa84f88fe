"""Test physical plan properties that determine whether jobs scale to large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.made_up import BASE_TIME
from wardlens.operators.cohort import curate_images, join_admissions
from wardlens.operators.events import (
    ADMISSION_KEYS,
    filter_first_day_events,
    get_latest_per_cell,
    get_stay_anchors,
)
from wardlens.operators.joins import prefilter_by_keys
from wardlens.operators.ordering import assign_index
from wardlens.plans import events, series
from wardlens.session import materialize, settings, get_shared_dir
from wardlens.sources.delivery import Delivery

# Simulate large inputs: disable auto-broadcast and lower AQE size thresholds to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def executed_plan(capsys):
    def run(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run


def make_skewed_df(spark, n_rows):
    subject_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(n_rows, numPartitions=16).withColumn("subject_id", subject_id)


@pytest.mark.parametrize("keys", [["subject_id"], ADMISSION_KEYS])
def test_hot_key_uses_skew_join_and_partial_aggregation(spark, executed_plan, keys):
    common_cols = {"seq": F.col("id"), "hadm_id": F.col("subject_id")}
    event_cols = {
        "itemid": F.lit(211),
        "charttime": F.lit(str(BASE_TIME)),
        "valuenum": F.sin("id"),
    }
    events_df = materialize(
        make_skewed_df(spark, 120_000).withColumns(common_cols | event_cols)
    )
    stays_df = (
        spark.range(500).withColumn("subject_id", F.col("id")).withColumns(common_cols)
    )
    stays_df = materialize(
        stays_df.withColumn("intime", F.lit(str(BASE_TIME)).cast("timestamp_ntz"))
    )
    with settings(spark, LARGE_SCALE_CONF):
        first_day_df = filter_first_day_events(
            {"chart_events": events_df}, get_stay_anchors(stays_df)
        )
        plan = executed_plan(get_latest_per_cell(first_day_df, keys=keys))
    assert "skew=true" in plan and "partial_max_by" in plan


def test_skewed_many_to_many_join_is_distributed_across_tasks(spark):
    images_df = make_skewed_df(spark, 150).withColumnRenamed("id", "image")
    admissions_df = make_skewed_df(spark, 6000).withColumnRenamed("id", "hadm_id")
    admissions_df = admissions_df.where("subject_id < 100")
    patients_df = spark.range(500).toDF("subject_id")
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_admissions(images_df, admissions_df, patients_df)
        partition_ids = (
            joined_df.select(F.spark_partition_id().alias("task")).toPandas().task
        )
    assert partition_ids.value_counts().max() < len(partition_ids) / 4
    expected_df = images_df.join(admissions_df, "subject_id", "left")
    assert_tables_equal(joined_df, expected_df)
    assert_tables_equal(
        join_admissions(images_df, admissions_df, patients_df, block_size=1),
        expected_df,
    )


def test_small_image_selection_is_pushed_down_to_scan(spark, small, executed_plan):
    source = Delivery(spark, small)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(source.with_bytes(source.xray_paths().limit(20)))
    assert re.search(r"file_bytes.*PushedFilters: .*In\(image_path", plan)


def test_large_image_selection_is_semi_joined_before_decoding(
    spark, medium, executed_plan
):
    source = Delivery(spark, medium)
    selected_df = materialize(source.xray_paths().limit(1_100))
    with settings(spark, LARGE_SCALE_CONF):
        bitmaps_df = source.with_bitmaps(selected_df)
        plan = executed_plan(bitmaps_df)
    decoder_subplan = plan.partition("decode_image")[2].partition("FileScan")[0]
    assert re.search("BroadcastHashJoin .*LeftSemi", decoder_subplan)
    assert_tables_equal(
        prefilter_by_keys(source.xray_paths(), selected_df, "image_path"), selected_df
    )
    assert_tables_equal(bitmaps_df.select("image_path"), selected_df)


def test_curate_images_applies_window_group_limit_before_each_shuffle(
    spark, executed_plan
):
    images_df = make_skewed_df(spark, 3000).withColumns(
        {"study_id": F.col("id") % 7, "image_path": F.col("id").cast("string")}
    )
    plan = executed_plan(curate_images(images_df))
    assert len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)) == 2


def test_assign_index_distributes_hot_key_across_tasks(spark):
    with settings(spark, LARGE_SCALE_CONF):
        indexed_df = assign_index(
            make_skewed_df(spark, 60_000), ["id"], within=["subject_id"]
        )
        hot_key_rows = (
            indexed_df.withColumn("task", F.spark_partition_id())
            .where("subject_id = 0")
            .toPandas()
        )
    assert list(hot_key_rows.sort_values("id").row_idx) == list(
        range(len(hot_key_rows))
    )
    assert hot_key_rows.task.value_counts().max() < len(hot_key_rows) / 3


def test_event_scans_prune_columns_push_down_filters_and_parse_timestamps_once(
    spark, small, executed_plan
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(events.hourly_cells(spark, small))
    assert plan.count("PushedFilters: [In(itemid") == 2
    assert "remarks" not in plan and plan.count("RLIKE") == 1


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_event_anchor_join_uses_shuffled_hash_join(spark, small, executed_plan):
    with settings(spark, LARGE_SCALE_CONF):
        plan = executed_plan(events.event_outcomes(spark, small))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert not re.search(r"HashAggregate\(keys=\[[^]]*(log_name|reason)", plan)


def test_small_anchor_table_is_broadcast(spark, small, executed_plan):
    assert "BroadcastHashJoin" in executed_plan(events.event_outcomes(spark, small))


def repartition_plan_pattern(key: str) -> str:
    return rf"hashpartitioning\({key}#\d+L, \d+\), REPARTITION_BY_NUM"


def test_anchor_events_repartitions_by_seq(spark, small, executed_plan):
    assert re.search(
        repartition_plan_pattern("seq"),
        executed_plan(events.anchor_events(spark, small)),
    )


def test_hourly_cells_repartitions_by_seq(spark, small, executed_plan):
    assert re.search(
        repartition_plan_pattern("seq"),
        executed_plan(events.hourly_cells(spark, small)),
    )


def test_summarise_channels_repartitions_by_subject_id(spark, small, executed_plan):
    assert re.search(
        repartition_plan_pattern("subject_id"),
        executed_plan(series.summarise_channels(spark, small)),
    )
