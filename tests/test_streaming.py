"""Test that streaming jobs match their batch equivalents across restarts and replayed batches."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, rows, run_sql
from tests.made_up import (
    BASE_TIME,
    to_arrow_table,
    at,
    make_edge_case_tables,
    encode_jpeg,
    write_csv,
)
from tests.test_scaling_up import LARGE_SCALE_CONF, make_skewed_df
from wardlens.operators.series import explode_cells
from wardlens.plans import (
    cohort_sql,
    evaluation_sql,
    events_sql,
    fusion_sql,
    series_sql,
)
from wardlens.session import settings
from wardlens.sources.snapshots import SnapshotTable
from wardlens.streaming import events, images, scores
from wardlens.streaming.feed import Feed

VITAL_CELLS_SQL = (
    f"FROM ({events_sql.HOURLY_CELLS}) WHERE channel < 5 AND subject_id <> 5"
)
STREAMS = {
    events.stream_vital_cells: (["chart_events"], VITAL_CELLS_SQL),
    events.stream_lab_series: (["lab_events"], series_sql.LABS),
    events.stream_channel_summary: (
        ["chart_events", "lab_events"],
        f"FROM ({series_sql.CHANNEL_SUMMARY}) WHERE n_observed > 0",
    ),
    images.stream_curated_images: (["image_files"], cohort_sql.CURATED_IMAGES),
    images.stream_image_scores: (["image_files"], None),
    scores.stream_predictions: (["model_scores"], fusion_sql.PREDICTIONS),
    scores.stream_confusion_counts: (
        ["model_scores"],
        evaluation_sql.CLASSIFICATION_METRICS,
    ),
}
STATELESS_STREAMS = (
    events.stream_vital_cells,
    events.stream_lab_series,
    scores.stream_confusion_counts,
)


def write_to_inbox(inbox, name, table):
    folder = inbox / name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


def test_oversized_jpeg_header_does_not_fail_stream(spark, awkward, tmp_path):
    # The header intentionally declares the wrong dimensions.
    oversized_jpeg = encode_jpeg(np.full((2, 2, 3), 90), (26_000, 26_000))
    write_to_inbox(
        tmp_path,
        "image_files",
        to_arrow_table("image_files", [("a.jpg", 0, oversized_jpeg)]),
    )
    result = images.stream_image_scores(
        spark, awkward, Feed(str(tmp_path)), tmp_path / "out"
    )
    assert rows(result.select("subject_id", "n_images", "n_unreadable")) == [(1, 1, 0)]

    write_to_inbox(
        tmp_path, "image_files", to_arrow_table("image_files", [("copy/a.jpg", 1, b"")])
    )
    result = images.stream_image_scores(
        spark, awkward, Feed(str(tmp_path)), tmp_path / "out"
    )
    assert rows(result.select("subject_id", "n_images", "n_unreadable")) == [(1, 1, 1)]
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/joined").filter(
        "readable = 'false'"
    )
    assert rows(unreadable_df.select("image_path")) == [("copy/a.jpg",)]


@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job not in STATELESS_STREAMS]
)
def test_empty_source_returns_empty_table(spark, awkward, tmp_path, job):
    for name in STREAMS[job][0]:
        write_to_inbox(tmp_path, name, to_arrow_table(name, []))
    assert job(spark, awkward, Feed(str(tmp_path))).collect() == []


def test_skewed_patient_key_is_split_before_stateful_operator(
    spark, deliver, tmp_path, monkeypatch
):
    data_dir = deliver(stays=[(n, n, n, BASE_TIME, None, n) for n in range(500)])
    event_exprs = "id AS seq", "subject_id", "subject_id AS hadm_id", "211 AS itemid"
    events_df = make_skewed_df(spark, 120_000).selectExpr(
        *event_exprs, f"'{BASE_TIME}' AS charttime"
    )
    events_df.selectExpr("*", "sin(seq) AS valuenum").write.parquet(
        f"{tmp_path}/chart_events"
    )
    (tmp_path / "lab_events").mkdir()
    queries, original_start = [], Feed._start
    monkeypatch.setattr(
        Feed,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            events.stream_channel_summary(spark, data_dir, Feed(str(tmp_path))).count()
            == 500
        )
    join_plan, stateful_plan = (query._jsq.explainInternal(False) for query in queries)
    assert "skew=true" in join_plan and "partial_max_by" in stateful_plan


def test_stream_reads_csv_files(spark, awkward, tmp_path):
    chart_events = pq.read_table(awkward / "chart_events.parquet")
    write_csv(chart_events, tmp_path / "chart_events" / "monday.csv.gz")
    result = events.stream_vital_cells(spark, awkward, Feed(str(tmp_path), "csv"))
    assert_tables_equal(
        result, run_sql(awkward, VITAL_CELLS_SQL).select(result.columns)
    )


def test_running_stream_publishes_after_each_micro_batch(spark, awkward, tmp_path):
    lab_events = pq.read_table(awkward / "lab_events.parquet")
    write_to_inbox(tmp_path, "lab_events", lab_events[:25])
    source = Feed(str(tmp_path), interval="1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            events.stream_lab_series, spark, awkward, source, tmp_path / "out"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            pq.write_table(lab_events[25:], tmp_path / "late.parquet")
            (tmp_path / "lab_events" / "late.parquet").hardlink_to(
                tmp_path / "late.parquet"
            )
            while not (tmp_path / "out" / "checkpoint" / "commits" / "1").exists():
                query.processAllAvailable()
            published_df = explode_cells(
                SnapshotTable(spark, f"{tmp_path}/out/labs").read()
            )
            assert_tables_equal(published_df, run_sql(awkward, series_sql.LABS))
        finally:
            query.stop()
        assert future.result().count() == 5 * 72


def test_late_arriving_lower_study_id_evicts_highest(spark, awkward, tmp_path):
    files = pq.read_table(awkward / "image_files.parquet")
    files_by_study_desc = files.filter(
        [path.startswith("p7/") for path in files[0].to_pylist()]
    )

    def ingest_and_get_study_ids(table):
        write_to_inbox(tmp_path, "image_files", table)
        curated_df = images.stream_curated_images(
            spark, awkward, Feed(str(tmp_path)), tmp_path / "out"
        )
        return [row.study_id for row in curated_df.orderBy("study_rank").collect()]

    assert ingest_and_get_study_ids(files_by_study_desc[:5]) == [
        999,
        1000,
        1001,
        1002,
        1003,
    ]
    assert ingest_and_get_study_ids(files_by_study_desc[5:]) == [
        997,
        998,
        999,
        1000,
        1001,
    ]


def test_upsert_reports_merge_actions_and_is_idempotent(spark, deliver, tmp_path):
    def make_delivery(**seq_by_hour):
        chart_events = [
            (seq, 1, 10, 211, at(hours=int(hour[1:])), float(seq), None, None)
            for hour, seq in seq_by_hour.items()
        ]
        return deliver(
            stays=make_edge_case_tables()["stays"], chart_events=chart_events * 2
        )

    def upsert(data_dir, batch_id):
        merged_df = events.upsert_cells(spark, data_dir, tmp_path, batch_id)
        return rows(merged_df.select("hour", "value", "merge_action"))

    first = make_delivery(h0=1, h1=2, h2=9)
    second = make_delivery(h1=5, h2=6, h3=7)
    upsert(first, 0)
    expected = [
        (0, 1, "untouched"),
        (1, 5, "updated"),
        (2, 9, "stale"),
        (3, 7, "inserted"),
    ]
    assert upsert(second, 1) == expected
    assert upsert(second, 1) == expected
    assert [row[:2] for row in upsert(first, 2)] == [row[:2] for row in expected]
    assert spark.read.parquet(f"{tmp_path}/cells/batch=2").isEmpty()
