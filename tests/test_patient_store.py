"""Test that lookups read only the published patient store and use bucket pruning."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, rows
from wardlens.operators.joins import lookup_entities
from wardlens.plans.features import build_feature_table
from wardlens.plans.patient_store import (
    lookup_patients,
    open_patient_store,
    publish_patient_store,
)
from wardlens.session import settings, create_small_df

MISSING_DATA_DIR = "/no/such/delivery"
UNKNOWN_SUBJECT_ID = -5
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store") / "ward's 100% store"
    publish_patient_store(spark, small, store_dir)
    return store_dir


@pytest.fixture(scope="module")
def answers(spark, small, store) -> dict[int, tuple]:
    return {row[0]: row for row in rows(lookup_patients(spark, small, store))}


def get_found_ids(results) -> list[int]:
    return [subject_id for subject_id, found, *_ in results.values() if found]


def make_requests(spark, subject_ids):
    return create_small_df(spark, zip(subject_ids), "subject_id bigint")


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_single_and_batch_lookups_match_in_new_session(spark, store, answers):
    session = spark.newSession()
    subject_ids = list(answers)[:12]
    assert {answers[key][1] for key in subject_ids} == {
        True,
        False,
    } and not session.catalog.listTables()
    for key in subject_ids:
        assert rows(lookup_patients(session, MISSING_DATA_DIR, store, key)) == [
            answers[key]
        ]
    batch_df = lookup_patients(
        session,
        MISSING_DATA_DIR,
        store,
        requests=make_requests(session, subject_ids * 2),
    )
    assert rows(batch_df) == [answers[key] for key in subject_ids]
    unknown_df = lookup_patients(session, MISSING_DATA_DIR, store, UNKNOWN_SUBJECT_ID)
    assert (
        rows(unknown_df) == [(UNKNOWN_SUBJECT_ID, False, *[None] * 8)]
        and unknown_df.dtypes == batch_df.dtypes
    )


def test_single_lookup_reads_one_bucket_without_exchange(
    spark, store, answers, tmp_path
):
    subject_id = get_found_ids(answers)[0]
    store_copy = shutil.copytree(store, tmp_path / "copy")
    files = sorted(store_copy.glob("*/*.parquet"))
    other_files = [
        file
        for file in files
        if subject_id not in pq.read_table(file)["subject_id"].to_pylist()
    ]
    assert len(other_files) == len(files) - 1 > 10
    for file in other_files:
        # Corrupt all other buckets so the lookup fails if it reads any of them.
        file.write_text("damaged")
    result_df = lookup_patients(spark, MISSING_DATA_DIR, store_copy, subject_id)
    assert rows(result_df) == [answers[subject_id]] and "Exchange" not in final_plan(
        result_df
    )


@pytest.mark.parametrize("n_strangers, n_read", [(0, "[1-3]"), (5_000, "32")])
def test_batch_lookup_does_not_shuffle_store(
    spark, store, answers, n_strangers, n_read
):
    requests = make_requests(
        spark, [*get_found_ids(answers)[:3], *range(-n_strangers, 0)]
    )
    with settings(spark, NO_BROADCAST_CONF):
        entities_df = lookup_entities(requests, [open_patient_store(spark, store)])
        patients_df = lookup_patients(spark, MISSING_DATA_DIR, store, requests=requests)
        for plan in map(final_plan, (entities_df, patients_df)):
            assert plan.count("Exchange hashpartitioning(subject_id") == 1
            assert re.search(f"SelectedBucketsCount: {n_read} out of 32", plan)
    assert_tables_equal(patients_df.filter("found").drop("found"), entities_df)
    assert entities_df.count() == 3


def test_publish_replaces_store_only_on_success(spark, awkward, store, tmp_path):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    build_feature_table(spark, awkward, tmp_path)
    features_df = spark.read.parquet(f"{tmp_path}/features")
    failing_df = features_df.selectExpr(
        "* EXCEPT (image_path)", "string(raise_error('Stop')) image_path"
    )
    with pytest.raises(Exception, match="Stop"):
        publish_patient_store(spark, awkward, store_copy, failing_df)
    assert_tables_equal(
        open_patient_store(spark, store_copy), open_patient_store(spark, store)
    )
    publish_patient_store(spark, awkward, store_copy, features_df)
    assert_tables_equal(
        open_patient_store(spark, store_copy).select("subject_id"),
        features_df.select("subject_id"),
    )


def test_lookup_without_published_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        lookup_patients(spark, MISSING_DATA_DIR, tmp_path, UNKNOWN_SUBJECT_ID)
