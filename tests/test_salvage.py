"""Test ingestion of event logs with malformed records. All records and corruptions are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StructType

from tests.compare import read_report, rows
from tests.made_up import BASE_TIME
from tests.test_large_csv import (
    LOG_HEADER,
    REMARKS,
    to_csv_text,
    parametrize_compression,
    write,
)
from wardlens.plans.salvage import TooManyRejectsError, salvage_event_log
from wardlens.session import create_small_df
from wardlens.sources.delivery import Delivery
from wardlens.sources.screening import FIELD_COUNT, NO_VALUE, WRONG_TYPE, validate_csv

CORRUPTIONS = {
    (FIELD_COUNT, None): lambda fields: random.Random(fields[0]).choice(
        [fields[:4], fields * 2]
    ),
    (WRONG_TYPE, "itemid"): lambda fields: [*fields[:2], 2**31, *fields[3:5], "high"],
    (WRONG_TYPE, "valuenum"): lambda fields: [*fields[:5], "1,5"],
    (NO_VALUE, "subject_id"): lambda fields: ["", *fields[1:]],
}


def reading(index: int) -> list:
    return [index, "", 211, REMARKS[index % len(REMARKS)], BASE_TIME, index / 4]


def make_corrupt_log(n_records: int, errors: dict) -> str:
    records = [
        CORRUPTIONS.get(errors.get(n), list)(reading(n)) for n in range(n_records)
    ]
    return to_csv_text([LOG_HEADER, *records])


def make_corrections(spark, records):
    csv_records = [
        (seq, to_csv_text([fields]).removesuffix("\n")) for seq, fields in records
    ]
    return create_small_df(spark, csv_records, "seq bigint, record string")


@parametrize_compression
def test_records_are_parsed_or_rejected_with_original_position(spark, tmp_path, name):
    rng = random.Random(0)
    errors = {
        n: rng.choice(list(CORRUPTIONS)) for n in [0, 599, *rng.sample(range(600), 80)]
    }
    fields = StructType.fromDDL(
        "subject_id bigint not null, itemid int, valuenum double"
    ).fields
    path = write(tmp_path / name, make_corrupt_log(600, errors))
    valid_df, rejected_df = validate_csv(spark, path, fields, chunk_bytes=2_048)

    assert sorted(rows(valid_df)) == [
        (n, n, 211, n / 4) for n in range(600) if n not in errors
    ]
    rejected_rows = rejected_df.collect()
    assert sorted(row.position for row in rejected_rows) == sorted(errors)
    for row in rejected_rows:
        error = errors[row.position]
        assert (row.problem, row.problem_column) == error
        assert row.file.endswith(name) and row.record_no == row.position + 1
        raw_fields = list(map(str, CORRUPTIONS[error](reading(row.position))))
        assert list(csv.reader(io.StringIO(row.record))) == [raw_fields]


def test_rejects_bad_timestamps_nan_invalid_utf8_and_unclosed_quotes_across_files(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        b"at,value\n2150-01-01 10:00:00.5,1\n2150-01-01,2\n,NaN\n"
    )
    (tmp_path / "b.csv").write_bytes(b"at,value\n")
    (tmp_path / "c.csv").write_bytes(b'at,value\n,\xff\n,3\n"open,4\n,5')
    fields = StructType.fromDDL("at timestamp_ntz, value double not null").fields
    valid_df, rejected_df = validate_csv(spark, str(tmp_path), fields)
    assert rows(valid_df.drop("at")) == [(0, 1.0), (4, 3.0)]
    assert rows(rejected_df.drop("file")) == [
        (1, 2, WRONG_TYPE, "at", "2150-01-01,2"),
        (2, 3, NO_VALUE, "value", ",NaN"),
        (3, 1, WRONG_TYPE, "value", ",\ufffd"),
        (5, 3, FIELD_COUNT, None, '"open,4\n,5'),
    ]
    (tmp_path / "d.csv").write_bytes(b"value,at\n")
    with pytest.raises(Exception, match="header does not conform"):
        validate_csv(spark, str(tmp_path), fields)


def test_exceeding_reject_threshold_preserves_previous_output(spark, tmp_path):
    def ingest(content: str):
        sources = {"lab_events": write(tmp_path / f"{len(content)}.csv", content)}
        return salvage_event_log(spark, sources, tmp_path / "landed", "lab_events")

    assert ingest(make_corrupt_log(0, {})).isEmpty()
    assert ingest(make_corrupt_log(7, {})).count() == 7
    with pytest.raises(TooManyRejectsError, match="2 of the 20 records"):
        ingest(make_corrupt_log(20, dict.fromkeys([4, 9], (NO_VALUE, "subject_id"))))
    assert Delivery(spark, tmp_path / "landed")["lab_events"].count() == 7
    report = read_report(tmp_path / "landed", "lab_events_problems")
    assert report.drop(columns="file").values.tolist() == [
        [NO_VALUE, "subject_id", 2, 5]
    ]
