"""Test that parallel CSV reads return the same rows, in the same order, as a single-task read."""

import bz2
import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, rows
from tests.made_up import BASE_TIME
from tests.test_sources import EDGE_CASE_TEXTS, mount
from wardlens.sources import delimited, records
from wardlens.sources.delimited import scan_csv, scan_event_log

LOG_HEADER = ["subject_id", "hadm_id", "itemid", "remarks", "charttime", "valuenum"]
# Synthetic field values that could be mistaken for a record boundary or a complete record.
REMARKS = [
    "",
    "calm",
    "two\nlines",
    '"',
    ',"\n',
    '\n1,2,211,"x",soon,3\n',
    "\n" * 700,
    "x" * 900,
]

parametrize_compression = pytest.mark.parametrize("name", ["t.csv", "t.csv.gz"])


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(delimited, "SPLIT_BYTES", 0)
    monkeypatch.setattr(delimited, "CHUNK_BYTES", 256)


def write(path, content: str) -> str:
    compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)
    path.write_bytes(compress(content.encode()))
    return str(path)


def to_csv_text(csv_rows, line_ending="\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(csv_rows)
    return buffer.getvalue()


def make_log_csv(subject_ids, line_ending="\n") -> str:
    rng = random.Random(0)
    readings = [
        (n, "", 211, rng.choice(REMARKS), BASE_TIME, rng.random()) for n in subject_ids
    ]
    return to_csv_text([LOG_HEADER, *readings], line_ending)


@settings(max_examples=2_000, deadline=None)
@given(st.text('a,"\n\r', max_size=24))
def test_record_boundaries_match_sequential_parser(text):
    lines = io.StringIO(text, newline="").readlines()
    parser = csv.reader(lines)
    expected = [
        len("".join(lines[: parser.line_num]).rstrip("\r\n")) for row in parser if row
    ]
    ends, _ = records.find_record_ends(text.encode(), is_last=True)
    actual = [end for start, end in zip([0, *ends], ends) if end - start > 1]
    assert [len(text[:end].rstrip("\r\n")) for end in actual] == expected


@parametrize_compression
@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_edge_case_text_is_preserved_across_chunk_boundaries(
    spark, small_chunks, tmp_path, name, ending
):
    texts = [
        *EDGE_CASE_TEXTS,
        *random.Random(1).choices(EDGE_CASE_TEXTS[:-2] + REMARKS[1:], k=300),
    ]
    content = "\ufeff" + to_csv_text(
        [("ID", "Text"), *enumerate(texts)], ending
    ).rstrip(ending)
    df = scan_csv(
        spark, write(tmp_path / name, content), "id bigint, text string, seq bigint"
    )
    actual = sorted(df.withColumn("task", F.spark_partition_id()).collect())
    assert [row[:3] for row in actual] == [(n, text, n) for n, text in enumerate(texts)]
    assert len({row.task for row in actual}) > 3


@parametrize_compression
def test_unescaped_quotes_and_blank_lines_match_single_task_read(
    spark, tmp_path, request, name
):
    templates = [
        '{},5" tube\n',
        '{},"a,""\n"\n',
        "{},\n\n",
        '{},""\n',
        '{},say "no" twice"\n',
    ]
    lines = [random.Random(n).choice(templates).format(n) for n in range(500)]
    path = write(tmp_path / name, "".join(["a,b\n", *lines]))
    schema = "a int, b string, seq bigint"
    expected = scan_csv(spark, path, schema).toArrow()
    request.getfixturevalue("small_chunks")
    assert_tables_equal(scan_csv(spark, path, schema), expected)
    assert expected.num_rows == 500


def test_seq_is_contiguous_across_plain_and_gzip_files(spark, tmp_path):
    ids_by_file = {"a b.csv": range(200), "a+b.csv": [], "a+c.csv.gz": range(200, 250)}
    for name, subject_ids in (ids_by_file | {"b%20.csv": range(250, 300)}).items():
        write(tmp_path / name, make_log_csv(subject_ids, "\r\n"))
    events_df = scan_event_log(spark, str(tmp_path), chunk_bytes=512)
    assert sorted(rows(events_df.select("seq", "subject_id"))) == [
        (n, n) for n in range(300)
    ]


def test_other_codecs_and_filesystems_fall_back_to_spark_reader(spark, tmp_path):
    expected = scan_event_log(spark, write(tmp_path / "t.csv", make_log_csv(range(50))))
    assert_tables_equal(
        scan_event_log(spark, write(tmp_path / "t.csv.bz2", make_log_csv(range(50)))),
        expected,
    )
    assert_tables_equal(
        scan_event_log(spark, f"{mount(spark, tmp_path)}/t.csv"), expected
    )


def test_chunks_are_shuffled_only_for_oversized_gzip_files(spark, capsys):
    def shuffles_content(sizes):
        files = [
            records.SourceFile(f"file:/{n}.csv.gz", size)
            for n, size in enumerate(sizes)
        ]
        records.scan_records(spark, files).explain()
        return "hashpartitioning(file_no" in capsys.readouterr().out

    assert shuffles_content([2**30]) and shuffles_content([2**20] * 999 + [2**35])
    assert not shuffles_content([2**28] * 1_000)


@parametrize_compression
@pytest.mark.parametrize("last", ["1,2", "1,2,3,4"])
def test_wrong_field_count_raises(spark, small_chunks, tmp_path, name, last):
    # The last record is intentionally malformed.
    path = write(tmp_path / name, "a,b,c\n" + "1,2,3\n" * 500 + last)
    with pytest.raises(Exception, match="MALFORMED_(CSV_)?RECORD"):
        scan_csv(spark, path, "a int").collect()


def test_header_mismatch_across_chunked_files_raises(spark, small_chunks, tmp_path):
    write(tmp_path / "a.csv", "subject_id,hadm_id\n1,2\n")
    write(tmp_path / "b.csv.gz", "hadm_id,subject_id\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), "subject_id bigint, hadm_id bigint").collect()


def test_truncated_gzip_file_raises(spark, tmp_path):
    # The file is intentionally truncated.
    compressed = gzip.compress(make_log_csv(range(20_000)).encode())
    (tmp_path / "t.csv.gz").write_bytes(compressed[:-1_000])
    with pytest.raises(Exception, match="Truncated"):
        scan_event_log(spark, str(tmp_path))


@parametrize_compression
def test_unclosed_quote_raises_at_max_record_size(
    spark, small_chunks, tmp_path, monkeypatch, name
):
    # The quote is intentionally left unclosed.
    path = write(tmp_path / name, 'a,b\n1,"open\n' + "2,fine\n" * 2_000)
    monkeypatch.setattr(records, "LONGEST_RECORD", 4_000)
    with pytest.raises(Exception, match="or an open quote"):
        scan_csv(spark, path, "a int").collect()


@parametrize_compression
def test_chunked_scan_is_not_broadcast_without_size_statistics(
    spark, tmp_path, small_chunks, capsys, name
):
    path = write(tmp_path / name, to_csv_text([["id"], *zip(range(500))]))
    df = scan_csv(spark, path, "id bigint")
    df.join(spark.range(10**9), "id").explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert sorted(df.collect()) == [(n,) for n in range(500)]
