import gzip
import io
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_tables_equal, rows, run_sql
from tests.llm import corpus
from wardlens.llm import jobs, jobs_sql, warc, warc_format
from wardlens.session import create_small_df

PAGES_SCHEMA = "page_id long, url string, html string"


def segments(record_id: str, block: bytes, segment_bytes: int = 60) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Target-URI": "http://example.org/",
        "Content-Type": "application/http; msgtype=response",
    }
    return list(warc_format.format_segments(headers, block, segment_bytes))


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        warc_format.decode_chunked(warc_format.encode_chunked(payload, chunk_bytes))
        == payload
    )


def test_http_payload_handles_chunk_extensions_trailers_and_folded_headers():
    body = b"4;note=x\r\nWiki\r\nA\r\n0\r\n\r\npedia\r\n0\r\nExpires: never\r\n\r\n"
    chunked_response = (
        b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n CHUNKED\r\n\r\n" + body
    )
    assert warc_format.http_payload(chunked_response) == b"Wiki0\r\n\r\npedia"
    assert warc_format.http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize(
    "body", [b"", b"zz\r\n", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(warc_format.FormatError):
        warc_format.decode_chunked(body)


def test_pages_round_trip_through_many_segments(spark, tmp_path):
    htmls = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_random_text(1, 30_000),
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
    ]
    input_rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    input_rows += [
        (None, None, "no id"),
        (50, "http://x/a b\r\nWARC-Type: é", "y" * 500),
    ] * 2
    pages_df = corpus.with_conflicting_columns(
        create_small_df(spark, input_rows, PAGES_SCHEMA)
    ).repartition(3)
    archive_dir = tmp_path / "my archives"
    layout = warc.ArchiveLayout(chunk_bytes=37, segment_bytes=200)
    n_written = warc.write_archives(pages_df, str(archive_dir), layout)

    decompressed = [
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ]
    records = list(warc_format.parse_records(io.BytesIO(b"".join(decompressed))))
    assert len(records) == n_written > 900
    assert max(len(block) for _, block in records) == 200

    sanitized_urls = {None: "about:blank", 50: "http://x/a%20b%0D%0AWARC-Type:%20é"}
    expected = [
        (n, sanitized_urls.get(n, url), (html or "").encode(), None)
        for n, url, html in input_rows
    ]
    result_df = warc.read_archives(spark, str(archive_dir)).select(
        "page_id", "url", "payload", "problem"
    )
    assert sorted(rows(result_df), key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    payload = bytes(range(256)) * 3
    block = warc_format.HTTP_HEAD + warc_format.encode_chunked(payload, 50)
    # All records except the first are deliberately corrupted.
    record_ids = "good", "gap", "headless", "unfinished", "short", "double"
    valid, no_middle, no_first, no_last, bad_length, conflicting = (
        segments(record_id, block) for record_id in record_ids
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    conflicting.append(segments("double", block[::-1])[2])
    corrupt = [
        *no_middle[:3],
        *no_middle[4:],
        *no_first[1:],
        *no_last[:-1],
        *bad_length,
        *conflicting,
    ]
    corrupt += segments("unframed", block[:-9])
    (tmp_path / "a.warc").write_bytes(b"".join(reversed(valid[::2] + corrupt)))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, valid[1::2])))
    intact, to_truncate = (
        gzip.compress(segments(record_id, block, 10**6)[0])
        for record_id in ("whole", "lost")
    )
    (tmp_path / "c.warc.gz").write_bytes(intact + to_truncate[:200])

    actual = warc.read_archives(spark, str(tmp_path)).collect()
    assert {
        row.record_id: row.payload or row.problem.partition(":")[0] for row in actual
    } == {
        "good": payload,
        "whole": payload,
        "gap": "missing segment",
        "headless": "missing segment",
        "unfinished": "missing segment",
        "short": "wrong total length",
        "double": "conflicting segments",
        "unframed": "broken chunk framing",
        None: "damaged archive",
    }


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    segmented = corpus.generate_random_text(2, 9_000)
    htmls = {
        1: large,
        7: large,
        3: large,
        4: small,
        5: small,
        8: segmented,
        9: segmented,
    }
    input_rows = [
        (n, "u", html)
        for n, html in [*htmls.items(), (7, large), (3, large), (6, None)]
    ]
    create_small_df(spark, input_rows, PAGES_SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    revisit_targets, expected = {1: 7, 3: 7, 8: 9}, []
    for n, _, html in input_rows:
        payload = (html or "").encode()
        record_type = "revisit" if n in revisit_targets else "response"
        expected.append(
            (
                n,
                len(payload),
                sha1(payload).hexdigest(),
                record_type,
                revisit_targets.get(n),
                None,
            )
        )
    assert rows(jobs.archive_pages(spark, str(tmp_path))) == sorted(expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    create_small_df(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_sql(spark, medium):
    expected = run_sql(medium, jobs_sql.ARCHIVED_PAGES)
    assert_tables_equal(jobs.archive_pages(spark, str(medium)), expected)


def test_each_archive_is_read_once(spark, tmp_path, monkeypatch):
    pages = [
        (n, f"https://example.org/{n}", corpus.generate_random_text(n, 6_000 * n))
        for n in range(3)
    ]
    warc.write_archives(create_small_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/out")
    read_count = spark.sparkContext.accumulator(0)
    original_reader = warc._records_in
    monkeypatch.setattr(
        warc, "_records_in", lambda url: read_count.add(1) or original_reader(url)
    )
    assert (
        warc.read_archives(spark, f"{tmp_path}/out").dropna(subset="page_id").count()
        == 3
    )
    assert read_count.value == len(list(tmp_path.glob("out/*.warc*")))
