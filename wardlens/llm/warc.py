"""Write web pages to WARC archives, and read archives whose records may be segmented.

Tasks stream the files record by record through Arrow file systems. On read, only segmented payloads
are shuffled, because their segments may be in different archives.
"""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import warc_format
from wardlens.llm.texts import SLICE_ROWS, arrow_schema, map_values, utf8_bytes
from wardlens.operators.joins import lookup_join
from wardlens.session import ScratchScope, materialize
from wardlens.sources.filesystem import (
    exists,
    qualify_path,
    resolve_arrow_path,
    create_file_atomically,
)
from wardlens.sources.parquet import SUCCESS_MARKER

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header fields. The page id is an extension field.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = [
    "archive",
    *(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "date",
        "content_type",
        "refers_to",
    ),
]
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing pages to archives.

    Identical payloads of at least ``revisit_bytes`` are deduplicated. Responses use chunked
    transfer encoding with chunks of ``chunk_bytes``, and are split into continuation records every
    ``segment_bytes``. All records use the fixed ``date``, so a retried task writes identical bytes.
    """

    revisit_bytes: int = 1_000
    chunk_bytes: int = 4_096
    segment_bytes: int = 16_384
    date: str = "1970-01-01T00:00:00Z"

    def __post_init__(self):
        if min(self.chunk_bytes, self.segment_bytes) < 1:
            raise ValueError("Chunks and segments need at least one byte.")


def _plan_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Assign each page a record id and, for revisits, the id of the original response."""
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        utf8_bytes("html").alias("payload"),
        F.sha1(utf8_bytes("html")).alias("digest"),
    )
    record_hash = F.md5(F.format_string("%s %s %s", "page_id", "digest", "url"))
    urn = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = normalized.withColumn("record_id", urn)

    large_df = records.filter(F.length("payload") >= revisit_bytes)
    large_df = materialize(large_df.select("digest", "page_id", "record_id"))
    latest_id = F.max(F.struct("page_id", "record_id"))["record_id"]
    responses = large_df.groupBy("digest").agg(
        latest_id.alias("refers_to"), F.count("*").alias("n")
    )
    revisits = lookup_join(large_df, responses.filter("n > 1"), ["digest"])
    revisits = (
        revisits.filter("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )
    return lookup_join(records, materialize(revisits), ["record_id"], "left")


def _format_page(page: dict, layout: ArchiveLayout) -> Iterator[bytes]:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": layout.date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": REVISIT_PROFILE if page["refers_to"] else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    block = warc_format.HTTP_HEAD
    if not page["refers_to"]:
        block += warc_format.encode_chunked(page["payload"], layout.chunk_bytes)
    return warc_format.format_segments(fields, block, layout.segment_bytes)


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> int:
    """Write ``page_id``, ``url`` and ``html`` to a new folder and return the number of records.

    Each partition becomes a ``.warc.gz`` file with one gzip member per record. A file is renamed
    into place only once it is complete, and a retried task overwrites its own file.

    Among pages with the same large payload, the one with the largest id is written as the response
    and the others as revisits. Null ids sort lowest, and ties are broken by record id. Duplicate
    rows produce identical records. Null html becomes an empty payload, a null URL is stored as
    ``about:blank``, and spaces and control characters in a URL are percent-encoded.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists. Archives need a new folder.")
    url = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(url)
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
        n_written = 0
        slices = (pa.table(batch).to_batches(SLICE_ROWS) for batch in batches)
        with fs.open_output_stream(temp_path, None, buffer_size=2**20) as archive:
            for batch_slice in chain.from_iterable(slices):
                for page in batch_slice.to_pylist():
                    for record in _format_page(page, layout):
                        archive.write(gzip.compress(record, compresslevel=1, mtime=0))
                        n_written += 1
        fs.move(temp_path, f"{root}/part-{TaskContext.get().partitionId():05}.warc.gz")
        yield pa.record_batch({"records": [n_written]})

    with ScratchScope():
        counts = _plan_records(pages, layout.revisit_bytes).mapInArrow(
            write_partition, "records long"
        )
        total = counts.agg(F.sum("records")).first()[0] or 0
    create_file_atomically(spark, f"{folder}/{SUCCESS_MARKER}", b"")
    return total


def _records_in(url: str) -> Iterator[dict]:
    fs, path = resolve_arrow_path(url)
    with io.BufferedReader(fs.open_input_stream(path, compression=None), 2**20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2)[:2] == b"\x1f\x8b"
            else raw
        )
        try:
            for fields, block in warc_format.parse_records(stream):
                row = {
                    column: fields.get(name) for column, name in _TEXT_FIELDS.items()
                }
                for column, name in _NUMBER_FIELDS.items():
                    row[column] = warc_format.parse_int_field(fields, name)
                yield row | {"archive": url, "block": block}
        except (
            warc_format.FormatError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            yield {"archive": url, "problem": f"damaged archive: {error}"}


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of all ``.warc`` and ``.warc.gz`` files in a folder.

    A corrupt file yields the records before the error, then one row that describes the ``problem``.
    """
    string_fields = [f"{name} string" for name in ("archive", *_TEXT_FIELDS, "problem")]
    ddl = ", ".join(
        [*string_fields, *(f"{name} long" for name in _NUMBER_FIELDS), "block binary"]
    )
    schema = arrow_schema(ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urls = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(_records_in, urls)):
            rows.append(row)
            buffered_bytes += len(row.get("block", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) == SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path").mapInArrow(read_partition, ddl)


def _segment_error(segments: Column) -> Column:
    numbers = segments["segment"]
    expected_length = F.element_at(segments, -1)["total_length"]
    actual_length = F.aggregate(
        segments, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x["block"])
    )
    in_sequence = numbers == F.sequence(
        F.lit(1).cast("long"), F.size(segments).cast("long")
    )
    return (
        F.when(
            F.size(F.array_distinct(numbers)) < F.size(segments), "conflicting segments"
        )
        .when(~in_sequence | expected_length.isNull(), "missing segment")
        .when(expected_length != actual_length, "wrong total length")
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge each record's segments into one row. Unsegmented records pass through unchanged.

    Segments are grouped by origin id and ordered by segment number. If one is missing, two with the
    same number differ, or their lengths do not sum to the declared total, ``block`` is null and
    ``problem`` gives the reason. A record stored several times is returned once per copy.
    """
    is_first = F.col("segment") == 1
    segment = F.struct("segment", "total_length", "block")
    groups = (
        records.filter(F.col("segment").isNotNull())
        .groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
        .agg(
            F.min(F.when(is_first, F.struct(*_HEADER_COLUMNS))).alias("header"),
            F.count_if(is_first).alias("copies"),
            F.sort_array(F.collect_set(segment)).alias("parts"),
        )
        .withColumn("problem", _segment_error(F.col("parts")))
    )
    # array_join accepts strings but not binary values; the casts preserve the bytes.
    joined = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    copies = F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))
    reassembled = groups.select(
        "header.*",
        "origin",
        F.when(F.isnull("problem"), joined).alias("block"),
        "problem",
        copies,
    )
    columns = [*_HEADER_COLUMNS, "block", "problem"]
    unsegmented = records.filter(F.isnull("segment")).select(columns)
    return unsegmented.union(
        reassembled.withColumn("record_id", F.col("origin")).select(columns)
    )


def _payload_or_none(block: bytes | None) -> bytes | None:
    try:
        return None if block is None else warc_format.http_payload(block)
    except warc_format.FormatError:
        return None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record, with its main header fields, ``payload`` and any ``problem``.

    The payload is the de-chunked body for HTTP records and the raw block for other records. A
    revisit has no payload; ``refers_to`` identifies the record that contains it. Malformed records
    are returned with a null payload and never fail the job. Each archive is read once.
    """
    records = reassemble_segments(materialize(scan_records(spark, folder)))
    block = F.when(~F.col("record_type").eqNullSafe("revisit"), F.col("block"))
    is_http = F.coalesce(
        F.col("content_type").rlike("(?i)^application/http"), F.lit(False)
    )
    body = map_values(F.when(is_http, block), _payload_or_none, "binary")
    framing_error = F.when(
        block.isNotNull() & F.isnull("payload"), "broken chunk framing"
    )
    return (
        records.withColumn("body", body)
        .withColumn("payload", F.when(is_http, F.col("body")).otherwise(block))
        .select(
            *_HEADER_COLUMNS,
            "payload",
            F.coalesce("problem", framing_error).alias("problem"),
        )
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response a revisit refers to, or null."""
    responses = (
        records.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    has_ref = F.col("refers_to").isNotNull()
    revisits = lookup_join(
        records.filter(has_ref).drop("original"), responses, ["refers_to"], "left"
    )
    return (
        records.filter(~has_ref)
        .drop("original")
        .unionByName(revisits, allowMissingColumns=True)
    )
