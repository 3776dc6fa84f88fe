"""Split large CSV files into numbered records so that a single file can be parsed in parallel.

Spark's built-in reader uses one task per gzip file. It does the same for multiline CSV, because a
task that starts mid-file cannot tell whether it is inside a quoted field.

This module splits an uncompressed file into line-aligned byte ranges and scans each one under both
initial quote states. A cumulative sum of quote parity over the ranges then resolves the actual
state, which gives the record boundaries and record numbers. File contents are never shuffled. Gzip
must be decompressed sequentially, so one task only decompresses the file and emits record-aligned
chunks for other tasks to parse.
"""

import codecs
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.operators.columns import union_all
from wardlens.session import create_small_df, get_parallelism
from wardlens.sources.filesystem import resolve_arrow_path, is_arrow_accessible

CHUNK_BYTES = 2**22

# Maximum record size in bytes. Anything longer is treated as an unclosed quote.
LONGEST_RECORD = 2**28

_CHUNKS_PER_TASK = 32
_TYPICAL_COMPRESSION_RATIO = 6
_GZIP_EXTENSIONS = (".gz", ".gzip")
_OTHER_CODEC_EXTENSIONS = (".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".zstd")
_LINE_END = re.compile(rb"[\r\n]")

_FILE_SCHEMA = "file_no bigint, url string, n_bytes bigint"
_CHUNK_SCHEMA = "file_no bigint, first_record bigint, content binary"
_RECORD_SCHEMA = "file_no bigint, record_no bigint, record binary"
_RANGE_SCAN_SCHEMA = """
    file_no bigint, url string, offset bigint,
    readings array<struct<n_records: bigint, stop: bigint, ends_quoted: int>>"""


class SourceFile(NamedTuple):
    url: str
    n_bytes: int


def list_source_files(spark: SparkSession, path: str) -> list[SourceFile]:
    """List the non-empty files that Spark would read at a path, sorted by URL."""
    listing_df = spark.read.format("binaryFile").load(path).select("path", "length")
    return sorted(SourceFile(*row) for row in listing_df.collect() if row.length)


def can_split_files(files: Sequence[SourceFile]) -> bool:
    """Return whether :func:`scan_records` can read these files."""
    has_unsupported_codec = any(
        file.url.endswith(_OTHER_CODEC_EXTENSIONS) for file in files
    )
    return (
        bool(files) and not has_unsupported_codec and is_arrow_accessible(files[0].url)
    )


def find_record_ends(content: bytes, is_last: bool = False) -> tuple[np.ndarray, bool]:
    """Return the offsets after unquoted line breaks, and whether the content ends inside quotes.

    Doubled quotes do not change the quote state. An unpaired quote closes a quoted field, opens
    one at the start of a field, and is a literal elsewhere, as in ``5" tube``. The content must
    start outside quotes.
    """
    byte_values = np.frombuffer(content, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    unpaired_quotes = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    at_field_start = (unpaired_quotes == 0) | np.isin(
        byte_values[unpaired_quotes - 1], list(b",\r\n")
    )
    quote_counts = np.arange(1, len(unpaired_quotes) + 1)
    in_quotes = (
        np.append(
            0, quote_counts - np.maximum.accumulate(quote_counts * ~at_field_start)
        )
        % 2
        == 1
    )
    line_breaks = np.flatnonzero(
        (byte_values == ord("\n")) | (byte_values == ord("\r"))
    )
    ends = line_breaks[~in_quotes[np.searchsorted(unpaired_quotes, line_breaks)]] + 1
    return np.append(ends, len(content) + 1) if is_last else ends, bool(in_quotes[-1])


def _is_record(ends: np.ndarray) -> np.ndarray:
    """Return a mask that excludes empty lines and the empty segment within ``\\r\\n``."""
    return np.diff(ends, prepend=0) > 1


def _split_chunk(file_no: int, first_record: int, content: bytes) -> Iterator[list]:
    content = content if first_record else content.removeprefix(codecs.BOM_UTF8)
    ends, _ = find_record_ends(content, is_last=True)
    buffers = map(pa.py_buffer, [np.append(0, ends).astype(np.int32), content + b"\n"])
    lines = pa.Array.from_buffers(pa.binary(), len(ends), [None, *buffers])
    records = pc.binary_slice(lines.filter(_is_record(ends)), 0, -1)
    yield [
        np.full(len(records), file_no),
        first_record + np.arange(len(records)),
        records,
    ]


def _check_record_length(url: str, n_bytes: int) -> None:
    if n_bytes > LONGEST_RECORD:
        raise ValueError(
            f"{url} has a record of over {LONGEST_RECORD} bytes, or an open quote."
        )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[list]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit each column list it yields as a record batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                for columns in func(*[value.as_py() for value in row]):
                    yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _estimate_task_count(spark: SparkSession, n_bytes: int, chunk_bytes: int) -> int:
    n_chunks = n_bytes // chunk_bytes + 1
    return max(min(get_parallelism(spark), n_chunks), n_chunks // _CHUNKS_PER_TASK)


def _decompress_chunks(chunk_bytes: int, file_no: int, url: str) -> Iterator[list]:
    fs, path = resolve_arrow_path(url)
    first_record, buffer = 0, b""
    with fs.open_input_stream(path, compression="gzip", buffer_size=2**20) as stream:
        while block := stream.read(max(chunk_bytes, len(buffer))):
            ends, _ = find_record_ends(buffer := buffer + block)
            if len(ends):
                yield [[file_no], [first_record], [buffer[: ends[-1]]]]
                first_record, buffer = (
                    first_record + _is_record(ends).sum(),
                    buffer[ends[-1] :],
                )
            _check_record_length(url, len(buffer))
    yield [[file_no], [first_record], [buffer]]


def _read_gzip_records(
    files: DataFrame, sizes: Sequence[int], chunk_bytes: int
) -> DataFrame:
    spark = files.sparkSession
    n_tasks = _estimate_task_count(
        spark, sum(sizes) * _TYPICAL_COMPRESSION_RATIO, chunk_bytes
    )
    partitioned_df = files.repartitionById(
        min(n_tasks, len(sizes)), F.col("file_no").cast("int")
    )
    chunks_df = _flat_map(
        partitioned_df.drop("n_bytes"),
        partial(_decompress_chunks, chunk_bytes),
        _CHUNK_SCHEMA,
    )
    # Skip the shuffle if there are enough files to keep every core busy.
    if max(sizes) * get_parallelism(spark) > sum(sizes):
        chunks_df = chunks_df.repartition(n_tasks, "file_no", "first_record")
    return _flat_map(chunks_df, _split_chunk, _RECORD_SCHEMA)


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, capped at ``limit``."""
    while 0 < offset < limit:
        block = file.read_at(min(2**14, limit - offset), offset - 1)
        if match := _LINE_END.search(block):
            return offset + match.start()
        offset += len(block) or limit
    return min(offset, limit)


def _scan_range(
    chunk_bytes: int, file_no: int, url: str, n_bytes: int, offset: int
) -> Iterator[list]:
    """Scan the lines that start in a byte range, assuming an unquoted and then a quoted start."""
    fs, path = resolve_arrow_path(url)
    range_end = min(offset + chunk_bytes, n_bytes)
    with fs.open_input_file(path) as file:
        if (start := _find_line_start(file, offset, range_end)) == range_end:
            return
        stop = _find_line_start(file, range_end, n_bytes)
        _check_record_length(url, stop - range_end)
        content = file.read_at(stop - start, start)
        scan_results = []
    for prefix in (b"", b'"x'):
        ends, ends_quoted = find_record_ends(prefix + content, is_last=stop == n_bytes)
        last_end = min(start - len(prefix) + ends.max(initial=0), n_bytes)
        scan_results.append((_is_record(ends).sum(), last_end, int(ends_quoted)))
    yield [[file_no], [url], [offset], [scan_results]]


def _align_chunks_to_records(scans_df: DataFrame) -> DataFrame:
    """Resolve each range's quote state and return record-aligned ``start`` and ``stop`` offsets.

    A range either toggles the quote state, preserves it, or ends in a fixed state regardless of how
    it began. The cumulative toggle count resets in the last case. Each file's window partition has
    only one row per chunk.
    """
    file_window = Window.partitionBy("file_no").orderBy("offset")
    end_if_unquoted, end_if_quoted = (
        F.col("readings")[state]["ends_quoted"] for state in (0, 1)
    )
    flips = F.col("flips")
    n_records = F.col("n_records")
    flips_before_reset = F.max(
        F.when(end_if_unquoted == end_if_quoted, flips - end_if_unquoted).otherwise(0)
    ).over(file_window)
    starts_quoted = F.lag("quoted", 1, 0).over(file_window).cast("int")
    return (
        scans_df.withColumn("flips", F.sum(end_if_unquoted).over(file_window))
        .withColumn("quoted", (flips - flips_before_reset) % 2)
        .select(
            "file_no",
            "url",
            "offset",
            F.col("readings")[starts_quoted].alias("reading"),
        )
        .select("file_no", "url", "offset", "reading.*")
        .where(n_records > 0)
        .select(
            "file_no",
            (F.sum(n_records).over(file_window) - n_records).alias("first_record"),
            "url",
            F.lag("stop", 1, 0).over(file_window).alias("start"),
            "stop",
        )
    )


def _read_chunk(
    chunk_bytes: int, file_no: int, first_record: int, url: str, start: int, stop: int
) -> Iterator[list]:
    _check_record_length(url, stop - start - chunk_bytes)
    fs, path = resolve_arrow_path(url)
    with fs.open_input_file(path) as file:
        return _split_chunk(file_no, first_record, file.read_at(stop - start, start))


def _read_uncompressed_records(
    files: DataFrame, sizes: Sequence[int], chunk_bytes: int
) -> DataFrame:
    n_tasks = _estimate_task_count(files.sparkSession, sum(sizes), chunk_bytes)
    offsets = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes))
    ranges_df = files.withColumn("offset", F.explode(offsets)).repartition(
        n_tasks, "url", "offset"
    )
    chunks_df = _align_chunks_to_records(
        _flat_map(ranges_df, partial(_scan_range, chunk_bytes), _RANGE_SCAN_SCHEMA)
    )
    partitioned_df = chunks_df.repartition(n_tasks, "file_no", "first_record")
    return _flat_map(partitioned_df, partial(_read_chunk, chunk_bytes), _RECORD_SCHEMA)


def scan_records(
    spark: SparkSession, files: Sequence[SourceFile], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each raw ``record`` from plain and gzip CSV files, without its line terminator.

    ``file_no`` is the file's index in ``files``, and ``record_no`` is the record's index in the
    file, where the header is 0. Neither depends on chunk size or cluster size. Records end with
    LF, CR or CRLF, and empty lines are skipped.
    """
    record_dfs = []
    for read_fn, is_gzip in (
        (_read_gzip_records, True),
        (_read_uncompressed_records, False),
    ):
        matching_files = [
            (file_no, *file)
            for file_no, file in enumerate(files)
            if file.url.endswith(_GZIP_EXTENSIONS) == is_gzip
        ]
        if matching_files:
            sizes = [n_bytes for *_, n_bytes in matching_files]
            record_dfs.append(
                read_fn(
                    create_small_df(spark, matching_files, _FILE_SCHEMA),
                    sizes,
                    chunk_bytes,
                )
            )
    # Spark estimates the records' size from the small file list and would broadcast them in a join.
    # A union with an empty RDD makes the size unknown, so Spark waits for runtime statistics.
    return union_all(
        [
            *record_dfs,
            spark.createDataFrame(spark.sparkContext.emptyRDD(), _RECORD_SCHEMA),
        ]
    )
