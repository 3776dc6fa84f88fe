"""Read and write plain or gzip CSV files with a header, quoted fields and multiline values."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardlens.functions.numbers import nan_to_null
from wardlens.functions.times import parse_timestamp, try_timestamp
from wardlens.operators.columns import require_columns, with_column_evaluated_once
from wardlens.operators.ordering import ROW_BITS
from wardlens.session import materialize, create_small_df
from wardlens.sources.filesystem import check_replaceable, get_size_bytes
from wardlens.sources.records import (
    CHUNK_BYTES,
    can_split_files,
    scan_records,
    list_source_files,
)
from wardlens.sources.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS, columns_ddl

SEQ_COLUMN = "seq"
_MAX_BROADCAST_FILES = 1_000_000

# Up to this size, reading a file in a single task is faster than splitting it across tasks.
SPLIT_BYTES = 2**24

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable column pruning so that the parser detects records with too few or too many fields.
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST", "columnPruning": False}
READ_OPTIONS = {**CSV_DIALECT, **_STRICT_OPTIONS, "multiLine": True}
_WRITE_OPTIONS = {**CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV fields as strings and validate that the header contains the given columns.

    Only the header is read eagerly. Column names are normalized, so ``Pleural Effusion`` becomes
    ``pleural_effusion``.
    """
    raw_df = spark.read.options(**READ_OPTIONS).csv(path)
    raw_df = raw_df.toDF(
        *[name.strip().lower().replace(" ", "_") for name in raw_df.columns]
    )
    require_columns(raw_df, [name for name in columns if name != SEQ_COLUMN], path)
    return raw_df


def positional_field_names(header: Sequence[str]) -> list[str]:
    """Return positional field names, since a header may have duplicate or missing names."""
    return [f"field_{index}" for index in range(len(header))]


def get_field_text(header: Sequence[str], column: str) -> Column:
    """Return a column's string value from the parsed ``fields`` struct."""
    return F.col("fields")[positional_field_names(header)[header.index(column)]]


def drop_headers(
    parsed_df: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Drop each file's header row, asserting that its ``columns`` are positioned as in ``header``."""
    actual_names = [
        F.translate(F.lower(F.trim(get_field_text(header, name))), " ", "_")
        for name in columns
    ]
    error_message = (
        f"A file's header does not conform to the table's: {','.join(header)}"
    )
    header_check = F.assert_true(
        F.concat_ws(",", *actual_names) == ",".join(columns), error_message
    ).isNotNull()
    return parsed_df.filter((F.col("record_no") > 0) | header_check)


def _parse_records(
    records: DataFrame, header: list[str], columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from :func:`scan_records` rows. Their positions must match ``header``."""
    schema = columns_ddl(positional_field_names(header), "string")
    fields = F.from_csv(
        F.col("record").cast("string"), schema, CSV_DIALECT | _STRICT_OPTIONS
    )
    return drop_headers(
        with_column_evaluated_once(records, "fields", fields), header, columns
    ).select(
        *[get_field_text(header, name).alias(name) for name in columns],
        F.col("file_no").alias("_file_no"),
        (F.col("record_no") - 1).alias("_row"),
    )


def _number_whole_files(text: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add file and row numbers. One task reads each file, so rows are consecutive without a sort."""
    files = sorted(text.inputFiles(), key=unquote)
    file_index_df = create_small_df(
        text.sparkSession, enumerate(files), "_file_no bigint, _file string"
    )
    if len(files) <= _MAX_BROADCAST_FILES:
        file_index_df = F.broadcast(file_index_df)
    row_number = (F.monotonically_increasing_id() % 2**ROW_BITS).alias("_row")
    return text.select(*columns, F.input_file_name().alias("_file"), row_number).join(
        file_index_df, "_file"
    )


def _read_string_columns(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Read the columns as strings, substituting ``_file_no`` and ``_row`` for a missing ``seq``."""
    raw_df = read_raw_csv(spark, path, columns)
    present_columns = [name for name in columns if name in raw_df.columns]
    files = (
        list_source_files(spark, path)
        if get_size_bytes(spark, path) > SPLIT_BYTES
        else []
    )
    if any(file.n_bytes > SPLIT_BYTES for file in files) and can_split_files(files):
        return _parse_records(
            scan_records(spark, files, CHUNK_BYTES), raw_df.columns, present_columns
        )
    return (
        raw_df.select(present_columns)
        if present_columns == columns
        else _number_whole_files(raw_df, present_columns)
    )


def scan_csv(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file or directory and cast its columns to the declared schema.

    Columns are matched by name, so the files may have extra columns and any column order. Empty
    strings and NaN become null. A missing column, a failed cast, or a null in a ``not null``
    column fails the job. If the files have no ``seq``, it is derived from file and row order.

    Large plain or gzip files are parsed in parallel; see :mod:`.records`.
    """
    declared_schema = StructType.fromDDL(schema)
    columns = list(columns or declared_schema.names)
    raw_df = _read_string_columns(spark, path, columns)
    derived_seq = (F.shiftleft("_file_no", ROW_BITS) + F.col("_row")).alias(SEQ_COLUMN)
    return raw_df.select(
        [
            cast_field(declared_schema[name]) if name in raw_df.columns else derived_seq
            for name in columns
        ]
    )


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string column to a scalar type, returning null for invalid values."""
    if isinstance(data_type, TimestampNTZType):
        return try_timestamp(text, fraction=True)
    return text.try_cast(data_type)


def cast_field(field: StructField) -> Column:
    """Cast the string column ``field.name`` to the field's type, failing on invalid values."""
    text = value = F.col(field.name)
    error_prefix = f"Column {field.name} must be {field.dataType.simpleString()}, not: "
    if isinstance(field.dataType, ArrayType):
        value = F.from_json(text, field.dataType, {"mode": "FAILFAST"})
    elif isinstance(field.dataType, TimestampNTZType):
        value = parse_timestamp(text, strict=True, complaint=error_prefix)
    elif not isinstance(field.dataType, StringType):
        cast_error = F.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit(error_prefix), text))
        )
        value = F.coalesce(try_cast_text(text, field.dataType), cast_error)
    if isinstance(field.dataType, DoubleType):
        value = nan_to_null(value)
    if not field.nullable:
        value = F.coalesce(
            value, F.raise_error(f"Column {field.name} must not be empty.")
        )
    return value.alias(field.name)


def scan_event_log(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a chart or lab event log as typed records. Invalid timestamps become null.

    The log may be a single plain or gzip file of any size: its chunks are parsed and validated in
    parallel. ``seq`` is a contiguous, zero-based row number across all files.
    """
    declared_schema = StructType.fromDDL(INPUT_SCHEMAS["chart_events"])
    columns = [name for name in REQUIRED_COLUMNS["chart_events"] if name != SEQ_COLUMN]
    raw_df = read_raw_csv(spark, path, columns)
    files = list_source_files(spark, path)
    if can_split_files(files):
        raw_df = _parse_records(
            scan_records(spark, files, chunk_bytes), raw_df.columns, columns
        )
    else:
        raw_df = _number_whole_files(raw_df, columns)
    typed_df = raw_df.select(
        "_file_no", "_row", *[cast_field(declared_schema[name]) for name in columns]
    )
    events_df = typed_df.withColumn("charttime", parse_timestamp(F.col("charttime")))
    return add_global_row_numbers(events_df, SEQ_COLUMN).select(SEQ_COLUMN, *columns)


def add_global_row_numbers(records: DataFrame, name: str) -> DataFrame:
    """Materialize rows with ``_file_no`` and ``_row``, and add a row number across all files.

    The files are parsed only once. Per-file row counts then determine each file's offset.
    """
    records = materialize(records)
    counts_df = records.groupBy("_file_no").agg(F.count("*"), F.min("_row"))
    offsets, total_rows = [], 0
    for file_no, row_count, first_row in sorted(counts_df.collect()):
        offsets.append((file_no, total_rows - first_row))
        total_rows += row_count
    offsets = create_small_df(
        records.sparkSession, offsets, "_file_no bigint, _shift bigint"
    )
    numbered_df = records.join(offsets, "_file_no").withColumn(
        name, F.col("_row") + F.col("_shift")
    )
    return numbered_df.drop("_shift")


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a CSV directory, overwriting previous output. Array columns are serialized as JSON."""
    check_replaceable(df.sparkSession, path)
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = df.withColumns({name: F.to_json(name) for name in array_columns})
    serialized_df.write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite", compression=compression
    )
