"""Permissive CSV reading that keeps valid records and quarantines malformed ones.

The strict readers fail on the first bad record, which may come hours into a large log. Here every
record is either cast to the schema or rejected with its raw text, location and reason. Valid and
rejected records share one numbering, so a corrected record can be restored to its original position.

Files are split as in :mod:`.records`, then parsed and validated once, in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from wardlens.functions.numbers import nan_to_null
from wardlens.operators.columns import with_column_evaluated_once
from wardlens.session import create_small_df
from wardlens.sources.delimited import (
    CSV_DIALECT,
    drop_headers,
    positional_field_names,
    get_field_text,
    add_global_row_numbers,
    read_raw_csv,
    try_cast_text,
)
from wardlens.sources.records import (
    CHUNK_BYTES,
    can_split_files,
    scan_records,
    list_source_files,
)
from wardlens.sources.schemas import columns_ddl

FIELD_COUNT = "field count"
WRONG_TYPE = "wrong type"
NO_VALUE = "no value"

_CORRUPT_RECORD_COLUMN = "misshapen"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}


class ValidationResult(NamedTuple):
    """A table's accepted and rejected records, each with its 0-based ``position`` across all files.

    ``accepted`` holds the typed columns. ``rejected`` holds the source ``file``, the ``record_no``
    within it (the header is 0), ``problem``, ``problem_column`` and the raw ``record``.
    """

    accepted: DataFrame
    rejected: DataFrame


def _with_parsed_fields(records: DataFrame, header: Sequence[str]) -> DataFrame:
    schema = columns_ddl(
        [*positional_field_names(header), _CORRUPT_RECORD_COLUMN], "string"
    )
    return with_column_evaluated_once(
        records,
        "fields",
        F.from_csv("record", schema, CSV_DIALECT | _PERMISSIVE_OPTIONS),
    )


def _validation_error_when(
    condition: Column, problem: str, column: str | None = None
) -> Column:
    error_fields = F.lit(problem).alias("problem"), F.lit(column).cast("string").alias(
        "problem_column"
    )
    return F.when(condition, F.struct(*error_fields))


def _validate_parsed_records(
    parsed: DataFrame, header: Sequence[str], fields: Sequence[StructField]
) -> DataFrame:
    values = []
    errors = [
        _validation_error_when(
            F.col("fields")[_CORRUPT_RECORD_COLUMN].isNotNull(), FIELD_COUNT
        )
    ]
    for field in fields:
        text = get_field_text(header, field.name)
        value = try_cast_text(text, field.dataType)
        errors.append(
            _validation_error_when(
                text.isNotNull() & value.isNull(), WRONG_TYPE, field.name
            )
        )
        if isinstance(field.dataType, DoubleType):
            value = nan_to_null(value)
        if not field.nullable:
            errors.append(_validation_error_when(value.isNull(), NO_VALUE, field.name))
        values.append(value.alias(field.name))
    validated = parsed.select("*", *values, F.coalesce(*errors).alias("finding"))
    return validated.select("*", "finding.*").drop("fields", "finding")


def validate_records(
    records: DataFrame, header: Sequence[str], fields: Sequence[StructField]
) -> DataFrame:
    """Parse each ``record`` into typed ``fields`` and add ``problem`` and ``problem_column``.

    Both are null for a valid record. A field count that differs from ``header`` takes precedence.
    Otherwise the first field that fails its cast, or is null but not nullable, is reported.
    """
    return _validate_parsed_records(
        _with_parsed_fields(records, header), header, fields
    )


def validate_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[StructField],
    chunk_bytes: int = CHUNK_BYTES,
) -> ValidationResult:
    """Read plain or gzip CSV files in parallel and validate them as in :func:`validate_records`.

    An unclosed quote extends to the next quote, so the lines in between form one record. A header
    with a missing field, or a truncated gzip file, still fails the job.
    """
    columns = [field.name for field in fields]
    header = read_raw_csv(spark, path, columns).columns
    files = list_source_files(spark, path)
    if not can_split_files(files):
        raise ValueError(f"{path} must hold plain or gzip files that tasks can open.")
    records = scan_records(spark, files, chunk_bytes)
    parsed = _with_parsed_fields(
        records.withColumn("record", F.col("record").cast("string")), header
    )
    validated = _validate_parsed_records(
        drop_headers(parsed, header, columns), header, fields
    )

    is_rejected = F.col("problem").isNotNull()
    pruned = validated.withColumn(
        "record", F.when(is_rejected, F.make_valid_utf8("record"))
    )
    with_location = pruned.withColumns(
        {"_file_no": F.col("file_no"), "_row": F.col("record_no")}
    )
    numbered = add_global_row_numbers(
        with_location.drop("file_no", "record_no"), "position"
    )

    urls = enumerate(file.url for file in files)
    file_lookup = create_small_df(spark, urls, "_file_no bigint, file string")
    rejected = numbered.filter(is_rejected).join(file_lookup, "_file_no")
    location_columns = "position", "file", F.col("_row").alias("record_no")
    return ValidationResult(
        numbered.filter(~is_rejected).select("position", *columns),
        rejected.select(*location_columns, "problem", "problem_column", "record"),
    )
