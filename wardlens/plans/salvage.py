"""Jobs that ingest an event log, quarantine malformed records and reprocess corrected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardlens.functions.times import parse_timestamp
from wardlens.operators.joins import prefilter_by_keys
from wardlens.session import materialize, run_concurrently
from wardlens.sources.delimited import SEQ_COLUMN, read_raw_csv
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs
from wardlens.sources.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS
from wardlens.sources.screening import validate_records, validate_csv


class TooManyRejectsError(ValueError):
    """Raised when a log's rejection rate is too high to trust the remaining records."""


def _get_log_fields(log: str) -> list[StructField]:
    schema = StructType.fromDDL(INPUT_SCHEMAS[log])
    return [schema[name] for name in REQUIRED_COLUMNS[log] if name != SEQ_COLUMN]


def _to_landing_schema(records: DataFrame, log: str) -> DataFrame:
    parsed_records = records.withColumn(
        "charttime", parse_timestamp(F.col("charttime"))
    )
    return parsed_records.select(*REQUIRED_COLUMNS[log])


def salvage_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log: str = "chart_events",
    max_rejected_share: float = 0.01,
) -> DataFrame:
    """Ingest the valid records of a CSV log and quarantine malformed ones with a rejection reason.

    ``<log>.parquet`` matches the output of ``land_event_log``, with gaps in ``seq`` where records
    were rejected. Rejects are written to ``<log>_rejects`` with their raw text and position in the
    source file, and a report counts them by file and problem. If the rejection rate exceeds
    ``max_rejected_share``, only the report is written and the job fails, leaving previously
    ingested data unchanged.

    Returns all records. Rejected ones have a ``problem`` and null data columns.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "salvage")
    validation_result = validate_csv(spark, source.path(log), _get_log_fields(log))
    accepted, rejected = (
        df.withColumnRenamed("position", SEQ_COLUMN) for df in validation_result
    )

    error_counts = rejected.groupBy("file", "problem", "problem_column").agg(
        F.count("*").alias("n_records"), F.min("record_no").alias("first_record_no")
    )
    n_accepted, n_rejected, _ = run_concurrently(
        spark,
        accepted.count,
        rejected.count,
        lambda: outputs.report(f"{log}_problems", error_counts),
    )
    if n_rejected > max_rejected_share * (n_records := n_accepted + n_rejected):
        raise TooManyRejectsError(
            f"{n_rejected} of the {n_records} records of {log} are damaged; "
            f"see {outputs.path('reports')}."
        )

    rejects = outputs.table(f"{log}_rejects", rejected)
    ingested = outputs.table(f"{log}.parquet", _to_landing_schema(accepted, log))
    reject_reasons = rejects.select(SEQ_COLUMN, "problem", "problem_column")
    return ingested.unionByName(reject_reasons, allowMissingColumns=True)


def reprocess_rejected_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    corrections: DataFrame | None = None,
    log: str = "chart_events",
) -> DataFrame:
    """Append corrected records with their original ``seq`` and return the remaining rejects.

    ``corrections`` holds each rejected record's ``seq`` and its corrected text in ``record``. Only
    the source log's header is re-read, and existing output files are not rewritten. Corrections for
    already ingested records are ignored, so the job is idempotent. Conflicting corrections for the
    same rejected record fail the job. Without corrections, it only returns the pending rejects.
    """
    outputs = Outputs(spark, output_dir, "salvage")
    fields = _get_log_fields(log)
    header = read_raw_csv(spark, Delivery(spark, data_dir).path(log), []).columns
    table_path = outputs.path(f"{log}.parquet")
    rejects = spark.read.parquet(outputs.path(f"{log}_rejects"))
    ingested_keys = prefilter_by_keys(
        spark.read.parquet(table_path).select(SEQ_COLUMN), rejects, SEQ_COLUMN
    )
    pending_rejects = rejects.join(ingested_keys, SEQ_COLUMN, "left_anti")
    if corrections is None:
        return pending_rejects

    conflict_error = F.raise_error(
        F.format_string("Record %s has different corrections.", SEQ_COLUMN)
    )
    unique_correction = F.when(
        F.min("record") != F.max("record"), conflict_error
    ).otherwise(F.min("record"))
    matched_corrections = corrections.join(pending_rejects, SEQ_COLUMN, "left_semi")
    joined = pending_rejects.join(
        matched_corrections.groupBy(SEQ_COLUMN).agg(unique_correction.alias("new")),
        SEQ_COLUMN,
        "left",
    )
    raw_records = joined.select(
        SEQ_COLUMN, "file", "record_no", F.nvl("new", "record").alias("record")
    )
    validated = materialize(validate_records(raw_records, header, fields))
    _to_landing_schema(validated.filter("problem IS NULL"), log).write.parquet(
        table_path, mode="append"
    )
    return validated.filter("problem IS NOT NULL").select(rejects.columns)
