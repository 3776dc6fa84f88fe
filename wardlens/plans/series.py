"""Jobs that build, store, summarise and inspect the hourly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import CHANNELS, LOG_ITEMS, SEED, VITAL_ITEMS
from wardlens.operators import series
from wardlens.operators.columns import array_to_columns
from wardlens.operators.events import ADMISSION_KEYS, get_latest_per_cell
from wardlens.operators.features import build_series
from wardlens.operators.groups import distinct_keys
from wardlens.operators.series import SCALE_SCHEMA, ChannelScale
from wardlens.plans.events import load_valid_events
from wardlens.plans.inputs import load_icu_xrays
from wardlens.session import checkpoint, materialize, run_concurrently, create_small_df
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs
from wardlens.sources.parquet import scan_tensor, write_tensor


def build_cohort_series(
    source: Delivery,
    log_names: Sequence[str] = tuple(LOG_ITEMS),
    cohort: DataFrame | None = None,
) -> tuple[DataFrame, list[ChannelScale]]:
    """Build the normalised grid and its scales from event logs, for all candidates by default."""
    members = load_icu_xrays(source) if cohort is None else cohort
    return build_series(
        {log: source[log] for log in log_names}, source["stays"], members
    )


def _publish_series(
    outputs: Outputs, name: str, grid: DataFrame, scales: list
) -> DataFrame:
    run_concurrently(
        outputs.spark,
        lambda: write_tensor(grid, outputs.path(name)),
        lambda: outputs.table(
            f"{name}_scales", create_small_df(outputs.spark, scales, SCALE_SCHEMA)
        ),
    )
    return series.explode_cells(grid)


def build_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Build jointly normalised series of five vital signs for each cohort member's first 24 hours.

    Returns one row per patient, hour and channel. Writes one array per patient to ``vitals`` and
    the normalisation statistics to ``vitals_scales``. The cohort defaults to all candidates.
    """
    grid, scales = build_cohort_series(
        Delivery(spark, data_dir), ["chart_events"], cohort
    )
    return _publish_series(Outputs(spark, output_dir, "vitals"), "vitals", grid, scales)


def build_labs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Build jointly normalised series of three lab tests for each cohort member's first 24 hours.

    Works like :func:`build_vitals`, and writes ``labs`` and ``labs_scales``.
    """
    grid, scales = build_cohort_series(
        Delivery(spark, data_dir), ["lab_events"], cohort
    )
    return _publish_series(Outputs(spark, output_dir, "labs"), "labs", grid, scales)


def profile_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Return the dimensions and coverage statistics of the vitals series.

    Also reports a preview of the first ten hours for one random patient.
    """
    grid, _ = build_cohort_series(Delivery(spark, data_dir), ["chart_events"])
    preview = series.preview_entity(grid, list(VITAL_ITEMS), seed)
    Outputs(spark, output_dir, "vitals-profile").report("vitals_preview", preview)
    return series.coverage(grid, len(VITAL_ITEMS))


def preview_series(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the first ten hours of normalised model input for one random candidate."""
    grid, _ = build_cohort_series(Delivery(spark, data_dir))
    return series.preview_entity(grid, CHANNELS, seed)


def _build_raw_grid(
    source: Delivery, keys: Sequence[str] = ("subject_id",)
) -> DataFrame:
    """Build a dense grid of raw readings per ICU patient or admission, depending on ``keys``."""
    cells = get_latest_per_cell(load_valid_events(source), keys=keys)
    return series.densify(cells, distinct_keys(source["stays"], keys), keys=keys)


def build_admission_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build first-day hourly series keyed by admission, so readmissions overwrite nothing."""
    grid = _build_raw_grid(Delivery(spark, data_dir), ADMISSION_KEYS)
    value_cols = [F.col("values")[index] for index in range(len(CHANNELS))]
    return series.explode_hours(grid, F.col("readings"), ADMISSION_KEYS).select(
        *ADMISSION_KEYS,
        "hour",
        *[
            series.or_zero(value).alias(name)
            for name, value in zip(CHANNELS, value_cols)
        ],
        sum(value.isNotNull().cast("int") for value in value_cols).alias("n_observed"),
    )


def summarise_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-day summary statistics per ICU patient and channel, in the original units."""
    source = Delivery(spark, data_dir)
    cells = get_latest_per_cell(load_valid_events(source))
    return series.channel_summary(cells, distinct_keys(source["stays"]))


def store_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ICU patient's raw first-day series as an array and read it back as hourly rows."""
    path = Outputs(spark, output_dir, "series").path("series")
    grid = _build_raw_grid(Delivery(spark, data_dir))
    write_tensor(grid.withColumn("series", series.zero_fill(F.col("readings"))), path)
    hourly_df = series.explode_hours(scan_tensor(spark, path), F.col("series"))
    return array_to_columns(hourly_df, "values", CHANNELS)


def load_scales(spark: SparkSession, path: str) -> list[ChannelScale]:
    """Load the per-channel normalisation statistics saved by an earlier job."""
    return [
        ChannelScale(*row)
        for row in spark.read.schema(SCALE_SCHEMA).parquet(path).collect()
    ]


def normalise_new_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the series of ICU patients outside the cohort using the cohort's statistics.

    This scales each reading exactly as in training. Writes the statistics to ``scales``.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "new-patients")
    cohort_ids, grid = run_concurrently(
        spark,
        lambda: materialize(distinct_keys(load_icu_xrays(source))),
        lambda: checkpoint(_build_raw_grid(source)),
    )
    cohort_grid, new_patient_grid = (
        grid.join(cohort_ids, "subject_id", how) for how in ("semi", "anti")
    )

    fitted_scales = series.fit_scales(cohort_grid, map(len, LOG_ITEMS.values()))
    outputs.table("scales", create_small_df(spark, fitted_scales, SCALE_SCHEMA))
    scales = load_scales(spark, outputs.path("scales"))

    cells = series.explode_cells(series.zscore_global(new_patient_grid, scales))
    mean, std = series.get_channel_scale(scales, F.col("channel"))
    stat_cols = mean.alias("cohort_mean"), std.alias("cohort_std")
    return cells.select(
        "subject_id", "hour", "channel", "raw_value", *stat_cols, "value"
    )
