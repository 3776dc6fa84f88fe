"""Shared loaders that derive job inputs from a delivery."""

from pyspark.sql import DataFrame

from wardlens.clinical import BASE_MODELS, LOG_ITEMS
from wardlens.models.image import load_network
from wardlens.operators.cohort import assemble_entities, join_metadata
from wardlens.operators.conditions import code_sets, condition_flags, join_conditions
from wardlens.operators.joins import restrict_to_cohort
from wardlens.operators.labels import join_labels
from wardlens.operators.scores import filter_final_scores, union_model_scores
from wardlens.sources.delivery import Delivery
from wardlens.sources.filesystem import read_bytes

DEEP_NETWORK = "deep"


def load_xrays_with_metadata(source: Delivery, ordered: bool = False) -> DataFrame:
    """Load the X-ray files that have metadata, with their subject and study IDs."""
    return join_metadata(source.xray_paths(ordered), source["image_metadata"])


def load_icu_xrays(source: Delivery, ordered: bool = False) -> DataFrame:
    """Load X-rays with metadata for patients with an ICU stay, who form the cohort candidates."""
    return restrict_to_cohort(
        load_xrays_with_metadata(source, ordered), source.read("stays", ["subject_id"])
    )


def load_labelled_xrays(source: Delivery, ordered: bool = False) -> DataFrame:
    """Load the cohort candidates' X-rays joined with their study labels."""
    return join_labels(load_icu_xrays(source, ordered), source["study_labels"])


def load_flagged_admissions(source: Delivery) -> DataFrame:
    """Load all admissions with their mortality and chronic-condition flags."""
    flags = condition_flags(source["diagnoses"], code_sets(source["code_dictionary"]))
    return join_conditions(source["admissions"], flags)


def load_candidates(source: Delivery) -> DataFrame:
    """Load one row per cohort candidate, with labels, demographics and conditions."""
    return assemble_entities(
        load_labelled_xrays(source), source["patients"], load_flagged_admissions(source)
    )


def load_event_logs(source: Delivery) -> dict[str, DataFrame]:
    """Load the chart and lab event logs, keyed by name in channel order."""
    return {log_name: source[log_name] for log_name in LOG_ITEMS}


def load_base_scores(source: Delivery, scores_dir: str | None = None) -> DataFrame:
    """Load base model scores from ``scores_dir``, defaulting to the delivery's final scores."""
    if scores_dir is None:
        return filter_final_scores(source["model_scores"])
    read_parquet = source.spark.read.parquet
    return union_model_scores(
        {name: read_parquet(f"{scores_dir}/{name}_scores") for name in BASE_MODELS}
    )


def load_deep_backbone(source: Delivery, onnx_file: str | None = None) -> bytes:
    """Load the pretrained image network from ``onnx_file`` or the delivery's ``deep_backbone``."""
    if onnx_file is None:
        return load_network(source["deep_backbone"], DEEP_NETWORK)
    return read_bytes(source.spark, onnx_file)
