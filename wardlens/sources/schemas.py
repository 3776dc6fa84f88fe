"""Declared schemas of the input tables and of the intermediate CSV tables shared between jobs.

``seq`` is a row's position in its source file or listing. "First" and "last" always refer to it.
"""

from collections.abc import Sequence

from wardlens.clinical import CONDITIONS, LABELS


def columns_ddl(columns: Sequence[str], data_type: str) -> str:
    """Build a DDL string for several columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


_EVENT_LOG_SCHEMA = """
    seq bigint not null, subject_id bigint not null, hadm_id bigint, itemid int not null,
    charttime string, valuenum double, valueuom string, remarks string"""

INPUT_SCHEMAS = {
    "patients": "subject_id bigint not null, gender string, anchor_age int",
    "admissions": """
        hadm_id bigint not null, subject_id bigint not null, admittime timestamp_ntz not null,
        hospital_expire_flag int not null, seq bigint not null""",
    "stays": """
        stay_id bigint not null, subject_id bigint not null, hadm_id bigint not null,
        intime timestamp_ntz not null, outtime timestamp_ntz, seq bigint not null""",
    "diagnoses": """
        subject_id bigint not null, hadm_id bigint not null, icd_code string,
        icd_version int not null""",
    "code_dictionary": "icd_code string, icd_version int not null, long_title string",
    "chart_events": _EVENT_LOG_SCHEMA,
    "lab_events": _EVENT_LOG_SCHEMA,
    "image_files": "image_path string not null, seq bigint not null, file_bytes binary",
    "image_metadata": """
        dicom_id string, subject_id bigint not null, study_id bigint not null,
        view_position string""",
    "study_labels": f"""
        study_id bigint not null, subject_id bigint not null, {columns_ddl(LABELS, "double")}""",
    "model_scores": f"""
        subject_id bigint not null, model_name string not null, epoch_no int, dicom_id string,
        {columns_ddl(LABELS, "double")}""",
    "saved_models": "tensor_name string not null, dims array<int>, weights array<double>",
    "series_scales": "series_name string not null, mean_value double, std_value double",
    "deep_backbone": "network_name string not null, onnx_bytes binary",
}

REFERENCE_TABLES = (
    "patients",
    "admissions",
    "stays",
    "diagnoses",
    "code_dictionary",
    "image_metadata",
    "study_labels",
)

# Columns required to build the cohort and its time series; all others are optional in a delivery.
_EVENT_COLUMNS = ("seq", "subject_id", "hadm_id", "itemid", "charttime", "valuenum")
REQUIRED_COLUMNS = {
    "patients": ("subject_id", "gender", "anchor_age"),
    "admissions": ("hadm_id", "subject_id", "hospital_expire_flag", "seq"),
    "stays": ("subject_id", "hadm_id", "intime", "seq"),
    "diagnoses": ("subject_id", "hadm_id", "icd_code"),
    "code_dictionary": ("icd_code", "long_title"),
    "image_metadata": ("dicom_id", "subject_id", "study_id"),
    "study_labels": ("subject_id", "study_id", *LABELS),
    "chart_events": _EVENT_COLUMNS,
    "lab_events": _EVENT_COLUMNS,
}

IMAGE_TABLE_SCHEMA = f"""
    image_path string not null, dicom_id string, subject_id bigint not null,
    study_id bigint not null, gender int, age int, hadm_id bigint, mortality_flag int,
    {columns_ddl(CONDITIONS, "int")}, {columns_ddl(LABELS, "int not null")}"""

PATIENT_TABLE_SCHEMA = f"""
    subject_id bigint not null, row_idx bigint, {columns_ddl(LABELS, "int not null")},
    image_paths array<string>, gender int, age int, {columns_ddl(CONDITIONS, "int")}"""
