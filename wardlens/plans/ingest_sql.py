"""DuckDB reference queries for the ingestion and X-ray relocation and export jobs."""

from wardlens.plans.cohort_sql import XRAYS_WITH_METADATA, XRAY_FILES
from wardlens.plans.ingest import LINKS
from wardlens.plans.sql_text import render_each

RELOCATED_IMAGES = f"""
SELECT 'images/' || base_name AS full_path, image_path AS source_path, dicom_id, subject_id,
       study_id, octet_length(file_bytes) AS n_bytes
FROM ({XRAYS_WITH_METADATA})
QUALIFY row_number() OVER (PARTITION BY base_name ORDER BY seq) = 1
"""

IMAGE_LISTS = f"""
SELECT subject_id, anchor_age AS age, count(*)::INT AS n_images,
       list(image_path ORDER BY seq) AS image_paths
FROM ({XRAYS_WITH_METADATA}) LEFT JOIN patients USING (subject_id)
GROUP BY subject_id, anchor_age
"""


def _build_unmatched_counts_sql(
    source_table: str, target_table: str, join_keys: tuple[str, ...]
) -> str:
    return f"""
    SELECT '{source_table}' AS source_table, '{target_table}' AS target_table, count(*) AS n_rows,
           count(*) FILTER (NOT has_key) AS n_no_key,
           count(*) FILTER (has_key AND NOT found) AS n_unmatched,
           count(DISTINCT ({render_each("{0}", join_keys)})) FILTER (has_key AND NOT found) AS n_unmatched_keys
    FROM (
        SELECT *, {render_each("coalesce({0}::VARCHAR, '') != ''", join_keys, " AND ")} AS has_key,
               EXISTS (FROM {target_table} t WHERE {render_each("t.{0} = s.{0}", join_keys, " AND ")}) AS found
        FROM {f"({XRAY_FILES})" if source_table == "image_files" else source_table} s
    )
    """


UNMATCHED_RECORDS = " UNION ALL ".join(
    _build_unmatched_counts_sql(*link) for link in LINKS
)
