"""Default clinical findings, measurements and conditions used by the jobs."""

SEED = 42

# Respiratory findings. The target is multi-label: a patient can have any number of them.
LABELS = ("pneumonia", "pleural_effusion", "edema", "consolidation")

# Item IDs of the time series measurements, grouped by event table and listed in channel order.
VITAL_ITEMS = {"hr": 211, "rr": 615, "temp": 678, "sbp": 220050, "dbp": 220051}
LAB_ITEMS = {"wbc": 51300, "neutrophils": 51256, "crp": 50889}
LOG_ITEMS = {"chart_events": VITAL_ITEMS, "lab_events": LAB_ITEMS}
SERIES_LOGS = {"vitals": "chart_events", "labs": "lab_events"}
CHANNELS = (*VITAL_ITEMS, *LAB_ITEMS)
HOURS = 24

# Regex patterns that map diagnosis titles to chronic conditions.
CONDITION_PATTERNS = {
    "diabetes": "diabetes",
    "hypertension": "hypertension|hypertensive",
    "copd": "chronic obstructive pulmonary|copd|emphysema",
    "heart_disease": "heart failure|cardiac|coronary|myocardial infarction|angina|ischemic",
    "kidney_disease": "chronic kidney|renal|esrd",
}
CONDITIONS = tuple(CONDITION_PATTERNS)

# Input features of the static model, in order.
STATIC_FEATURES = ("age", "gender", "diabetes", "hypertension", "copd", "heart_disease")

STUDIES_PER_PATIENT = 5

# Score fusion: the base models, the weight applied to image scores, and the input columns.
BASE_MODELS = ("sequence", "static", "image")
IMAGE_WEIGHT = 2.5
FUSION_INPUTS = tuple(f"{model}_{label}" for model in BASE_MODELS for label in LABELS)
