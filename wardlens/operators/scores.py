"""Post-processing of model scores: averaging, stacking, thresholding and reporting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.clinical import BASE_MODELS, FUSION_INPUTS, IMAGE_WEIGHT, LABELS
from wardlens.functions.encoding import map_category
from wardlens.functions.numbers import format_metric, nan_to_null
from wardlens.operators.columns import union_all
from wardlens.operators.joins import raise_if_missing_members
from wardlens.operators.labels import join_ground_truth, explode_by_label

TOP_DRIVERS = 5

# Contributions this close to 0 are noise from floating-point sums.
_MIN_CONTRIBUTION = 1e-9


def filter_final_scores(scores: DataFrame) -> DataFrame:
    """Keep scores from the fully trained models, dropping per-epoch training scores."""
    return scores.filter(F.col("epoch_no").isNull())


def union_model_scores(scores_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the patient scores of several models, tagging each row with its ``model_name``."""
    return union_all(
        df.select("subject_id", F.lit(name).alias("model_name"), *LABELS)
        for name, df in scores_by_model.items()
    )


def build_labelled_cases(
    scores: DataFrame, labels: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Join the ground truth and unpivot to (``label``, ``y``, ``score``), dropping missing scores."""
    cases = explode_by_label(
        join_ground_truth(scores.select("subject_id", *keep_cols, *LABELS), labels),
        keep_cols,
        y=F.col("truth"),
        score=F.array(*LABELS),
    )
    return cases.dropna(subset=["score"])


def entity_mean_scores(
    scores: DataFrame, *extra_aggs: Column, keys: Sequence[str] = ("subject_id",)
) -> DataFrame:
    """Compute ``extra_aggs`` and each label's mean score per key, ignoring null and NaN scores."""
    means = [F.avg(nan_to_null(F.col(label))).alias(label) for label in LABELS]
    return scores.groupBy(*keys).agg(*extra_aggs, *means)


def align_model_scores(
    scores: DataFrame, spine: DataFrame, strict: bool = False
) -> DataFrame:
    """Return mean scores and a ``complete`` flag for each patient in ``spine`` and base model.

    If ``strict``, raise an error identifying patients with incomplete scores.
    """
    keys = ["subject_id", "model_name"]
    expected = spine.withColumn("model_name", F.explode(F.lit(list(BASE_MODELS))))
    aligned = expected.join(
        entity_mean_scores(scores, keys=keys), keys, "left"
    ).withColumn("complete", _all_not_null(LABELS))
    if strict:
        raise_if_missing_members(aligned.filter(~F.col("complete")), "complete scores")
    return aligned


def score_readiness(scores: DataFrame, cohort: DataFrame) -> DataFrame:
    """Report which models scored each patient in ``cohort`` or ``scores``, with a ``status``.

    Cohort patients are 'ready' if they have all four scores from every model, and 'incomplete'
    otherwise. Patients not in the cohort are 'outsider' and have a null ``row_idx``.
    """
    is_valid = nan_to_null(sum(map(F.col, LABELS))).isNotNull()
    flags = {
        f"has_{name}": is_valid & F.col("model_name").eqNullSafe(name)
        for name in BASE_MODELS
    }
    is_ready = F.least(*flags)
    status = (
        F.when(F.isnull("row_idx"), "outsider")
        .when(is_ready, "ready")
        .otherwise("incomplete")
    )
    return (
        scores.unionByName(
            cohort.select("subject_id", "row_idx"), allowMissingColumns=True
        )
        .groupBy("subject_id")
        .agg(
            F.min("row_idx").alias("row_idx"),
            *[F.bool_or(flags[n]).alias(n) for n in flags],
        )
        .withColumn("status", status)
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return sum(map(F.col, columns)).isNotNull()


def pivot_scores(scores: DataFrame, image_weight: float = IMAGE_WEIGHT) -> DataFrame:
    """Pivot scores into the twelve fusion inputs per patient, leaving missing inputs null.

    A single aggregation both averages and pivots. ``scores`` may be a streaming DataFrame.
    """

    def mean_score(model: str, label: str) -> Column:
        average = F.avg(F.when(F.col("model_name") == model, nan_to_null(F.col(label))))
        return (average * image_weight if model == "image" else average).alias(
            f"{model}_{label}"
        )

    base_scores = scores.filter(F.col("model_name").isin(*BASE_MODELS))
    inputs = [mean_score(model, label) for model in BASE_MODELS for label in LABELS]
    return base_scores.groupBy("subject_id").agg(*inputs)


def filter_fully_scored(pivoted: DataFrame) -> DataFrame:
    """Keep patients who have all twelve fusion inputs. Missing inputs are not imputed."""
    return pivoted.filter(_all_not_null(FUSION_INPUTS))


def find_incomplete_patients(pivoted: DataFrame) -> DataFrame:
    """Return patients with null fusion inputs, listing the input names in ``missing_inputs``."""
    missing = F.array(*[F.when(F.col(name).isNull(), name) for name in FUSION_INPUTS])
    incomplete = pivoted.filter(~_all_not_null(FUSION_INPUTS))
    return incomplete.select(
        "subject_id", F.array_compact(missing).alias("missing_inputs")
    )


def stack_scores(scores: DataFrame, image_weight: float = IMAGE_WEIGHT) -> DataFrame:
    """Return the twelve fusion inputs for each patient scored by all three base models."""
    return filter_fully_scored(pivot_scores(scores, image_weight))


def apply_thresholds(
    cases: DataFrame, thresholds: float | Mapping[str, float], score_col: str = "score"
) -> DataFrame:
    """Add the global or per-label ``threshold`` and the resulting binary ``decision``."""
    is_per_label = isinstance(thresholds, Mapping)
    threshold = (
        map_category(F.col("label"), thresholds) if is_per_label else F.lit(thresholds)
    )
    decision = (F.col(score_col) >= threshold).cast("int")
    return cases.withColumns({"threshold": threshold, "decision": decision})


def prediction_report(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Threshold and format ``probability``; ``agrees`` flags decisions that match ``y``."""
    return apply_thresholds(predictions, thresholds, "probability").withColumns(
        {
            "percent_text": format_metric(F.col("probability"), 1, percent=True),
            "agrees": F.col("decision") == F.col("y"),
        }
    )


def _input_name() -> Column:
    return F.lit(list(FUSION_INPUTS))[F.col("input_no")].alias("input_name")


def explode_contributions(explanations: DataFrame) -> DataFrame:
    """Explode the ``contributions`` arrays into one row per patient, label and input."""
    exploded = F.posexplode("contributions").alias("input_no", "contribution")
    return explanations.select("subject_id", "label", "base_value", exploded).select(
        "subject_id", "label", "input_no", _input_name(), "contribution", "base_value"
    )


def _rank_contributions(explanations: DataFrame) -> DataFrame:
    """Explode all contributions, setting ``driver_rank`` for those that increase the risk.

    Each array is sorted within its row, so ranking needs no shuffle.
    """
    entries = F.transform(
        "contributions",
        lambda value, index: F.struct((-value).alias("drop"), index.alias("input_no")),
    )
    ranked = explanations.select(
        "subject_id", "label", F.posexplode(F.sort_array(entries))
    )
    contribution = -F.col("col.drop")
    return ranked.select(
        "subject_id",
        "label",
        F.when(contribution > _MIN_CONTRIBUTION, F.col("pos") + 1).alias("driver_rank"),
        "col.input_no",
        contribution.alias("contribution"),
    )


def top_drivers(explanations: DataFrame, k: int = TOP_DRIVERS) -> DataFrame:
    """Return up to ``k`` inputs with the largest positive contributions per patient and label."""
    top_k = _rank_contributions(explanations).filter(F.col("driver_rank") <= k)
    return top_k.select(
        "subject_id", "label", "driver_rank", "input_no", _input_name(), "contribution"
    )


def input_importance(explanations: DataFrame) -> DataFrame:
    """Aggregate contributions per label and input, ranking inputs by mean absolute contribution."""
    stats = (
        _rank_contributions(explanations)
        .groupBy("label", "input_no")
        .agg(
            _input_name(),
            F.avg("contribution").alias("mean_contribution"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.count_if(F.col("driver_rank") <= TOP_DRIVERS).alias("n_top_five"),
            F.count_if(F.col("driver_rank") == 1).alias("n_first"),
        )
    )
    rank_window = Window.partitionBy("label").orderBy(
        F.desc("mean_abs_contribution"), "input_no"
    )
    return stats.withColumn("importance_rank", F.row_number().over(rank_window))
