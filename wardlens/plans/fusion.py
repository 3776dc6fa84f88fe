"""Jobs that fit, save, apply, explain and evaluate the fusion model.

The model bundle is loaded from ``model_dir``, and the base scores written by the training or
scoring jobs from ``scores_dir``. These default to the delivery's ``saved_models`` and
``model_scores``. ``requests`` selects the patients (default: all scored by all three base models).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.clinical import BASE_MODELS, FUSION_INPUTS, LABELS, SEED
from wardlens.functions.arrays import columns_to_array
from wardlens.functions.encoding import any_positive
from wardlens.functions.numbers import sigmoid
from wardlens.models.boosting import Boosting
from wardlens.models.fusion import (
    FusionModel,
    explain_fusion,
    fit_fusion,
    fused_log_odds,
    score_fusion,
)
from wardlens.models.linear import fit_heads
from wardlens.operators.columns import array_to_columns
from wardlens.operators.joins import restrict_to_cohort
from wardlens.operators.labels import join_ground_truth, explode_by_label
from wardlens.operators.metrics import evaluation_report, ranking_metrics
from wardlens.operators.sampling import split_three_way
from wardlens.operators.scores import (
    explode_contributions,
    input_importance,
    prediction_report,
    stack_scores,
    top_drivers,
)
from wardlens.plans.inputs import load_base_scores
from wardlens.plans.scoring import stack_and_report
from wardlens.session import materialize, run_concurrently, create_small_df
from wardlens.sources.delivery import Delivery
from wardlens.sources.outputs import Outputs

_PROBABILITY_TOLERANCE = 1e-12


def _load_model_and_inputs(
    source: Delivery,
    model_dir: str | None = None,
    scores_dir: str | None = None,
    requests: DataFrame | None = None,
) -> tuple[FusionModel, DataFrame]:
    if model_dir is None:
        model = FusionModel.from_table(source["saved_models"])
    else:
        model = FusionModel.load(source.spark, model_dir)
    scores = restrict_to_cohort(load_base_scores(source, scores_dir), requests)
    return model, stack_scores(scores, model.image_weight)


def _with_labels(stacked_scores: DataFrame, source: Delivery) -> DataFrame:
    return array_to_columns(
        join_ground_truth(stacked_scores, source["study_labels"]), "truth", LABELS
    )


def held_out_report(predictions: DataFrame) -> DataFrame:
    """Compute per-label metrics for the fusion predictions on the validation and test splits."""
    held_out = predictions.filter(
        (F.col("split") != "train") & F.col("probability").isNotNull()
    )
    return evaluation_report(
        held_out.withColumnRenamed("probability", "score"), ["split"]
    )


def fuse_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
    settings: Boosting = Boosting(),
    seed: int = SEED,
) -> DataFrame:
    """Fit the fusion model on the three base models' scores and evaluate it on held-out patients.

    Forests are fitted on 70% of the patients and thresholds are tuned on 15%. Test metrics from the
    remaining 15% are joined to each prediction. Writes the ``fusion_model`` bundle and reports.
    """
    source = Delivery(spark, data_dir)
    outputs = Outputs(spark, output_dir, "fusion")
    stacked_scores = stack_and_report(load_base_scores(source, scores_dir), outputs)
    patients = split_three_way(
        _with_labels(stacked_scores, source), any_positive(), seed=seed
    )
    model, predictions = fit_fusion(patients, settings, seed=seed)

    report, _ = run_concurrently(
        spark,
        lambda: materialize(held_out_report(predictions)),
        lambda: model.save(spark, outputs.path("fusion_model")),
    )
    outputs.report("fusion_metrics", report)
    metric_columns = [
        F.col(name).alias(f"test_{name}")
        for name in ("f1", "auroc", "average_precision")
    ]
    test_metrics_by_label = F.broadcast(
        report.filter("split = 'test'").select("label", *metric_columns)
    )
    joined = predictions.join(test_metrics_by_label, "label", "left")
    return joined.select("subject_id", *joined.drop("subject_id").columns)


def fit_linear_head(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Fit a class-weighted logistic regression per label on the stacked scores.

    Returns one row per label and term. As the simplest fusion method, it serves as the baseline
    for the forests.
    """
    source = Delivery(spark, data_dir)
    patients = _with_labels(stack_scores(load_base_scores(source, scores_dir)), source)
    heads = fit_heads(patients.withColumn("inputs", columns_to_array(FUSION_INPUTS)))
    rows = [
        (label, term, float(value), head.objective)
        for label, head in heads.items()
        for term, value in zip(
            ("intercept", *FUSION_INPUTS), (head.intercept, *head.coefficients)
        )
    ]
    schema = "label string, term string, coefficient double, objective double"
    return create_small_df(spark, rows, schema)


def serve_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scores_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return the fused probability, predicted class and its correctness per patient and label."""
    source = Delivery(spark, data_dir)
    model, stacked_scores = _load_model_and_inputs(
        source, model_dir, scores_dir, requests
    )
    scored = score_fusion(
        join_ground_truth(stacked_scores, source["study_labels"]), model.forests
    )
    output_columns = [
        "log_odds",
        "probability",
        "percent_text",
        "threshold",
        "decision",
        "y",
        "agrees",
    ]
    return prediction_report(scored, model.thresholds).select(
        "subject_id", "label", *output_columns
    )


def _compute_contributions(source: Delivery, *choices) -> DataFrame:
    model, stacked_scores = _load_model_and_inputs(source, *choices)
    return explain_fusion(stacked_scores, model.forests)


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scores_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Decompose each fusion prediction into the exact Shapley values of its twelve inputs."""
    return explode_contributions(
        _compute_contributions(
            Delivery(spark, data_dir), model_dir, scores_dir, requests
        )
    )


def top_risk_drivers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scores_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return up to five base scores that most increase the predicted risk per patient and label."""
    return top_drivers(
        _compute_contributions(
            Delivery(spark, data_dir), model_dir, scores_dir, requests
        )
    )


def driver_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute the global feature importance of each base score per label."""
    return input_importance(
        _compute_contributions(Delivery(spark, data_dir), model_dir, scores_dir)
    )


def compare_fusion_to_base(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compare ranking metrics of the fusion model and each base model on the same patients."""
    source = Delivery(spark, data_dir)
    model, stacked_scores = _load_model_and_inputs(source, model_dir, scores_dir)
    fused = fused_log_odds(
        join_ground_truth(stacked_scores, source["study_labels"]), model.forests
    )
    scores = {
        name: F.array(*[f"{name}_{label}" for label in LABELS]) for name in BASE_MODELS
    }
    scores["fusion"] = F.array(
        *[sigmoid(F.col("log_odds")[label_idx]) for label_idx in range(len(LABELS))]
    )
    cases = explode_by_label(fused, [], y=F.col("truth"), **scores)
    cases = cases.unpivot(["label", "y"], list(scores), "model_name", "score")

    fusion_auroc = F.max(F.when(F.col("model_name") == "fusion", F.col("auroc")))
    return ranking_metrics(cases, ["label", "model_name"]).select(
        "label",
        "model_name",
        (F.col("n_positive") + F.col("n_negative")).alias("n_patients"),
        "auroc",
        "average_precision",
        (fusion_auroc.over(Window.partitionBy("label")) - F.col("auroc")).alias(
            "auroc_gain"
        ),
    )


def store_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fusion model as the ``fusion_model`` bundle and verify the save/load round trip.

    Every patient is scored with both the original and the reloaded model; ``n_changed`` counts
    those whose probabilities differ.
    """
    model, stacked_scores = _load_model_and_inputs(Delivery(spark, data_dir))
    bundle_dir = Outputs(spark, output_dir, "model-bundle").path("fusion_model")
    model.save(spark, bundle_dir)
    reloaded_model = FusionModel.load(spark, bundle_dir)

    scored = fused_log_odds(
        fused_log_odds(stacked_scores, model.forests, "old"),
        reloaded_model.forests,
        "new",
    )
    old_probs, new_probs = (
        [sigmoid(F.col(name)[label_idx]) for label_idx in range(len(LABELS))]
        for name in ("old", "new")
    )
    mismatch_counts = [
        F.count_if(F.abs(a - b) > _PROBABILITY_TOLERANCE)
        for a, b in zip(old_probs, new_probs)
    ]
    totals = scored.agg(
        F.count("*").alias("n_scored"),
        F.array(*map(F.avg, new_probs)).alias("means"),
        F.array(*mismatch_counts).alias("changes"),
    )
    return explode_by_label(
        totals,
        [],
        n_trees=F.lit([len(reloaded_model.forests[label].leaf) for label in LABELS]),
        threshold=F.lit([reloaded_model.thresholds[label] for label in LABELS]),
        image_weight=F.lit([reloaded_model.image_weight] * len(LABELS)),
        n_scored=F.array_repeat("n_scored", len(LABELS)),
        mean_probability=F.col("means"),
        n_changed=F.col("changes"),
    )
