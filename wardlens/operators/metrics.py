"""Evaluation metrics for binary classifiers.

The input has one row per example, with the ground truth ``y`` (0 or 1) and a ``score``. ``groups``
lists the grouping columns, such as the model and the label. Groups can be arbitrarily large: rows
are partially aggregated within each task before any shuffle or sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.encoding import map_category
from wardlens.functions.numbers import positive_class_weight, ratio_or_zero
from wardlens.operators.groups import dedup_by_key
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import running_totals
from wardlens.session import checkpoint

DEFAULT_THRESHOLD = 0.5

# The (ground truth, prediction) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Threshold search grid: 100 evenly spaced candidates from 0.3 to 0.8.
THRESHOLD_START = 0.3
THRESHOLD_SPAN = 0.5
THRESHOLD_STEPS = 100

_MIN_PROBABILITY = 1e-7
_MIN_IMPROVEMENT = 1e-12


def _class_counts() -> list[Column]:
    y = F.col("y")
    return [F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")]


def rate_columns() -> dict[str, Column]:
    """Return precision, recall and F1 expressions over the ``tp``, ``fp`` and ``fn`` columns."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn"))
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_counts(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group from ``y`` and ``decision``."""
    counts = [
        F.count_if((F.col("y") == y) & (F.col("decision") == decision)).alias(name)
        for name, (y, decision) in CONFUSION_CELLS.items()
    ]
    return predictions.groupBy(*groups).agg(*counts)


def _with_rates(counts: DataFrame) -> DataFrame:
    correct = F.col("tp") + F.col("tn")
    errors = F.col("fp") + F.col("fn")
    return counts.withColumns(
        {"accuracy": ratio_or_zero(correct, correct + errors), **rate_columns()}
    )


def classification_metrics(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1; division by zero gives 0."""
    return _with_rates(confusion_counts(predictions, groups))


def _integrate_curve(
    curve: DataFrame, groups: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute AUROC and average precision from ``pos``/``neg`` and cumulative ``tp``/``fp``."""
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    return curve.groupBy(*groups).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), F.sum(pos) * F.sum(neg)).alias(
            "auroc"
        ),
        F.try_divide(F.sum(pos * tp / (tp + fp)), F.sum(pos)).alias(
            "average_precision"
        ),
        *extra_aggs,
    )


def score_curve(
    cases: DataFrame, groups: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``pos`` and ``neg`` at each distinct score, and ``tp`` and ``fp`` at or above it."""
    points = cases.groupBy(*groups, "score").agg(*_class_counts(), *extra_aggs)
    totals = {"tp": F.col("pos"), "fp": F.col("neg")}
    return running_totals(points, groups, [F.desc("score")], totals)


def ranking_metrics(cases: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact ``auroc``, non-interpolated ``average_precision`` and class counts.

    Tied scores get half credit in AUROC and share one threshold in average precision. AUROC is
    null if either class is absent; average precision is null if there are no positives.
    """
    return _integrate_curve(score_curve(cases, groups), groups)


def approximate_ranking_metrics(
    cases: DataFrame,
    groups: Sequence[str],
    tolerance: float = 0.004,
    bins: int = 16_384,
) -> DataFrame:
    """Approximate :func:`ranking_metrics` within ``tolerance`` from a histogram of [0, 1] scores.

    An error bound is derived from the bins that contain more than one distinct score. The rare
    groups whose scores are too tightly clustered for the tolerance fall back to exact computation.
    """
    histogram = cases.groupBy(*groups, F.floor(F.col("score") * bins).alias("bin")).agg(
        *_class_counts(),
        (F.min("score") < F.max("score")).cast("double").alias("mixed"),
    )
    bin_window = Window.partitionBy(*groups).orderBy(F.desc("bin"))
    curve = histogram.withColumns(
        {"tp": F.sum("pos").over(bin_window), "fp": F.sum("neg").over(bin_window)}
    )
    pos, neg, tp, fp, mixed = map(F.col, ("pos", "neg", "tp", "fp", "mixed"))
    precision_range = F.try_divide(tp, tp + fp - neg) - (tp - pos + 1) / (
        tp - pos + 1 + fp
    )
    max_error = F.greatest(
        F.try_divide(F.sum(mixed * pos * neg), 2.0 * F.sum(pos) * F.sum(neg)),
        F.try_divide(F.sum(mixed * pos * precision_range), F.sum(pos)),
        F.lit(0.0),
    )
    estimates = checkpoint(
        _integrate_curve(curve, groups, (max_error <= tolerance).alias("close"))
    )
    accepted = estimates.filter("close").drop("close")
    rejected = estimates.filter("not close")
    if rejected.isEmpty():
        return accepted
    group = F.struct(*groups).alias("group")
    fallback = lookup_join(
        cases.select("*", group), rejected.select(group), ["group"], "left_semi"
    )
    return accepted.unionByName(ranking_metrics(fallback, groups))


def macro_average(metrics: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Macro-average the per-label ranking metrics and count the labels with a non-null value."""
    return metrics.groupBy(*groups).agg(
        F.avg("auroc").alias("macro_auroc"),
        F.count("auroc").cast("int").alias("n_auroc_labels"),
        F.avg("average_precision").alias("macro_average_precision"),
        F.count("average_precision").cast("int").alias("n_precision_labels"),
    )


def evaluation_report(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute classification and ranking metrics per label, plus each group's macro averages."""
    label_keys = [*groups, "label"]
    curve = score_curve(predictions, label_keys, F.max("decision").alias("decision"))
    confusion_aggs = [
        F.sum(
            (F.col("decision") == decision).cast("int") * F.col(["neg", "pos"][y])
        ).alias(name)
        for name, (y, decision) in CONFUSION_CELLS.items()
    ]
    group_window = Window.partitionBy(*groups)
    return (
        _with_rates(_integrate_curve(curve, label_keys, *confusion_aggs))
        .withColumn("macro_auroc", F.avg("auroc").over(group_window))
        .withColumn(
            "macro_average_precision", F.avg("average_precision").over(group_window)
        )
    )


def threshold_sweep(
    cases: DataFrame,
    groups: Sequence[str],
    start: float = THRESHOLD_START,
    span: float = THRESHOLD_SPAN,
    steps: int = THRESHOLD_STEPS,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, precision, recall and F1 at each candidate threshold.

    Rows are first bucketed by the number of thresholds their score meets, so only the bucket
    counts are exploded across the thresholds.
    """
    step_size = span / (steps - 1)

    def threshold_at(step: Column) -> Column:
        return start + step * step_size

    score, pos = F.col("score"), F.col("pos")
    nearest = F.least(
        F.greatest(F.rint((score - start) / step_size), F.lit(0)), F.lit(steps - 1)
    )
    n_thresholds_met = nearest.cast("int") + (score >= threshold_at(nearest)).cast(
        "int"
    )
    predicted_positive = (F.col("step_no") < F.col("reached")).cast("int")
    return (
        cases.groupBy(*groups, n_thresholds_met.alias("reached"))
        .agg(*_class_counts())
        .withColumn("step_no", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
        .groupBy(*groups, "step_no")
        .agg(
            threshold_at(F.col("step_no")).alias("threshold"),
            F.sum(predicted_positive * pos).alias("tp"),
            F.sum(predicted_positive * F.col("neg")).alias("fp"),
            F.sum((1 - predicted_positive) * pos).alias("fn"),
        )
        .withColumns(rate_columns())
    )


def tune_thresholds(
    cases: DataFrame, groups: Sequence[str], **sweep_kwargs
) -> DataFrame:
    """Select the threshold with the best F1 (the lowest on ties), or 0.5 if F1 is always 0."""
    sweep = threshold_sweep(cases, groups, **sweep_kwargs)
    best = dedup_by_key(sweep, groups, [F.desc("f1"), "step_no"])
    threshold = F.when(F.col("f1") > 0, F.col("threshold")).otherwise(DEFAULT_THRESHOLD)
    return best.select(*groups, threshold.alias("threshold"), "f1")


def weighted_log_loss(cases: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the mean log loss, weighting positives to offset class imbalance.

    The weight factors out of the sum over positives, so one pass computes both weight and loss.
    """
    epsilon = F.lit(_MIN_PROBABILITY)
    p = F.least(F.greatest("score", epsilon), 1 - epsilon)
    y = F.col("y")
    weight = positive_class_weight(F.count_if(y == 1), F.count_if(y == 0))
    total_loss = weight * F.sum(y * -F.log(p)) + F.sum((1 - y) * -F.log(1 - p))
    return cases.groupBy(*groups).agg(
        F.count("*").alias("n_cases"),
        weight.alias("pos_weight"),
        (total_loss / F.count("*")).alias("loss"),
    )


def mark_improved_epochs(epochs: DataFrame, run_col: str = "model_name") -> DataFrame:
    """Flag epochs whose ``macro_auroc`` exceeds 0 and that of every earlier epoch in the run."""
    epoch_window = Window.partitionBy(run_col).orderBy("epoch_no")
    preceding_window = epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    auroc = F.col("macro_auroc")
    improved = F.col("gain")
    position = F.col("_position")
    prior_best = F.coalesce(F.max(auroc).over(preceding_window), F.lit(0.0))

    def get_at_last_improvement(value: Column) -> Column:
        return F.coalesce(F.max(F.when(improved, value)).over(epoch_window), F.lit(0))

    return (
        epochs.withColumn(
            "gain", F.coalesce(auroc - prior_best > _MIN_IMPROVEMENT, F.lit(False))
        )
        .withColumn("_position", F.row_number().over(epoch_window))
        .withColumn("best_so_far", get_at_last_improvement(auroc))
        .withColumn("epochs_without_gain", position - get_at_last_improvement(position))
        .drop("_position")
    )


def select_best_epoch(
    history: DataFrame, patience: Mapping[str, int], run_col: str = "model_name"
) -> DataFrame:
    """Select each run's best epoch, ignoring epochs after early stopping would have triggered.

    ``history`` is the output of :func:`mark_improved_epochs`. A run listed in ``patience`` stops
    after that many consecutive epochs without improvement.
    """
    epoch = F.col("epoch_no")
    should_stop = F.col("epochs_without_gain") >= map_category(F.col(run_col), patience)
    stop_epoch = F.min(F.when(should_stop, epoch)).over(Window.partitionBy(run_col))
    return (
        history.withColumn("stop", stop_epoch)
        .filter(F.col("stop").isNull() | (epoch <= F.col("stop")))
        .groupBy(run_col)
        .agg(
            F.max(F.when(F.col("gain"), epoch)).alias("best_epoch"),
            F.max(F.when(F.col("gain"), F.col("macro_auroc"))).alias(
                "best_macro_auroc"
            ),
            F.max(epoch).alias("stop_epoch"),
            F.max("stop").isNotNull().alias("stopped_early"),
        )
    )
