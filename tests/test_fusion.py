import math
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_tables_equal, read_report, rows, run_sql
from tests.made_up import make_edge_case_tables
from wardlens.clinical import FUSION_INPUTS, LABELS
from wardlens.plans import fusion, scoring, scoring_sql, serving
from wardlens.session import create_small_df
from wardlens.sources.delivery import Delivery


def test_driver_rankings_match_feature_contributions(spark, small):
    keys = ["subject_id", "label"]
    explanations = fusion.explain_scores(spark, small).toPandas()
    predictions = (
        fusion.serve_predictions(spark, small).toPandas().set_index(keys).sort_index()
    )
    totals = explanations.groupby(keys).agg(
        {"contribution": "sum", "base_value": "first"}
    )
    np.testing.assert_allclose(totals.sum(axis=1), predictions.log_odds, atol=1e-9)

    positive = explanations[explanations.contribution > 1e-9]
    top = positive.sort_values("contribution", ascending=False).groupby(keys).head(5)
    top = top.assign(driver_rank=top.groupby(keys).cumcount() + 1)
    actual = fusion.top_risk_drivers(spark, small)
    assert sorted(rows(actual)) == sorted(
        top[actual.columns].itertuples(index=False, name=None)
    )

    importance = fusion.driver_importance(spark, small).toPandas()
    importance = importance.set_index(["label", "input_no"]).sort_index()
    mean_abs = (
        explanations.contribution.abs()
        .groupby([explanations.label, explanations.input_no])
        .mean()
    )
    np.testing.assert_allclose(importance.mean_abs_contribution, mean_abs)
    assert list(importance.importance_rank) == list(
        mean_abs.groupby("label").rank(ascending=False)
    )
    for column, drivers in [
        ("n_top_five", top),
        ("n_first", top[top.driver_rank == 1]),
    ]:
        counts = (
            drivers.groupby(["label", "input_no"])
            .size()
            .reindex(mean_abs.index, fill_value=0)
        )
        assert list(importance[column]) == list(counts)


def test_patients_with_missing_scores_are_reported(spark, awkward, tmp_path):
    scoring.stack_scores(spark, awkward, tmp_path)
    report = read_report(tmp_path, "patients_left_out")
    assert report.values.tolist() == [[9, '["image_pleural_effusion","image_edema"]']]


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic patients with additive, interaction, noise and always-negative labels."""
    rng = np.random.default_rng(5)
    inputs = rng.integers(0, 6, (3000, 5)).astype(float)
    a, b, c = inputs.T[:3] - 2.5
    log_odds = np.column_stack([a + b, b * c, 0 * a - 1, 0 * a - 99])
    y_true = (rng.logistic(size=log_odds.shape) < log_odds).astype(int)
    schema = "subject_id bigint, inputs array<double>, " + ", ".join(
        f"{label} int" for label in LABELS
    )
    df = create_small_df(spark, zip(range(3000), inputs, *y_true.T), schema)
    return df, inputs, y_true


@pytest.mark.parametrize(
    ("delivery", "n_labels"),
    [("medium", 4), ("small", 4), ("awkward", 3), ("empty", 0)],
)
def test_linear_heads_converge_to_minimum_loss(spark, request, delivery, n_labels):
    data_dir = request.getfixturevalue(delivery)
    stacked = run_sql(data_dir, scoring_sql.STACKED_SCORES).to_pandas()
    studies = run_sql(data_dir, "FROM study_labels").to_pandas()
    x = np.column_stack([np.ones(len(stacked)), stacked[list(FUSION_INPUTS)]])
    penalty = np.diag([0] + [0.00005] * 12)
    heads = fusion.fit_linear_head(spark, data_dir).toPandas().set_index("term")
    assert len(heads) == 13 * n_labels

    def objective(beta):
        return (
            weight * np.logaddexp(0, (1 - 2 * y) * (x @ beta))
        ).mean() + beta @ penalty @ beta

    for label, head in heads.groupby("label"):
        y = stacked.subject_id.isin(studies.subject_id[studies[label] == 1]).to_numpy(
            int
        )
        weight = np.where(y, (1 - y).sum() / (y.sum() + 1e-6), 1)
        optimum = np.zeros(13)
        for _ in range(200):
            p = 1 / (1 + np.exp(-x @ optimum))
            hessian = (x.T * weight * p * (1 - p)) @ x / len(y) + 2 * penalty
            gradient = x.T @ (weight * (p - y)) / len(y) + 2 * penalty @ optimum
            optimum -= np.linalg.solve(hessian, gradient) / 2
        fitted_loss = objective(
            head.coefficient[["intercept", *FUSION_INPUTS]].to_numpy()
        )
        np.testing.assert_allclose(head.objective, fitted_loss, rtol=1e-9)
        assert fitted_loss == pytest.approx(objective(optimum), rel=1e-5)


def test_patient_reports_include_image_predictions_and_drivers(spark, awkward):
    reports = {
        row.subject_id: row
        for row in serving.build_patient_reports(spark, awkward).collect()
    }
    assert set(reports) == {1, 2, 3, 4, 7}
    assert (reports[2].image_path, reports[7].image_path) == ("d.jpg", "p7/m6.jpg")
    ranked_drivers = (
        fusion.top_risk_drivers(spark, awkward).orderBy("driver_rank").collect()
    )
    for row in fusion.serve_predictions(spark, awkward).collect():
        if row.subject_id in reports:
            drivers = [
                driver[-2:] for driver in ranked_drivers if driver[:2] == row[:2]
            ]
            expected = (
                row.label,
                row.probability,
                row.threshold,
                row.decision,
                row.y,
                drivers,
            )
            assert expected in reports[row.subject_id].findings


def test_single_patient_prediction_matches_batch_prediction(spark, awkward, deliver):
    tables = make_edge_case_tables()
    single_patient_dir = deliver(
        **tables | {"stays": [stay for stay in tables["stays"] if stay[1] == 1]}
    )
    expected = serving.predict_with_saved_networks(spark, awkward).where(
        "subject_id = 1"
    )
    assert_tables_equal(
        serving.predict_with_saved_networks(spark, single_patient_dir),
        expected,
        tolerance=1e-12,
    )
