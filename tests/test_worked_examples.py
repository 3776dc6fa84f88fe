"""Test jobs against hand-computed results on a synthetic dataset of three patients.

Patients 1 and 2 have a stay and X-rays, and form the cohort. Patient 3 has a stay but no X-ray.
"""

from datetime import timedelta
from math import log, sqrt

import numpy as np
import pytest

from tests.compare import rows
from tests.made_up import NAN, BASE_TIME, at
from wardlens.plans import events, sampling, scoring, series

TEN_DAYS_LATER = BASE_TIME + timedelta(days=10)


@pytest.fixture(scope="module")
def ward(deliver):
    def make_event_rows(*readings):
        return [(seq, *reading, None, None) for seq, reading in enumerate(readings)]

    def make_score_rows(model, *scores):
        return [
            (subject_id, model, None, None, score, 0.0, 0.0, 0.0)
            for subject_id, score in scores
        ]

    paths = [
        "x/a.jpg",
        "b.jpg",
        "c.jpg",
        "copy/a.jpg",
        "stray.jpg",
        "z.jpg",
        "notes.txt",
    ]
    return deliver(
        patients=[(1, "M", 70), (3, "F", 40)],
        admissions=[
            (10, 1, BASE_TIME, 0, 0),
            (11, 1, TEN_DAYS_LATER, 1, 1),
            (30, 3, BASE_TIME, 0, 2),
        ],
        stays=[
            (1, 1, 10, BASE_TIME - timedelta(hours=9), None, 0),
            (2, 1, 10, BASE_TIME, None, 1),
            (3, 1, 11, TEN_DAYS_LATER, None, 2),
            (4, 2, 20, BASE_TIME, None, 3),
            (5, 3, 30, BASE_TIME, None, 4),
        ],
        diagnoses=[(1, 10, "A", 9), (1, 10, "A", 9), (1, 11, "B", 10), (1, 30, "A", 9)],
        code_dictionary=[
            ("A", 9, "Diabetes with renal failure"),
            ("B", 9, "EMPHYSEMA"),
        ],
        chart_events=make_event_rows(
            (1, 10, 211, at(minutes=30), 60.0),
            (1, 11, 211, at(days=10, minutes=5), 120.0),
            (1, 10, 211, at(hours=1), 0.0),
            (1, 10, 211, at(seconds=-1), 5.0),
            (1, 10, 211, at(hours=24), 6.0),
            (3, 30, 615, at(hours=2), 24.0),
            (1, 10, 999, at(hours=1), 1.0),
            (1, 10, 211, at(hours=1), NAN),
            (2, 10, 211, at(hours=1), 7.0),
            (2, 20, 211, "soon", 8.0),
        ),
        lab_events=make_event_rows((2, 20, 51300, at(hours=3), 12.0)),
        image_files=[(path, seq, b"") for seq, path in enumerate(paths)],
        image_metadata=[
            (name, n, 100 * n, None) for name, n in zip("abcdz", [1, 1, 2, 2, 9])
        ],
        study_labels=[
            (100, 1, 1.0, -1.0, None, 0.0),
            (101, 1, 1.0, None, None, None),
            (200, 2, 0.0, None, -1.0, None),
        ],
        model_scores=[
            *make_score_rows("sequence", (1, 0.5), (2, 0.25), (3, 0.75)),
            *make_score_rows("static", (1, 0.25), (2, 0.25), (3, 0.25)),
            *make_score_rows(
                "image", (1, 1.0), (1, 0.5), (1, NAN), (2, 0.5), (3, 0.125)
            ),
            (2, "image", 4, None, 1.0, 1.0, 1.0, 1.0),
        ],
    )


def close(*values):
    return pytest.approx(values, rel=1e-5, abs=1e-9)


def test_anchored_events(spark, ward):
    assert rows(events.anchor_events(spark, ward)) == [
        (0, 0, 1, 10, BASE_TIME, BASE_TIME + timedelta(minutes=30), 0, True, 60),
        (
            0,
            1,
            1,
            11,
            TEN_DAYS_LATER,
            TEN_DAYS_LATER + timedelta(minutes=5),
            0,
            True,
            120,
        ),
        (0, 2, 1, 10, BASE_TIME, BASE_TIME + timedelta(hours=1), 1, True, 0),
        (0, 3, 1, 10, BASE_TIME, BASE_TIME - timedelta(seconds=1), -1, False, 5),
        (0, 4, 1, 10, BASE_TIME, BASE_TIME + timedelta(days=1), 24, False, 6),
        (1, 5, 3, 30, BASE_TIME, BASE_TIME + timedelta(hours=2), 2, True, 24),
        (5, 0, 2, 20, BASE_TIME, BASE_TIME + timedelta(hours=3), 3, True, 12),
    ]


def test_event_outcomes(spark, ward):
    drop_reasons = (
        "bad_time no_anchor no_value other_item overwritten too_early too_late".split()
    )
    expected = [("chart_events", outcome, 1, 1) for outcome in drop_reasons]
    expected += [("chart_events", "kept", 3, 2), ("lab_events", "kept", 1, 1)]
    assert rows(events.event_outcomes(spark, ward)) == sorted(expected)


def test_admission_series(spark, ward):
    actual = rows(series.build_admission_series(spark, ward))
    assert len(actual) == 4 * 24
    assert [row for row in actual if any(row[3:])] == [
        (1, 10, 0, 60, 0, 0, 0, 0, 0, 0, 0, 1),
        (1, 10, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1),
        (1, 11, 0, 120, 0, 0, 0, 0, 0, 0, 0, 1),
        (2, 20, 3, 0, 0, 0, 0, 0, 12, 0, 0, 1),
        (3, 30, 2, 0, 24, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_channel_summary(spark, ward):
    actual = rows(series.summarise_channels(spark, ward))
    assert len(actual) == 3 * 8
    # A series of one value v and 23 zeros has mean v / 24 and standard deviation sqrt(23) * mean.
    assert [row for row in actual if any(row[2:])] == [
        close(1, 0, 2, 5, 5 * sqrt(23), 0, 120),
        close(2, 5, 1, 0.5, 0.5 * sqrt(23), 0, 12),
        close(3, 1, 1, 1, sqrt(23), 0, 24),
    ]


def test_channel_coverage(spark, ward):
    actual = rows(events.channel_coverage(spark, ward))
    assert len(actual) == 192
    assert [row for row in actual if row[2:] != (3, 0, 0, 0)] == [
        (0, 0, 3, 1, 1, 1 / 3),
        (0, 1, 3, 1, 0, 0),
        (1, 2, 3, 1, 1, 1 / 3),
        (5, 3, 3, 1, 1, 1 / 3),
    ]


def test_new_patients_are_normalised_with_cohort_statistics(spark, ward):
    cells = {
        row[:3]: row[3:] for row in rows(series.normalise_new_patients(spark, ward))
    }
    assert len(cells) == 192
    # The cohort's only nonzero values are 120 (among 240 vital cells) and 12 (among 144 lab cells).
    vitals_std = sqrt(60 - 0.25)
    labs_std = sqrt(143) / 12
    assert cells[3, 2, 1] == close(24, 0.5, vitals_std, 23.5 / vitals_std)
    assert cells[3, 0, 4] == close(0, 0.5, vitals_std, -0.5 / vitals_std)
    assert cells[3, 3, 5] == close(0, 1 / 12, labs_std, -1 / 12 / labs_std)


def test_class_weights(spark, ward):
    weights = {row[:2]: row[2:] for row in rows(sampling.class_weights(spark, ward))}
    assert len(weights) == 8
    assert weights["study", "pneumonia"] == close(2, 1, 0.5)
    assert weights["patient", "pneumonia"] == close(1, 1, 1)
    assert weights["study", "edema"] == close(0, 3, 3e6)
    assert weights["patient", "pleural_effusion"] == close(0, 2, 2e6)


def test_pooled_image_scores(spark, ward):
    assert rows(scoring.pool_image_scores(spark, ward)) == [
        (1, 3, 0.75, 0, 0, 0, 1, 0, 0, 0),
        (2, 1, 0.5, 0, 0, 0, 0.5, 0, 0, 0),
        (3, 1, 0.125, 0, 0, 0, 0.125, 0, 0, 0),
    ]
