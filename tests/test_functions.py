from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.made_up import INF, NAN, BASE_TIME
from wardlens.functions.arrays import array_mean, array_median, array_std
from wardlens.functions.draws import random_uniform
from wardlens.functions.encoding import encode_indicator, map_category
from wardlens.functions.numbers import format_metric, is_finite, nan_to_num, sigmoid
from wardlens.functions.paths import file_id, is_xray, rebase_path
from wardlens.functions.times import bucket_offset, parse_timestamp
from wardlens.session import create_small_df


@pytest.fixture
def apply(spark):
    def run(func, dtype, values):
        df = create_small_df(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(func(F.col("x"))).collect()]

    return run


def test_category_encoding_requires_exact_match(apply):
    genders = ["M", "F", "m", "M ", None]
    assert apply(lambda x: encode_indicator(x, "M"), "string", genders) == [
        1,
        0,
        0,
        0,
        0,
    ]
    codes = apply(lambda x: map_category(x, {"M": 0, "F": 1}), "string", genders)
    assert codes == [0, 1, None, None, None]


def test_path_functions(apply):
    paths = ["a.jpg", "x.jpg/b.JPG", "x/y z/c.jpg.jpg"]
    assert apply(is_xray, "string", paths) == [True, False, True]
    assert apply(file_id, "string", paths) == ["a", "b.JPG", "c"]
    assert (
        apply(lambda x: rebase_path(x, "new/"), "string", paths)[2] == "new/c.jpg.jpg"
    )


def test_bucket_offset_floors_to_hour(apply):
    seconds = [-3601, -1, -1e-6, 0, 3599.999999, 3600, 86399, 86400]
    timestamps = [BASE_TIME + timedelta(seconds=offset) for offset in seconds]
    anchor = F.lit(str(BASE_TIME)).cast("timestamp_ntz")
    hours = apply(lambda x: bucket_offset(x, anchor), "timestamp_ntz", timestamps)
    assert hours == [-2, -1, -1, 0, 0, 1, 23, 24]


def test_invalid_timestamps_are_null_unless_strict(apply):
    inputs = ["2152-02-29 23:59:59", None, "2151-02-29 00:00:00"]
    expected = [datetime(2152, 2, 29, 23, 59, 59), None, None]
    assert apply(parse_timestamp, "string", inputs) == expected
    assert (
        apply(lambda x: parse_timestamp(x, strict=True), "string", inputs[:2])
        == expected[:2]
    )
    with pytest.raises(PySparkException, match="Unreadable time: 2151-02-29"):
        apply(lambda x: parse_timestamp(x, strict=True), "string", inputs)


def test_numeric_functions_handle_non_finite_and_extreme_values(apply):
    values = [NAN, None, INF, -INF, 1e300, -2.5]
    assert apply(nan_to_num, "double", values) == [
        0,
        0,
        3.4028235e38,
        -3.4028235e38,
        1e300,
        -2.5,
    ]
    assert apply(is_finite, "double", values) == [False, None, False, False, True, True]
    assert apply(sigmoid, "double", [-1e4, 0.0, 1e4]) == [0, 0.5, 1]


def test_format_metric_rounds_and_formats_percentages(apply):
    assert apply(lambda x: format_metric(x, 2), "double", [0.125, 0.375]) == [
        0.12,
        0.38,
    ]
    percents = apply(
        lambda x: format_metric(x, 1, percent=True), "double", [0.0731, 1.0, None]
    )
    assert percents == ["7.3%", "100.0%", None]


def test_array_statistics(apply):
    arrays = [[0.0, 0.0, 0.0, 4.0], [0.1] * 24]
    assert apply(array_mean, "array<double>", arrays) == [1, 0.1]
    assert apply(lambda x: array_std(x, array_mean(x)), "array<double>", arrays) == [
        3**0.5,
        0,
    ]
    assert apply(array_median, "array<double>", [[3.0, 1.0, 2.0], [2.0, 1.0], []]) == [
        2,
        1,
        None,
    ]


def test_random_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    flip, angle = (random_uniform(salt, 42, "id") for salt in ("flip", "angle"))
    minimum, mean, maximum, correlation = (
        spark.range(20_000)
        .agg(F.min(flip), F.avg(flip), F.max(flip), F.corr(flip, angle))
        .first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
