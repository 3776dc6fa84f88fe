import math
from collections import Counter
from fractions import Fraction

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows
from tests.sessions import NO_COALESCE_CONF
from wardlens.operators.ordering import (
    assign_index,
    rank_in_strata,
    running_totals,
    sort_rows,
)
from wardlens.operators.sampling import (
    balance_classes,
    sample_exact,
    shuffle_rows,
    split_stratified,
    split_three_way,
)
from wardlens.plans import sampling
from wardlens.session import settings, create_small_df

few_examples = hypothesis.settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture(autouse=True, scope="module")
def many_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


def make_subjects(spark, n_positive, n_negative):
    ids_df = spark.range(n_positive + n_negative).withColumnRenamed("id", "subject_id")
    return ids_df.withColumn("positive", F.col("subject_id") < n_positive)


def test_nulls_sort_last(spark):
    df = create_small_df(spark, [(None,), (10,), (9,)], "study int")
    assert [row.study for row in sort_rows(df, ["study"]).collect()] == [9, 10, None]
    assert dict(rows(assign_index(df, ["study"]))) == {9: 0, 10: 1, None: 2}


@few_examples
@hypothesis.given(
    st.lists(st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.integers(-5, 5)))
)
@hypothesis.example([(1, 1)] * 90 + [(None, 2)] * 60)
def test_running_totals_continue_across_partitions(spark, pairs):
    sums, expected = Counter(), []
    for position, (group, value) in enumerate(pairs):
        sums[group] += value
        expected.append((position, group, value, sums[group]))
    df = create_small_df(
        spark, [row[:3] for row in expected], "place int, ward int, value int"
    )
    totals = running_totals(df, ["ward"], ["place"], {"total": F.col("value")})
    assert sorted(rows(totals)) == expected


def test_too_many_strata_raises(spark):
    with pytest.raises(ValueError, match="strata"):
        rank_in_strata(spark.range(5000), F.col("id"), ["id"], "rank")


@pytest.mark.parametrize(
    ("positives", "negatives", "kept"), [(3, 10, 6), (10, 3, 13), (0, 5, 0)]
)
def test_balance_classes_keeps_all_positives(spark, positives, negatives, kept):
    result = balance_classes(
        make_subjects(spark, positives, negatives), F.col("positive")
    ).toPandas()
    assert len(result) == positives + negatives
    assert result.kept.sum() == kept and set(result.n_kept) == {kept}
    assert result.kept[result.positive].all()


def assert_stratified(sample, population):
    expected_positives = Fraction(
        len(sample) * int(population.positive.sum()), max(len(population), 1)
    )
    assert abs(int(sample.positive.sum()) - expected_positives) <= Fraction(1, 2)


@few_examples
@hypothesis.given(st.integers(0, 60), st.integers(0, 60))
@hypothesis.example(1, 0)
@hypothesis.example(1, 29)
@hypothesis.example(5, 10)
def test_splits_have_exact_sizes_and_are_stratified(spark, positives, negatives):
    df = make_subjects(spark, positives, negatives)
    n = positives + negatives
    two_way = split_stratified(df, F.col("positive")).toPandas()
    assert sorted(two_way.subject_id) == list(range(n))
    assert (two_way.split == "validation").sum() == math.ceil(Fraction(n, 5))
    assert_stratified(two_way[two_way.split == "validation"], two_way)

    three_way = split_three_way(df, F.col("positive")).toPandas()
    held_out = three_way[three_way.split != "train"]
    assert len(held_out) == math.ceil(Fraction(3 * n, 10))
    assert (three_way.split == "test").sum() == math.ceil(len(held_out) / 2)
    assert_stratified(held_out, three_way)
    assert_stratified(three_way[three_way.split == "test"], held_out)


@pytest.mark.parametrize(
    "draw",
    [
        shuffle_rows,
        lambda df, seed: sample_exact(df, 20, seed=seed),
        lambda df, seed: balance_classes(df, F.col("positive"), seed=seed),
        lambda df, seed: split_three_way(df, F.col("positive"), seed=seed),
    ],
    ids=["shuffle", "sample", "balance", "split"],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    df = make_subjects(spark, 60, 140)
    baseline = rows(draw(df, seed=42))
    assert (
        rows(draw(df.repartition(3).sortWithinPartitions(F.rand(1)), seed=42))
        == baseline
    )
    assert rows(draw(df, seed=43)) != baseline


def test_small_sample_is_prefix_of_large_sample(spark):
    df = make_subjects(spark, 0, 12_000)
    large_sample = sample_exact(df, 11_000)
    assert large_sample.count() == 11_000
    assert rows(large_sample.where("sample_idx < 50")) == rows(sample_exact(df, 50))


def test_shuffled_order_is_uncorrelated_with_subject_id(spark, medium):
    shuffled = sampling.shuffle_patients(spark, medium).toPandas()
    assert sorted(shuffled.row_idx) == list(range(len(shuffled)))
    assert abs(shuffled.row_idx.corr(shuffled.subject_id.rank())) < 0.15


def test_sample_patients_returns_full_rows_and_rejects_n_above_row_count(
    spark, medium, awkward
):
    sample = rows(sampling.sample_patients(spark, medium))
    patients = set(rows(spark.read.parquet(f"{medium}/patients.parquet")))
    assert sorted(row[0] for row in sample) == list(range(100))
    assert len({row[1:] for row in sample} & patients) == 100
    assert sampling.sample_patients(spark, awkward).count() == 6
    with pytest.raises(ValueError, match="Cannot draw 7 rows from a table of 6"):
        sampling.sample_patients(spark, awkward, n=7)


def test_patient_split_groups_images_by_patient(spark, small):
    images = sampling.split_images(spark, small).toPandas()
    patients = images[["subject_id", "patient_split"]].drop_duplicates()
    assert patients.subject_id.is_unique
    assert (patients.patient_split == "validation").sum() == math.ceil(
        len(patients) / 5
    )
    assert (images.image_split == "validation").sum() == math.ceil(len(images) / 5)


def test_stratification_does_not_count_uncertain_labels_as_positive(spark, awkward):
    expected = {1: True, 2: True, 3: True, 6: True, 7: False}
    for job in (sampling.balance_classes, sampling.split_three_way):
        assert (
            dict(rows(job(spark, awkward).select("subject_id", "any_positive")))
            == expected
        )
    positive_df = sampling.split_stratified(spark, awkward).where("stratum = 1")
    assert rows(positive_df.where("scheme = 'pneumonia'").select("subject_id")) == [
        (1,),
        (6,),
    ]
    assert positive_df.where("scheme = 'any_positive'").count() == 4
