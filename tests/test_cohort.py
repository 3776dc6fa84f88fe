import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from wardlens.operators.groups import first_non_null, stage_counts
from wardlens.session import create_small_df


def test_first_non_null_can_take_values_from_different_rows(spark):
    df = create_small_df(
        spark, [(1, 2, 2, 4), (1, 1, None, 3)], "k int, seq int, a int, b int"
    )
    assert rows(first_non_null(df, "k", ["a", "b"], "seq")) == [(1, 2, 3)]


def test_stage_counts_reports_zero_for_empty_stage(spark):
    df = create_small_df(spark, [(1,), (1,), (2,)], "subject_id bigint")
    counts_df = stage_counts({"all": df, "none": df.limit(0)})
    assert rows(counts_df) == [(1, "all", 3, 2), (2, "none", 0, 0)]
