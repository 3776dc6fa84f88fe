from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm import corpus
from tests.llm.test_packing import reference_pieces
from wardlens.llm import jobs, sequences
from wardlens.session import create_small_df


def brute_force_min_bins(
    sizes: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(bin_loads)
    size, *rest = sizes
    candidates = [
        (*bin_loads[:i], load + size, *bin_loads[i + 1 :])
        for i, load in enumerate([*bin_loads, 0])
    ]
    feasible = {tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity}
    return min(brute_force_min_bins(rest, capacity, loads) for loads in feasible)


def compute_lower_bound(sizes: list[int], capacity: int) -> int:
    return sequences.bin_count_lower_bound(
        np.bincount(np.int64(sizes), minlength=capacity + 1)
    )


def write_corpus(spark, data_dir, texts) -> str:
    corpus.documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 11), max_size=7), st.integers(11, 14))
def test_lower_bound_is_between_volume_bound_and_optimum(sizes, capacity):
    assert (
        sum(sizes) / capacity
        <= compute_lower_bound(sizes, capacity)
        <= brute_force_min_bins(sizes, capacity)
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert compute_lower_bound([7] * 10 + [4] * 10, 10) == 14


def test_model_inputs_assign_each_piece_its_own_segment(spark, tmp_path):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 15,
        corpus.generate_random_text(1, 300),
    ]
    data_dir = write_corpus(spark, tmp_path, texts)
    actual = Counter()
    for row in jobs.padded_sequences(spark, data_dir, capacity=16, pad_id=-1).collect():
        ids, segments, positions = np.array(
            [row.input_ids, row.segment_ids, row.position_ids]
        )
        assert len(ids) == 16 and list(ids[segments == 0]) == [-1] * (16 - row.n_tokens)
        for segment_id, piece in enumerate(row.pieces, start=1):
            assert list(positions[segments == segment_id]) == list(range(piece.length))
            actual[piece.doc_id, *ids[segments == segment_id]] += 1
    expected = (
        (n, *piece)
        for n, text in enumerate(texts)
        for piece in reference_pieces(text, 16)
    )
    assert actual == Counter(expected)


def test_preserves_extra_columns_and_rejects_oversized_sequences(spark):
    schema = "n_tokens long, ids binary, pieces array<struct<length: long>>"
    df = corpus.with_conflicting_columns(
        create_small_df(spark, [(3, bytes(12), [(3,)])], schema)
    )
    corpus.assert_conflicting_columns_preserved(
        sequences.build_model_inputs(df, 0, capacity=3)
    )
    with pytest.raises(Exception, match="over 2 tokens"):
        sequences.build_model_inputs(df, 0, capacity=2).collect()


def test_report_counts_sequences_and_padding(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [" a" * 6] * 3 + [" a" * 3, None])
    assert rows(jobs.packing_report(spark, data_dir, capacity=10)) == [
        (5, 26, 14, 4, 4)
    ]
    empty_df = create_small_df(spark, [], "length long, sequence_id long")
    assert sequences.compute_packing_quality(empty_df) == (0, 0, 0, 0, 0)
