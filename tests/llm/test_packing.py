import math
import os
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm import corpus
from wardlens.llm import jobs, packing
from wardlens.llm.grouping import Island
from wardlens.llm.packing import EvolutionConfig
from wardlens.llm.tokens import ID_TYPE, CachingEncoder
from wardlens.session import create_small_df

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_BYTES = (TOKENIZER_DIR / jobs.TOKENIZER_FILE).read_bytes()
TOKENIZER = Tokenizer.from_buffer(TOKENIZER_BYTES)
PIECES_SCHEMA = "document long, piece int, length long"


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_pieces(text: str | None, capacity: int) -> list[list[int]]:
    ids, pieces = [*plain_ids(text), 2], []
    while ids:
        ids, pieces = ids[:-capacity], [ids[-capacity:], *pieces]
    return pieces


def best_fit_decreasing(sizes, capacity: int) -> list[int]:
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in bin_loads if load + size <= capacity]
        if feasible_loads:
            bin_loads[bin_loads.index(max(feasible_loads))] += size
        else:
            bin_loads.append(size)
    return bin_loads


def make_triplet_sizes(n_bins: int) -> np.ndarray:
    """Generate triplets of sizes that sum to 1,000, an optimal packing that best fit misses."""
    first, second = (
        np.random.default_rng(0).integers([380, 250], [490, 260], (n_bins, 2)).T
    )
    return np.concatenate([first, second, 1_000 - first - second])


def count_valid_sequences(packed_df, capacity: int) -> int:
    end_offsets = Counter()
    placements = rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(TOKENIZER_BYTES, cached_words=300)


TEXT_FRAGMENTS = [
    *" \n\t\xa0 \x1c\x85",
    " ",
    " ",
    "a",
    "'s",
    "é😀",
    "12",
    "!",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoder.encode(texts)]
    assert encoder.by_words and actual == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_bytes = (TOKENIZER_DIR / "word_bpe_49k.json").read_bytes()
    text = "Some  Words, and\nmore "
    (actual,) = CachingEncoder(tokenizer_bytes).encode([text])
    assert np.frombuffer(actual, ID_TYPE).tolist() == plain_ids(
        text, Tokenizer.from_buffer(tokenizer_bytes)
    )


def test_crossover_preserves_injected_bins_and_repacks_displaced_items_with_best_fit():
    island = Island(np.array([6, 4, 3, 5, 7]), 10, np.random.default_rng(0))
    recipient = np.int32([0, 1, 0, 1, 2])
    donor = np.int32([0, 0, 1, 1, 2])
    child = island.inject(recipient, donor, np.array([0]))
    assert sorted(island.sizes[child == n].tolist() for n in range(3)) == [
        [3, 7],
        [5],
        [6, 4],
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60), st.integers(0, 99))
def test_packings_are_valid_and_best_is_no_worse_than_best_fit(sizes, seed):
    island = Island(np.array(sizes), 30, np.random.default_rng(seed))
    population = island.found_population(3)
    baseline = best_fit_decreasing(sizes, 30)
    assert sorted(island.fills(population[0])) == sorted(baseline)
    evolved = island.evolve(population, 3, 8)
    for individual in (
        *evolved,
        island.crossover(*population[:2]),
        island.mutate(population[2]),
    ):
        bin_loads = np.bincount(individual, sizes)
        assert 0 < bin_loads.min() and bin_loads.max() <= 30
    assert evolved[0].max() < len(baseline)


def test_elite_migrant_ranks_first_and_migrates_to_next_island():
    sizes = make_triplet_sizes(20)
    optimal = np.tile(np.arange(20, dtype=np.int32), 3)

    def run_epoch(island: int, *individuals: np.ndarray) -> list[tuple]:
        bins = pa.array([None, *individuals], pa.list_(pa.int32()))
        island_table = pa.Table.from_pylist(
            [{"pool": 0, "island": island, "sizes": sizes}] * len(bins)
        )
        return packing.evolve_island(
            island_table.append_column("bins", bins),
            1_000,
            EvolutionConfig(births=0),
            0,
        )

    population = [bins for _, _, _, bins, _, _ in run_epoch(2)]
    assert min(bins.max() + 1 for bins in population) > 20
    emitted = [
        (island, n_bins)
        for _, island, _, _, n_bins, _ in run_epoch(2, *population, optimal)
    ]
    assert emitted[:2] == [(2, 20), (0, 20)] and {
        island for island, _ in emitted[2:]
    } == {2}


def test_evolution_beats_best_fit_and_is_independent_of_partitioning(spark):
    sizes = make_triplet_sizes(150).tolist()
    config = EvolutionConfig(pool_pieces=225)
    pieces_df = create_small_df(
        spark, [(n, 0, size) for n, size in enumerate(sizes)], PIECES_SCHEMA
    )
    packed_df = packing.pack_pieces(pieces_df, 1_000, config)
    assert (
        count_valid_sequences(packed_df, 1_000)
        <= 156
        < len(best_fit_decreasing(sizes, 1_000)) - 10
    )
    assert rows(packing.pack_pieces(pieces_df.repartition(5), 1_000, config)) == rows(
        packed_df
    )


def test_skewed_lengths_are_distributed_across_pools(spark):
    sizes = [60] * 1_000 + [1 + n % 40 for n in range(2_000)]
    pieces_df = create_small_df(spark, [(7, 0, size) for size in sizes], PIECES_SCHEMA)
    pieces_df = corpus.with_conflicting_columns(pieces_df).withColumns(
        {"_row": F.lit(1), "seat": F.lit(2)}
    )
    packed_df = packing.pack_pieces(
        pieces_df, 100, EvolutionConfig(pool_pieces=300, births=5)
    )
    assert count_valid_sequences(packed_df, 100) <= sum(sizes) / 100 + 10
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert rows(packed_df.groupBy("_row", "seat").count()) == [(1, 2, 3_000)]


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    docs = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *((n, " a" * n) for n in (30, 31, 32, 63, 64)),
    ]
    docs += [
        (None, "no id"),
        *[(70, corpus.generate_random_text(1, 20))] * 3,
        (71, corpus.generate_random_text(2, 20_000)),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, *list(zip(*docs))[::-1])
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs_df, TOKENIZER_BYTES, 2, 32), 32
    )
    count_valid_sequences(packed_df, 32)

    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.n_tokens
        for offset, length, doc_id, piece_index in sequence.pieces:
            actual[doc_id, piece_index, *ids[offset : offset + length]] += 1
    assert actual == Counter(
        (doc_id, piece_index, *piece)
        for doc_id, text in docs
        for piece_index, piece in enumerate(reference_pieces(text, 32))
    )


def test_empty_input_full_pieces_and_oversized_pieces(spark):
    empty_df = packing.pack_pieces(
        packing.tokenize_and_split(corpus.documents(spark, []), TOKENIZER_BYTES, 2)
    )
    assert packing.assemble_sequences(empty_df).collect() == []
    full_pieces_df = create_small_df(spark, [(1, 0, 8), (1, 1, 8)], PIECES_SCHEMA)
    assert count_valid_sequences(packing.pack_pieces(full_pieces_df, 8), 8) == 2
    with pytest.raises(Exception, match="1 to 7 tokens"):
        packing.pack_pieces(full_pieces_df, 7)


def test_job_matches_reference_pieces_with_near_optimal_packing(spark, medium):
    expected = []
    for doc in corpus.read_parquet_rows(medium, "documents"):
        pieces = reference_pieces(doc["text"], 1_024)
        for piece_index, piece in enumerate(pieces):
            start = sum(map(len, pieces[:piece_index]))
            checksum = crc32(np.array(piece, "<u4"))
            expected.append((doc["doc_id"], piece_index, start, len(piece), checksum))
    packed_df = jobs.packed_pieces(spark, str(medium))
    assert sorted(rows(packed_df.drop("sequence_id", "offset"))) == sorted(expected)
    lengths = [row[3] for row in expected]
    n_sequences = count_valid_sequences(packed_df, 1_024)
    assert n_sequences <= len(best_fit_decreasing(lengths, 1_024))
    assert n_sequences <= math.ceil(sum(lengths) / 1_024) + 2
