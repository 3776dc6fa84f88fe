"""Compute corpus-wide counts of each document's keys, such as shingles.

There is about one key per word, so one row per key would be several times larger than the corpus.
Instead, documents are hash-partitioned into blocks and the key space is range-partitioned into the
same number of fragments. Each block pre-aggregates its keys and sends one packed row per fragment.
Each fragment sums the block counts and returns only the keys that occur more than once. A key found
in a third of all documents therefore costs one entry per block, and duplicate documents are
distributed by id, so neither causes skew.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.texts import arrow_schema, document_key, utf8_bytes
from wardlens.session import materialize_and_free_shuffles, get_parallelism

BLOCK_BYTES = 2**22

# Per-row memory overhead on top of the text, so block size stays bounded for short texts too.
_ROW_OVERHEAD_BYTES = 64
_PACKED_SCHEMA = "block long, fragment long, residues array<int>, counts array<long>"

KeyExtractor = Callable[[list[bytes]], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


def _keys_to_cells(keys: np.ndarray, n_fragments: int) -> np.ndarray:
    """Map keys to counter cells: the fragment in the high 32 bits, the key's low 32 bits below."""
    return (keys >> 32) * np.uint64(n_fragments) >> 32 << 32 | keys & 0xFFFFFFFF


def _pack_counts(blocks: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack each run of entries with the same block and fragment into one row."""
    fragments = (cells >> 32).astype(np.int64)
    starts = np.flatnonzero(
        np.diff(blocks, prepend=-1) | np.diff(fragments, prepend=-1)
    )
    offsets = np.append(starts, len(cells)).astype(np.int32)
    return pa.table(
        {
            "block": blocks[starts],
            "fragment": fragments[starts],
            "residues": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    residues = packed["residues"].combine_chunks()
    counts = packed["counts"].combine_chunks()
    lengths = residues.value_lengths().to_numpy()
    blocks, fragments = (
        packed[name].to_numpy().repeat(lengths) for name in ("block", "fragment")
    )
    cells = fragments.view(np.uint64) << 32 | residues.flatten().to_numpy().view(
        np.uint32
    )
    return blocks, cells, counts.flatten().to_numpy()


def _sum_fragment_counts(fragment: pa.Table) -> pa.Table:
    blocks, cells, counts = _unpack_counts(fragment)
    inverse = np.unique(cells, return_inverse=True)[1]
    totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
    is_repeated = totals > 1
    return _pack_counts(blocks[is_repeated], cells[is_repeated], totals[is_repeated])


def map_with_counts(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    map_block: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count keys across all documents, apply ``map_block`` to each block and materialize the result.

    ``extract_keys`` maps UTF-8 texts to uniformly hashed, unsigned 64-bit keys. ``map_block``
    receives a block's ``document`` and ``text`` columns and a function that looks up the counts of
    that block's keys. About one key in 5,000 collides with another, so counts may be overestimated.
    They are never underestimated, and are consistent across documents.
    """
    texts = docs.select(document_key().alias("document"), utf8_bytes().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_blocks = max(total_bytes // BLOCK_BYTES + 1, get_parallelism(docs.sparkSession))
    output_schema = arrow_schema(schema)

    def count_block_keys(block: pa.Table) -> pa.Table:
        keys = extract_keys(block["text"].to_pylist())
        cells, counts = np.unique(_keys_to_cells(keys, n_blocks), return_counts=True)
        return _pack_counts(
            np.full(len(cells), block["block"][0].as_py()), cells, counts
        )

    def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        _, repeated_cells, totals = _unpack_counts(global_counts.sort_by("fragment"))
        repeated_cells, totals = np.append(repeated_cells, ~np.uint64(0)), np.append(
            totals, 1
        )

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            cells = _keys_to_cells(keys, n_blocks)
            idx = np.searchsorted(repeated_cells, cells)
            return np.where(repeated_cells[idx] == cells, totals[idx], 1)

        return map_block(block, lookup_counts).cast(output_schema)

    blocks = texts.withColumn("block", F.pmod(F.xxhash64("document"), n_blocks))
    blocks = blocks.repartition("block").groupBy("block")
    partial_counts = blocks.applyInArrow(count_block_keys, _PACKED_SCHEMA)
    global_counts = partial_counts.groupBy("fragment").applyInArrow(
        _sum_fragment_counts, _PACKED_SCHEMA
    )
    return materialize_and_free_shuffles(
        blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
            process_block, schema
        )
    )
