"""Build model input arrays from packed sequences and measure packing quality."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.packing import MAX_SEQUENCE_LENGTH
from wardlens.llm.texts import map_values
from wardlens.llm.tokens import ID_TYPE


class PackingQuality(NamedTuple):
    """Packing metrics. Any packing of the same pieces needs at least ``lower_bound`` sequences."""

    n_pieces: int
    n_tokens: int
    n_padding: int
    n_sequences: int
    lower_bound: int


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return the Martello-Toth (1990) lower bound, given item counts by size from 0 to capacity.

    Each item larger than half the capacity needs its own bin. For any size threshold, the remaining
    items of at least that size fit only in residual space at least as large, and their overflow
    needs additional bins.
    """
    capacity = len(counts) - 1
    sizes = np.arange(len(counts))
    large_counts = counts * (2 * sizes > capacity)
    small_counts = counts - large_counts
    residual_counts = large_counts[::-1]
    overflow = np.cumsum(((small_counts - residual_counts) * sizes)[::-1]).max(
        initial=0
    )
    return int(large_counts.sum() + (overflow + capacity - 1) // capacity)


def compute_packing_quality(
    packed_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> PackingQuality:
    """Compute packing metrics from pieces with ``length`` and ``sequence_id`` columns.

    Only a length histogram is collected to the driver. Duplicate rows are counted separately, and
    empty input returns zeros.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in packed_df.groupBy("length").count().collect():
        counts[length] = count
    n_tokens = int(counts @ np.arange(capacity + 1))
    n_sequences = packed_df.select("sequence_id").distinct().count()
    n_padding = n_sequences * capacity - n_tokens
    return PackingQuality(
        int(counts.sum()),
        n_tokens,
        n_padding,
        n_sequences,
        bin_count_lower_bound(counts),
    )


def build_model_inputs(
    sequences: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Replace the ``ids`` column of assembled sequences with three arrays of length ``capacity``.

    ``input_ids`` is right-padded with ``pad_id``. ``segment_ids`` numbers the pieces from 1 so that
    attention can be masked across them, and ``position_ids`` restarts at 0 for each piece. Both are
    zero-padded. Other columns pass through and there is no shuffle. A sequence longer than
    ``capacity`` raises an error.
    """
    n_tokens = F.col("n_tokens")
    error_message = f"A sequence has over {capacity} tokens."
    n_padding = F.when(n_tokens > capacity, F.raise_error(error_message)).otherwise(
        capacity - n_tokens
    )

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(
            values.cast("array<int>"),
            F.array_repeat(F.lit(pad_value), n_padding.cast("int")),
        )

    ids = map_values(
        F.col("ids"), lambda raw: np.frombuffer(raw, ID_TYPE).tolist(), "array<int>"
    )
    lengths = F.col("pieces")["length"].cast("array<int>")
    segments = F.transform(lengths, lambda length, i: F.array_repeat(i + 1, length))
    positions = F.transform(lengths, lambda length: F.sequence(F.lit(0), length - 1))
    input_columns = {
        "input_ids": pad(ids, pad_id),
        "segment_ids": pad(F.flatten(segments), 0),
        "position_ids": pad(F.flatten(positions), 0),
    }
    return sequences.withColumns(input_columns).drop("ids")
