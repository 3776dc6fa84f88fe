"""A bit-parallel q-gram filter for string pairs that share a substring but are not similar.

Each string is split into non-overlapping q-grams (pieces). An edit changes at most one of them, so
a similar string contains all the others at about the same position. A block of strings is indexed
as a bitmap table with one bit per string missing a piece, so summing table rows counts mismatches
for the whole block, 64 pairs per machine word. Hashing pieces and bucketing positions into zones
can cause false positives, but never false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.segment_index import EditTolerance, concat_ranges, batch_slices

_MAX_ZONES = 10
_MAX_HASH_BITS = 15
_WORDS_PER_BATCH = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Longer strings match more pieces by chance, so pieces grow by one character at each threshold.
_MIN_PIECE_LENGTH = 3
_PIECE_LENGTH_THRESHOLDS = (400, 2_500, 16_000)


def _bit_sliced_counts(bits: np.ndarray) -> Iterator[np.ndarray]:
    """Yield per-bit counts along axis 0 as bit planes, least significant first. Mutates ``bits``."""
    while len(bits):
        carries = [bits[:0]]
        while n := len(bits) // 3:
            a = bits[-n:]
            b = bits[-2 * n : -n]
            c = bits[-3 * n : -2 * n]
            half_sum = a ^ b
            carries.append(a & b | half_sum & c)
            c ^= half_sum
            bits = bits[: -2 * n]
        if len(bits) == 2:
            carries.append(bits[:1] & bits[1:])
            bits[0] ^= bits[1]
        yield bits[0]
        bits = np.concatenate(carries)


def _find_bits_over_limit(bits: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each column, return a mask of the bits that are set in more rows than its limit."""
    limits = np.minimum(limits, len(bits))
    over_limit = np.zeros_like(bits[0])
    for power, plane in enumerate(_bit_sliced_counts(bits)):
        limit_bit_unset = ((limits[:, None] >> power & 1) - 1).view(np.uint64)
        over_limit = plane & limit_bit_unset | over_limit & (plane | limit_bit_unset)
    return over_limit


class PieceFilter:
    """A q-gram filter over valid UTF-8 strings, indexed by row. Stores each character's last byte."""

    def __init__(self, strings: pa.ChunkedArray, tolerance: EditTolerance):
        combined = strings.cast(pa.large_string()).combine_chunks()
        _, offsets, data = combined.buffers()
        start, stop = np.frombuffer(offsets, np.int64)[
            [combined.offset, combined.offset + len(combined)]
        ]
        raw = np.append(
            np.frombuffer(data, np.uint8)[start:stop], np.zeros(9, np.uint8)
        )
        chars = raw[:-1][raw[1:] & 0xC0 != 0x80]
        self._eights = np.ndarray(len(chars) - 7, "<u8", chars, strides=1)
        self.tolerance = tolerance
        self.lengths = pc.utf8_length(combined).to_numpy()
        self._starts = np.cumsum(self.lengths) - self.lengths

    def pairs(
        self, probe_rows: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of pairs from ``probe_rows`` and ``block`` that may be within tolerance."""
        lengths = self.lengths
        limits = self.tolerance.limits
        block_lengths = self.lengths[block]
        probe_rows = probe_rows[np.argsort(lengths[probe_rows], kind="stable")]
        length_range = (
            block_lengths.min() - limits(block_lengths.min()),
            block_lengths.max() + limits(block_lengths.max()) + 1,
        )
        probe_rows = probe_rows[
            slice(*np.searchsorted(lengths[probe_rows], length_range))
        ]
        if not len(probe_rows):
            return

        # A zone is at least as long as a string's edit limit, so a piece shifts by at most one zone.
        n_zones = int(
            (block_lengths // limits(block_lengths).clip(min=1))
            .min()
            .clip(1, _MAX_ZONES)
        )
        width = _MIN_PIECE_LENGTH + int(
            np.searchsorted(_PIECE_LENGTH_THRESHOLDS, np.median(block_lengths))
        )
        n_bits = min(int(3 * block_lengths.max()).bit_length(), _MAX_HASH_BITS)
        missing = self._lacking(block, width, n_zones, n_bits)
        buckets = np.split(
            probe_rows, np.flatnonzero(np.diff(np.frexp(lengths[probe_rows])[1])) + 1
        )
        batch_size = _WORDS_PER_BATCH * width // missing.shape[1]
        for rows in (
            bucket[batch]
            for bucket in buckets
            for batch in batch_slices(lengths[bucket], batch_size)
        ):
            pieces = self._pieces(rows, width, n_zones, n_bits)
            over_limit = _find_bits_over_limit(
                missing.take(pieces, 0), limits(lengths[rows])
            )
            is_candidate = np.unpackbits(
                (~over_limit).view(np.uint8), 1, len(block), "little"
            )
            left, right = np.divmod(np.flatnonzero(is_candidate.view(bool)), len(block))
            left, right = rows[left], block[right]
            min_lengths = np.minimum(lengths[left], lengths[right])
            length_ok = abs(lengths[left] - lengths[right]) <= limits(min_lengths)
            yield left[length_ok], right[length_ok]

    def _hashes(self, positions: np.ndarray, width: int, n_bits: int) -> np.ndarray:
        hashes = self._eights[positions]
        hashes &= np.uint64(256**width - 1)
        hashes *= _HASH_MULTIPLIER
        hashes >>= 64 - n_bits
        return hashes.view(np.int64)

    def _lacking(
        self, block: np.ndarray, width: int, n_zones: int, n_bits: int
    ) -> np.ndarray:
        """Build a bitmap per zone and hash of the strings missing that piece in or next to the zone.

        The table ends with an all-zero padding row.
        """
        n_bytes = (len(block) + 63) // 64 * 8
        present = np.zeros(n_zones * n_bytes << n_bits, np.uint8)
        for bit in range(8):
            rows = block[bit::8]
            lengths = self.lengths[rows]
            zone_starts = -(-np.outer(lengths, range(n_zones + 1)) // n_zones)
            base_offsets = np.arange(len(rows))[:, None] + (
                np.arange(n_zones) * n_bytes << n_bits
            )
            indices = (
                self._hashes(concat_ranges(self._starts[rows], lengths), width, n_bits)
                * n_bytes
            )
            indices += base_offsets.repeat(np.diff(zone_starts).ravel())
            present[indices] |= 1 << bit
        present = present.view(np.uint64).reshape(-1, n_bytes // 8)
        nearby = np.concatenate([present, ~np.zeros_like(present[:1])])
        zone_stride = 2**n_bits
        nearby[zone_stride:-1] |= present[:-zone_stride]
        nearby[: -zone_stride - 1] |= present[zone_stride:]
        return np.invert(nearby, out=nearby)

    def _pieces(
        self, rows: np.ndarray, width: int, n_zones: int, n_bits: int
    ) -> np.ndarray:
        """Return each piece's table row index, one column per string, padded with the zero row."""
        lengths = self.lengths[rows]
        positions = np.arange(0, lengths.max(), width)[:, None]
        indices = self._hashes(
            self._starts[rows] + np.minimum(positions, lengths), width, n_bits
        )
        indices += (positions * n_zones / lengths).astype(np.int64) << n_bits
        indices[positions + width > lengths] = n_zones << n_bits
        return indices
