"""Banded bit-parallel edit distance for batches of string pairs.

Implements Hyyrö's diagonal variant of Myers' algorithm: the in-band cells of each column are
encoded as delta bit vectors, and the band shifts down one row per column. The vectors of many pairs
are packed as lanes of one big integer, so about a dozen operations advance all of them.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Each pair's lane ends in a padding byte, which absorbs carries and a count of up to 64 columns.
_PADDING_BITS = 8
_COLUMNS_PER_STEP = 64
_INITIAL_BAND_WIDTH = 256
_BITS_PER_BATCH = 2**15
_NGRAM_SIZE = 3
_BINS_PER_BATCH = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _bytes_to_int(packed: np.ndarray) -> int:
    return int.from_bytes(packed.tobytes(), "little")


def _int_to_bytes(vectors: int, shape: tuple[int, int]) -> np.ndarray:
    return np.frombuffer(
        vectors.to_bytes(shape[0] * shape[1], "little"), np.uint8
    ).reshape(shape)


def _fits_scale(lengths: np.ndarray, scales: np.ndarray | int) -> np.ndarray:
    """Check that ``2 ** scale`` bins give more than one and fewer than three bins per character."""
    return (lengths >> scales == 0) & (8 * lengths >> scales >= 3)


class EncodedStrings:
    """Strings concatenated into one array of compact character codes and referenced by index."""

    def __init__(self, strings: Sequence[str]):
        code_points = np.frombuffer(
            "\0".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        code_table = np.cumsum(np.bincount(code_points) > 0)
        self.codes = code_table.astype(np.min_scalar_type(code_table[-1])).take(
            code_points
        )
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        self._sketches: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def distances(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each pair's Levenshtein distance in code points, or -1 if it exceeds its limit.

        Narrow bands are tried first, and a pair exits early once it exceeds the limit. The cost for
        a near-duplicate is therefore its length times its distance, however long or repetitive it is.
        """
        swapped = self.lengths[left] > self.lengths[right]
        shorter = np.where(swapped, right, left)
        longer = np.where(swapped, left, right)
        result = np.full(len(limits), -1, np.int32)
        pending = np.flatnonzero(self.lengths[longer] - self.lengths[shorter] <= limits)
        is_candidate = self._share_grams(
            shorter[pending], longer[pending], limits[pending]
        )
        pending = pending[is_candidate]
        required_widths = 2 ** np.frexp(limits + _PADDING_BITS)[1].astype(
            np.int64
        ).clip(min=5)
        max_width = _INITIAL_BAND_WIDTH
        while len(pending):
            widths = np.minimum(required_widths[pending], max_width)
            for lane_bits in np.unique(widths).tolist():
                pairs = pending[widths == lane_bits]
                n_lanes = max(_BITS_PER_BATCH // lane_bits, 1)
                for batch in np.split(pairs, range(n_lanes, len(pairs), n_lanes)):
                    band_limits = np.minimum(
                        limits[batch], lane_bits - _PADDING_BITS - 1
                    )
                    result[batch] = self._in_band(
                        shorter[batch], longer[batch], band_limits, lane_bits
                    )
            pending = pending[
                (result[pending] < 0) & (required_widths[pending] > max_width)
            ]
            max_width *= 4
        return result

    def _sketch(self, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram counts modulo 256 in ``2 ** scale`` bins, half for each half of a string.

        Only strings that fit this scale get a row. The second array maps them to their row indices.
        """
        if scale not in self._sketches:
            fits = _fits_scale(self.lengths, scale)
            hashes = codes = self.codes[1:][fits.repeat(self.lengths + 1)].astype(
                np.uint32
            )
            for shift in range(1, _NGRAM_SIZE):
                hashes = hashes * _HASH_MULTIPLIER + np.roll(codes, -shift)
            sizes = self.lengths[fits] + 1
            counts = np.zeros(fits.sum() << scale, np.int8)
            half_sizes = np.column_stack([sizes // 2, sizes - sizes // 2]).ravel()
            bins = (np.arange(len(half_sizes)) << scale - 1).repeat(half_sizes)
            bins += hashes * _HASH_MULTIPLIER >> 33 - scale
            in_bounds = np.ones(len(bins), np.int8)
            in_bounds[
                (np.cumsum(sizes)[:, None] - np.arange(1, _NGRAM_SIZE + 1)).clip(min=0)
            ] = 0
            np.add.at(counts, bins, in_bounds)
            self._sketches[scale] = counts.reshape(len(sizes), -1), np.cumsum(fits) - 1
        return self._sketches[scale]

    def _share_grams(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose n-gram counts allow a distance within their limit.

        A substitution removes three n-grams and adds three. An insertion or deletion changes five,
        and shifts half an n-gram across the midpoint, where it counts twice.
        """
        is_candidate = np.ones(len(limits), bool)
        scales = np.frexp(self.lengths[longer])[1]
        scales *= _fits_scale(self.lengths[shorter], scales)
        for scale in range(1, scales.max(initial=0) + 1):
            pairs, batch_size = np.flatnonzero(scales == scale), max(
                _BINS_PER_BATCH >> scale, 1
            )
            for batch in (
                pairs[start : start + batch_size]
                for start in range(0, len(pairs), batch_size)
            ):
                counts, rows = self._sketch(scale)
                shorter_counts, longer_counts = (
                    counts.take(rows[side[batch]], 0) for side in (shorter, longer)
                )
                n_changed = (
                    abs(shorter_counts - longer_counts)
                    .view(np.uint8)
                    .sum(axis=1, dtype=np.uint32)
                )
                is_candidate[batch] = n_changed <= 2 * _NGRAM_SIZE * limits[batch] + 1
        return is_candidate

    def _stretches(
        self, indices: np.ndarray, offsets: np.ndarray | int, size: int
    ) -> np.ndarray:
        """Return ``size`` codes per string from ``offsets``, padded with a shared sentinel."""
        positions = np.reshape(offsets, (-1, 1)) + np.arange(size)
        clamped = np.minimum(np.maximum(positions, -1), self.lengths[indices, None])
        return self.codes.take(clamped + self.starts[indices, None])

    def _in_band(
        self,
        shorter: np.ndarray,
        longer: np.ndarray,
        limits: np.ndarray,
        lane_bits: int,
    ) -> np.ndarray:
        edits = self.lengths[longer] - self.lengths[shorter]
        band_offsets = (lane_bits - _PADDING_BITS - 1 - edits) // 2
        rows = np.arange(lane_bits)
        final_diagonal = band_offsets + edits
        active = np.arange(len(limits))
        in_band = np.broadcast_to(
            rows < lane_bits - _PADDING_BITS, (len(active), lane_bits)
        )
        is_negative = rows < band_offsets[:, None]
        masks = [
            in_band & ~is_negative,
            is_negative,
            in_band,
            rows == final_diagonal[:, None],
        ]
        lanes = np.packbits(masks, axis=-1, bitorder="little")

        for start in count(0, _COLUMNS_PER_STEP):
            is_active = (edits[active] <= limits[active]) & (
                start < self.lengths[shorter[active]]
            )
            active = active[is_active]
            lanes = lanes[:, is_active]
            if not len(active):
                return np.where(edits <= limits, edits, -1)
            column_codes = self._stretches(shorter[active], start, _COLUMNS_PER_STEP)
            row_codes = self._stretches(
                longer[active],
                start - band_offsets[active],
                _COLUMNS_PER_STEP + lane_bits - 1,
            )
            band_windows = sliding_window_view(row_codes, lane_bits, axis=1).swapaxes(
                0, 1
            )
            matches = np.equal(band_windows, column_codes.T[:, :, None], order="C")

            # Hyyrö's notation: vp and vn mark positive and negative vertical deltas, hp marks
            # positive horizontal deltas, and d0 marks zero diagonal deltas.
            vp, vn, band_mask, diagonal_mask = map(_bytes_to_int, lanes)
            d0_counts = 0
            for column in np.packbits(matches, bitorder="little").reshape(
                _COLUMNS_PER_STEP, -1
            ):
                eq = _bytes_to_int(column)
                d0 = (((eq & vp) + vp ^ vp) | eq | vn) & band_mask
                d0_counts += d0 & diagonal_mask
                hp = vn | band_mask ^ (d0 | vp)
                d0_shifted = d0 >> 1 & band_mask
                vp = d0 & vp | band_mask ^ (d0_shifted | hp)
                vn = d0_shifted & hp

            shape = lanes.shape[1:]
            bit_pos = final_diagonal[active]
            lanes[0], lanes[1] = _int_to_bytes(vp, shape), _int_to_bytes(vn, shape)
            counters = np.take_along_axis(
                _int_to_bytes(d0_counts, shape), bit_pos[:, None] // 8 + [0, 1], 1
            )
            edits[active] += _COLUMNS_PER_STEP - (
                counters.view("<u2")[:, 0] >> bit_pos % 8
            )
