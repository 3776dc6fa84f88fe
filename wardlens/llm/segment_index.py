"""Length-aware substring index for the edit-distance join: record encoding and partition matching.

A string that allows ``k`` edits is split into ``k + 1`` segments and treated as circular. In any
similar string, one segment then matches exactly, and the ``j`` segments after it contain at most
``j`` edits (the pigeonring principle of Qin and Xiao, 2018). A single segment is not selective in a
large corpus, but it is when combined with the next five.

A string must probe the index with every segment-width substring. Adjacent substrings usually share
an *anchor* (their minimizer, the n-gram with the smallest hash) and are shuffled as a single
26-byte record. The record is keyed by anchor, length class and position bucket. It stores 2-bit
codes for 64 characters and a ``spot`` field with the length and position quantized more finely.
Character codes, quantization and hashing can cause false positives but never false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product
from operator import and_

import numpy as np
import pyarrow as pa

# Minimum length of each length class. There are three classes per doubling of the length.
CLASS_STARTS = np.unique(np.ceil(2 ** (np.arange(99) / 3))).astype(np.int64)

# Fields: the two bit planes of the character codes, part of the key, bitmasks of the probe offsets
# (low byte) and indexed segment offsets (high byte), the source string's index, and the quantized
# length and position.
RECORD = np.dtype(
    {
        "names": ["low", "high", "key", "roles", "string", "spot"],
        "formats": ["<u8", "<u8", "<u2", "<u2", "<u4", "<u2"],
    }
)

_WINDOW_CHARS = 64
_PREFILTER_CHARS = 24
_MAX_SEED_CHARS = 9
_SUFFIX_CHARS = 5
_MIN_HOT_BUCKET_SIZE = 48
_BATCH_SIZE = 2**16
_PROBE_BATCH_SIZE = 2**14
_FILTER_BATCH_SIZE = 2**17
_FILTER_SEGMENTS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ``spot`` packs a length byte and a position byte, quantized to this many steps per edit limit.
# For similar strings, the difference in each byte then falls within 16 consecutive values.
_LENGTH_STEPS = 15
_POSITION_STEPS = 7
_OUT_OF_RANGE = 0xF0F0


@dataclass(frozen=True)
class EditTolerance:
    """Edit-distance threshold that defines when two strings are similar.

    Both must have at least ``min_chars`` characters. They may differ by one insertion, deletion or
    substitution per ``chars_per_edit`` characters of the shorter string, or by ``max_edits``,
    whichever is greater.
    """

    max_edits: int = 3
    min_chars: int = 32
    chars_per_edit: int = 10

    def __post_init__(self):
        if self.chars_per_edit < 2 or not 0 <= self.max_edits < self.min_chars:
            raise ValueError(f"A string must keep more than it may lose: {self}.")

    def limits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed, given the length of the shorter string."""
        return np.maximum(self.max_edits, lengths // self.chars_per_edit)

    def segment_spans(self, min_length: int) -> tuple[int, ...]:
        """Return the minimum width of 1, 2, ... consecutive segments at ``min_length`` or above."""
        worst_case_lengths = np.array(
            [min_length, min_length + -min_length % self.chars_per_edit]
        )
        spans = np.outer(range(1, _SUFFIX_CHARS + 2), worst_case_lengths) // (
            self.limits(worst_case_lengths) + 1
        )
        return tuple(spans.min(axis=1, initial=_WINDOW_CHARS).tolist())


def batch_slices(sizes: np.ndarray, batch_size: int = _BATCH_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes total about ``batch_size``, to bound memory."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + (starts + sizes - np.cumsum(sizes)).repeat(sizes)


def _expand_spans(
    starts: np.ndarray | int, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode inclusive ranges into parallel arrays of range indices and values."""
    sizes = (ends - starts + 1).clip(min=0)
    return np.arange(len(sizes)).repeat(sizes), concat_ranges(starts, sizes)


def _length_class(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(CLASS_STARTS, lengths, "right") - 1


def _position_bucket(positions: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return 2 * positions // CLASS_STARTS.take(classes)


def _bit_mask(n_bits: int, offset: int = 0) -> np.uint64:
    return np.uint64((1 << n_bits) - 1 << offset)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _shift_bits(bits: np.ndarray, shift: int) -> np.ndarray:
    if not shift:
        return bits
    return bits >> shift if shift > 0 else bits << -shift


def _match_seeds(
    indexed: np.ndarray,
    seeds: np.ndarray,
    is_also_probe: np.ndarray,
    probes: Iterable[tuple[np.ndarray, np.ndarray]],
    ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the indexed records, their seed ids, the probe records and their seed ids.

    Both sides are sorted by seed id. ``probes`` yields records with the seeds they look up, and
    ``is_also_probe`` flags the indexed records that look up their own seed. Most seeds occur in
    only one string and are dropped.
    """
    shift = 60 - len(seeds).bit_length()
    n_bits = len(ids).bit_length()
    hashes = seeds * _HASH_MULTIPLIER
    seed_mask = ~_bit_mask(n_bits + 2)
    seed_bitmap = np.zeros(2 ** (64 - shift), bool)
    seed_bitmap[(hashes >> shift).view(np.int64)] = True

    # Entry layout, from high to low bits: seed hash, two role flags, record index.
    probe_bit = _bit_mask(1, n_bits)
    indexed_bit = _bit_mask(1, n_bits + 1)
    entries = [
        hashes & seed_mask
        | indexed_bit
        | is_also_probe * probe_bit
        | indexed.view("u8")
    ]
    for records, probe_seeds in probes:
        hashes = probe_seeds * _HASH_MULTIPLIER
        hit_idx = seed_bitmap.take((hashes >> shift).view(np.int64)).nonzero()[0]
        hits = records.take(hit_idx).view("u8")
        entries.append(hashes.take(hit_idx) & seed_mask | probe_bit | hits)
    entries = np.sort(np.concatenate(entries))
    is_first = np.ones(len(entries) + 1, bool)
    is_first[1:-1] = entries[1:] ^ entries[:-1] > ~seed_mask
    shared_idx = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
    entries, seed_ids = (
        entries.take(shared_idx),
        np.cumsum(is_first.take(shared_idx)) - 1,
    )
    records = (entries & _bit_mask(n_bits)).view(np.int64)
    string_ids = ids.take(records)
    has_multiple_strings = np.zeros(len(shared_idx), bool)
    has_multiple_strings[
        seed_ids[1:][
            (seed_ids[1:] == seed_ids[:-1]) & (string_ids[1:] != string_ids[:-1])
        ]
    ] = True
    entries *= has_multiple_strings.take(seed_ids)
    sides = (np.flatnonzero(entries & role > 0) for role in (indexed_bit, probe_bit))
    return tuple(
        column.take(side) for side, column in product(sides, (records, seed_ids))
    )


def _text_to_bytes(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points ^ code_points >> 8).astype(np.uint8)


def fit_balanced_char_codes(sample: str = "") -> tuple[int, ...]:
    """Assign each character a 2-bit code so that the four codes are about equally frequent."""
    counts = np.bincount(_text_to_bytes(sample), minlength=256) + 1
    totals = [0] * 4
    codes = [0] * 256
    for char in np.argsort(-counts, kind="stable"):
        codes[char] = totals.index(min(totals))
        totals[codes[char]] += counts[char]
    return tuple(codes)


@dataclass(frozen=True)
class SegmentIndex:
    """Segment index probed by strings whose length class is in ``classes``.

    ``spans`` holds the tolerance's segment spans for the shortest indexed string.
    ``anchor_letters`` is the anchor length, at least four. Longer anchors produce more records but
    distribute them over more keys.
    """

    tolerance: EditTolerance
    classes: range
    spans: tuple[int, ...]
    anchor_letters: int = 4
    letter_bits: tuple[int, ...] = fit_balanced_char_codes()

    @property
    def width(self) -> int:
        """Length of the prefix that represents a segment."""
        return min(self.spans[0], _MAX_SEED_CHARS)

    @property
    def anchor(self) -> int:
        return min(max(self.anchor_letters, 4), self.width, 8)

    @property
    def lead(self) -> int:
        """Number of characters before the anchor in a record."""
        return self.width - self.anchor

    def records(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return 32-bit keys and their records, which reference ``strings`` by zero-based index."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        circular_strings = (
            s + (s * (_WINDOW_CHARS // len(s) + 1))[:_WINDOW_CHARS] for s in strings
        )
        chars = _text_to_bytes(
            "".join(["\0" * _MAX_SEED_CHARS, *circular_strings, "\0" * 64])
        )
        string_offsets = (
            _MAX_SEED_CHARS
            + np.cumsum(lengths + _WINDOW_CHARS)
            - lengths
            - _WINDOW_CHARS
        )

        n_substrings = lengths - self.width + 1
        anchors = self._anchors(chars).take(concat_ranges(string_offsets, n_substrings))
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        run_lengths = np.diff(run_starts, append=len(anchors))
        anchors = anchors[run_starts]
        substring_offsets = np.cumsum(n_substrings) - n_substrings
        string_idx = _expand_spans(
            0,
            np.diff(
                np.searchsorted(run_starts, substring_offsets), append=len(run_starts)
            )
            - 1,
        )[0]
        positions = (anchors & _bit_mask(32)).view(np.int64) - string_offsets[
            string_idx
        ]
        bit_offsets = run_starts - substring_offsets[string_idx] - positions + self.lead
        classes = _length_class(lengths)[string_idx]
        buckets = classes << 8 | _position_bucket(positions, classes)
        is_probe = (classes >= self.classes.start) & (classes < self.classes.stop)
        roles = ((1 << run_lengths) - 1 << bit_offsets) * is_probe

        limits = self.tolerance.limits(lengths)
        segment_string_idx, segment_nums = _expand_spans(0, limits)
        segment_starts = substring_offsets[segment_string_idx] + segment_nums * lengths[
            segment_string_idx
        ] // (limits[segment_string_idx] + 1)
        segment_runs = np.searchsorted(run_starts, segment_starts, "right") - 1
        index_bits = (
            256 << bit_offsets[segment_runs] + segment_starts - run_starts[segment_runs]
        )
        segment_idx, target_buckets = self._cells_of_partners(
            lengths[segment_string_idx], positions[segment_runs]
        )
        is_same_bucket = target_buckets == buckets[segment_runs[segment_idx]]
        roles[segment_runs[segment_idx[is_same_bucket]]] |= index_bits[
            segment_idx[is_same_bucket]
        ]

        run_idx = np.flatnonzero(roles)
        replicated_idx = segment_idx[~is_same_bucket]
        buckets = np.append(buckets[run_idx], target_buckets[~is_same_bucket]).view(
            np.uint64
        )
        roles = np.append(roles[run_idx], index_bits[replicated_idx])
        run_idx = np.append(run_idx, segment_runs[replicated_idx])
        keys = (anchors[run_idx] >> 32 | buckets << 32) * _HASH_MULTIPLIER
        keys = (keys ^ keys >> 32) * _HASH_MULTIPLIER
        low, high = self._windows(
            chars, (anchors[run_idx] & _bit_mask(32)) - np.uint64(self.lead)
        )
        string_idx = string_idx[run_idx]
        coords = self._spots(
            lengths[string_idx], positions[run_idx], buckets.view(np.int64) >> 8
        )
        return keys >> 32, np.rec.fromarrays(
            [low, high, keys >> 16, roles, string_idx, coords], RECORD
        )

    def _spots(
        self, lengths: np.ndarray, positions: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Quantize lengths and positions relative to their class's maximum edit limit, modulo 256.

        An edit changes the character count either before or after the anchor by at most one, so
        neither the sum nor the difference of the two counts changes by more than the limit.
        """
        limits = (self.tolerance.limits(CLASS_STARTS[1:]) + 1.0).take(classes)
        quantized_positions = np.floor(
            (2 * positions - lengths) * _POSITION_STEPS / limits
        ).astype(np.int64)
        return (lengths * _LENGTH_STEPS / limits).astype(
            np.int64
        ) & 255 | quantized_positions << 8

    def _anchors(self, chars: np.ndarray) -> np.ndarray:
        """Return each substring's anchor, packed as hash (high 32 bits) and position (low 32)."""
        hashes = (
            _sliding_uint64_view(chars) & _bit_mask(8 * self.anchor)
        ) * _HASH_MULTIPLIER & _bit_mask(32, 32)
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        covered = 0
        while step := min(covered + 1, self.lead - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _cells_of_partners(
        self, lengths: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each segment with every bucket where an equal-length or longer string may match it.

        A bucket combines a length class and a position bucket.
        """
        limits = self.tolerance.limits(lengths)
        min_classes = np.maximum(_length_class(lengths), self.classes.start)
        max_classes = np.minimum(_length_class(lengths + limits), self.classes[-1])
        segment_idx, classes = _expand_spans(min_classes, max_classes)
        min_positions = (positions - limits // 2).clip(min=0)
        max_positions = positions + limits
        pair_idx, position_buckets = _expand_spans(
            _position_bucket(min_positions[segment_idx], classes),
            _position_bucket(max_positions[segment_idx], classes),
        )
        return segment_idx[pair_idx], classes[pair_idx] << 8 | position_buckets

    def _windows(self, chars: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        codes = np.frombuffer(
            chars.tobytes().translate(bytes(self.letter_bits)), np.uint8
        )
        planes = (np.packbits(codes & bit, bitorder="little") for bit in (1, 2))
        byte_offsets = (starts >> 3).view(np.int64)
        bit_offsets = starts & 7
        return [
            _sliding_uint64_view(plane).take(byte_offsets + 1) << 8 - bit_offsets
            | plane.take(byte_offsets) >> bit_offsets
            for plane in planes
        ]

    def groups(self, records: np.ndarray, ids: np.ndarray) -> pa.Table:
        """Return candidate groups covering every similar pair whose segment is in this partition.

        ``ids`` holds the string id of each record. Each output row has a member's ``id`` and a
        ``label``, the smallest id in its group. Rows where the two are equal are omitted.
        """
        low, high, roles, coords = (
            records[field].copy() for field in ("low", "high", "roles", "spot")
        )
        signatures = (
            low & _bit_mask(_PREFILTER_CHARS)
            | (high & _bit_mask(_PREFILTER_CHARS)) << _PREFILTER_CHARS
        )
        signatures |= records["key"].astype(np.uint64) << 2 * _PREFILTER_CHARS
        key_mask = ~_bit_mask(2 * _PREFILTER_CHARS)
        half_width = self.width // 2
        group_tables = []

        def char_mask(offset: int, size: int) -> np.uint64:
            return _bit_mask(size, offset) | _bit_mask(size, offset + _PREFILTER_CHARS)

        def split_batches(
            record_idx: np.ndarray,
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            split_points = range(_PROBE_BATCH_SIZE, len(record_idx), _PROBE_BATCH_SIZE)
            return [
                (batch, signatures.take(batch))
                for batch in np.split(record_idx, split_points)
            ]

        for start in range(self.lead + 1):
            role_flags = roles >> start & 257
            indexed = np.flatnonzero(role_flags > 1)
            probe_only = np.flatnonzero(role_flags == 1)
            indexed_signatures, prefix_mask = signatures.take(
                indexed
            ), key_mask | char_mask(start, self.width)
            is_also_probe = role_flags.take(indexed) == 257
            probe_batches, indexed_batches = split_batches(probe_only), split_batches(
                indexed[is_also_probe]
            )
            # With one edit in the next segment, either its first half matches in place or its
            # second half matches with a shift of at most one character.
            first_half_mask = char_mask(start + self.width, half_width)
            second_half_mask = char_mask(
                start + self.width + half_width, self.width - half_width
            )
            for half_mask, shifts, first_edit_within in (
                (first_half_mask, [0], 0),
                (second_half_mask, [-1, 0, 1], half_width),
            ):
                probes = (
                    (
                        batch,
                        probe_signatures & prefix_mask
                        | _shift_bits(probe_signatures, shift) & half_mask,
                    )
                    for shift in shifts
                    for batch, probe_signatures in (
                        probe_batches + indexed_batches if shift else probe_batches
                    )
                )
                seed_matches = _match_seeds(
                    indexed,
                    indexed_signatures & (prefix_mask | half_mask),
                    is_also_probe,
                    probes,
                    ids,
                )
                matcher = _SegmentMatcher(
                    (low, high), ids, coords, start, self.spans, first_edit_within
                )
                group_tables.append(matcher.groups(*seed_matches))
        return (
            pa.concat_tables(group_tables)
            .group_by(["id", "label"], use_threads=False)
            .aggregate([])
        )


@dataclass(frozen=True)
class _SegmentMatcher:
    """Matches the records of one index partition for segments at character offset ``start``.

    If ``edited`` is nonzero, pairs that agree on that many characters after the segment were
    already handled by an earlier pass.
    """

    planes: tuple[np.ndarray, np.ndarray]
    ids: np.ndarray
    spots: np.ndarray
    start: int
    spans: tuple[int, ...]
    edited: int

    def groups(
        self,
        indexed: np.ndarray,
        indexed_seeds: np.ndarray,
        probes: np.ndarray,
        probe_seeds: np.ndarray,
    ) -> pa.Table:
        """Group each indexed record with its matching probes. ``indexed`` must be sorted by seed.

        A hot seed whose records mostly match each other, as with many near-duplicates, becomes one
        group without pairwise comparison. That also includes strings that share the seed by chance,
        increasingly so as the corpus grows, so small sets of near-duplicates are still compared.
        """
        bucket_sizes = np.bincount(
            indexed_seeds, minlength=probe_seeds.max(initial=0) + 1
        )
        adjacent_idx = np.flatnonzero(
            (indexed_seeds[1:] == indexed_seeds[:-1])
            & (bucket_sizes[indexed_seeds[1:]] >= _MIN_HOT_BUCKET_SIZE)
        )
        matched_seeds = indexed_seeds[
            adjacent_idx[self.fits(indexed[adjacent_idx], indexed[adjacent_idx + 1])]
        ]
        is_hot = (
            4 * np.bincount(matched_seeds, minlength=len(bucket_sizes)) > bucket_sizes
        )
        memberships = []
        for records, seed_ids in ((indexed, indexed_seeds), (probes, probe_seeds)):
            hot_idx = np.flatnonzero(is_hot.take(seed_ids))
            memberships.append((records[hot_idx], len(indexed) + seed_ids[hot_idx]))

        bucket_starts = (np.cumsum(bucket_sizes) - bucket_sizes).take(probe_seeds)
        n_candidates = (bucket_sizes * ~is_hot).take(probe_seeds)
        for candidate_idx, candidate_probes in self.screened(
            indexed, probes, bucket_starts, n_candidates
        ):
            match_idx = self.fits(indexed.take(candidate_idx), candidate_probes)
            memberships += [
                (candidate_probes[match_idx], candidate_idx[match_idx]),
                (indexed[candidate_idx[match_idx]], candidate_idx[match_idx]),
            ]

        records, group_ids = map(np.concatenate, zip(*memberships))
        member_ids = self.ids[records]
        labels = np.full(group_ids.max(initial=0) + 1, 2**63 - 1)
        np.minimum.at(labels, group_ids, member_ids)
        non_root_idx = np.flatnonzero(member_ids != labels[group_ids])
        return pa.table(
            {"id": member_ids[non_root_idx], "label": labels[group_ids[non_root_idx]]}
        )

    def screened(
        self,
        indexed: np.ndarray,
        probes: np.ndarray,
        bucket_starts: np.ndarray,
        n_candidates: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of prefiltered candidate pairs as (indices into ``indexed``, probes).

        Each probe is compared with a contiguous range of ``indexed``. The number of pairs sharing a
        seed is quadratic in the corpus size. A single subtraction rejects most of them on length or
        position. Nearly all others fail within the next two segments, which a 32-character check
        detects at a fraction of the cost of :meth:`fits`.
        """
        width = min(self.spans[0], _MAX_SEED_CHARS)
        spans = [min(span - width, 32) for span in self.spans[:_FILTER_SEGMENTS]]
        min_coords = self.spots.take(indexed) - (_POSITION_STEPS << 8)
        probe_coords = self.spots.take(probes)
        buffer = []
        for batch in batch_slices(n_candidates, _FILTER_BATCH_SIZE):
            candidate_idx, candidate_probes = concat_ranges(
                bucket_starts[batch], n_candidates[batch]
            ), probes[batch].repeat(n_candidates[batch])
            deltas = probe_coords[batch].repeat(n_candidates[batch]).view(
                "u1"
            ) - min_coords.take(candidate_idx).view("u1")
            in_range_idx = np.flatnonzero(deltas.view("u2") & _OUT_OF_RANGE == 0)
            candidate_idx, candidate_probes = candidate_idx.take(
                in_range_idx
            ), candidate_probes.take(in_range_idx)
            non_self_idx = np.flatnonzero(
                self.ids.take(indexed.take(candidate_idx))
                != self.ids.take(candidate_probes)
            )
            candidate_idx, candidate_probes = candidate_idx.take(
                non_self_idx
            ), candidate_probes.take(non_self_idx)
            planes = [
                (plane.take(records) >> self.start + width).astype(np.uint32)
                for records, plane in product(
                    (indexed.take(candidate_idx), candidate_probes), self.planes
                )
            ]
            passed_idx = _filter_by_edit_spans(planes, spans, 32, self.edited)
            buffer.append(
                (candidate_idx.take(passed_idx), candidate_probes.take(passed_idx))
            )
            if (
                batch.stop == len(n_candidates)
                or sum(len(chunk) for chunk, _ in buffer) >= _PROBE_BATCH_SIZE
            ):
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer = []

    def fits(self, indexed: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that match with at most one more edit per added segment."""
        sides = product((indexed, probes), self.planes)
        planes = [plane.take(records) >> self.start for records, plane in sides]
        has_mismatch = (planes[0] != planes[2]) | (planes[1] != planes[3])
        mismatch_idx = np.flatnonzero(has_mismatch)
        planes = [plane.take(mismatch_idx) for plane in planes]
        passed_idx = mismatch_idx.take(
            _filter_by_edit_spans(planes, self.spans, _WINDOW_CHARS - self.start)
        )
        return np.append(np.flatnonzero(~has_mismatch), passed_idx)


def _filter_by_edit_spans(
    planes: list[np.ndarray],
    spans: Sequence[int],
    n_chars: int,
    first_edit_within: int = 0,
) -> np.ndarray:
    """Return the indices of pairs that match ``spans[i]`` characters within ``i`` edits, for all i.

    ``planes`` holds the two bit planes of the left side, then those of the right. For each
    diagonal, a run of high bits marks the characters not yet reached with the edits so far.
    Characters beyond ``n_chars`` are treated as equal. If ``first_edit_within`` is nonzero, the
    first edit must occur within that many characters.
    """
    active_idx, frontier = None, [~np.zeros_like(planes[0])]
    for n_edits, span in enumerate(spans):
        left_low, left_high, right_low, right_high = planes
        is_eligible = (
            frontier[0] & (1 << first_edit_within) - 1 != 0
            if first_edit_within and n_edits == 1
            else True
        )
        if n_edits:
            # Each diagonal is reached by a deletion, a substitution or an insertion.
            previous, advanced = frontier, [row << 1 for row in frontier]
            frontier = [
                reduce(
                    and_,
                    advanced[max(i - 1, 0) : i + 1] + previous[i - 2 : max(i - 1, 0)],
                )
                for i in range(2 * n_edits + 1)
            ]
        for diagonal_idx, diagonal in enumerate(range(-n_edits, n_edits + 1)):
            mismatches = left_low ^ _shift_bits(right_low, diagonal)
            mismatches |= left_high ^ _shift_bits(right_high, diagonal)
            if (n_valid := n_chars - max(diagonal, 0)) < spans[-1]:
                mismatches &= (1 << n_valid) - 1
            mismatches &= frontier[diagonal_idx]
            mismatches |= -mismatches
            frontier[diagonal_idx] = mismatches
        if n_edits:
            passed_idx = np.flatnonzero(
                (reduce(and_, frontier) & (1 << span) - 1 == 0) & is_eligible
            )
            active_idx = (
                passed_idx if active_idx is None else active_idx.take(passed_idx)
            )
            if n_edits + 1 < len(spans):
                planes, frontier = (
                    [row.take(passed_idx) for row in rows]
                    for rows in (planes, frontier)
                )
    return active_idx
