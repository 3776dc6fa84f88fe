"""Count and locate text units (code points, words or lines) using cached content-defined chunks.

A rolling hash picks chunk boundaries from the content, so a passage is split into the same chunks
in every document that contains it. Each chunk is scanned once and cached as a summary that does not
depend on adjacent chunks. Prefix sums over the summaries give a text's unit count and identify the
single chunk that must be scanned to find where a given unit starts.
"""

from bisect import bisect_left, bisect_right
from collections import OrderedDict
from collections.abc import Callable
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# A chunk ends where the hash of its last 32 bytes has this many leading zero bits.
BOUNDARY_BITS = 9
MIN_CHUNK_BYTES = 64
MAX_CHUNK_BYTES = 4_096
MAX_CACHE_BYTES = 2**25

_HASH_WINDOW_BYTES = 32
_HASH_BATCH_BYTES = 2**18
_ENTRY_OVERHEAD_BYTES = 300
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) >> 32 for value in range(256)], np.uint32
)

_BYTE_VALUES = np.arange(256)
_IS_SPACE = np.isin(_BYTE_VALUES, list(b" \t\n\x0b\x0c\r"))
_IS_CHAR_START = _BYTE_VALUES & 0xC0 != 0x80

# Lookup table per unit type: whether a unit starts between a byte (row) and the next (column).
# Words include trailing whitespace, and lines their line feed. Offset 0 always starts a unit.
UNIT_STARTS = {
    "code points": np.tile(_IS_CHAR_START, (256, 1)),
    "words": np.outer(_IS_SPACE, ~_IS_SPACE),
    "lines": np.outer(_BYTE_VALUES == ord("\n"), np.ones(256, bool)),
}


def _find_content_boundaries(text: bytes) -> list[int]:
    """Return end offsets of windows whose Gear hash (``2 * hash + gear[byte]``) is a boundary."""
    data, offsets = np.frombuffer(text, np.uint8), []
    for start in range(0, len(data), _HASH_BATCH_BYTES):
        overlap = min(start, _HASH_WINDOW_BYTES)
        hashes = _GEAR_TABLE.take(data[start - overlap : start + _HASH_BATCH_BYTES])
        # Each step doubles the number of bytes covered by the rolling hash at every position.
        for span in (1, 2, 4, 8, 16):
            hashes[span:] += hashes[:-span] << span
        offsets += (
            np.flatnonzero(hashes[overlap:] < 2 ** (32 - BOUNDARY_BITS)) + start + 1
        ).tolist()
    return offsets


def find_chunk_boundaries(text: bytes) -> list[int]:
    """Return the start offset of each chunk, followed by the length of the text."""
    candidates = [*_find_content_boundaries(text), len(text)]
    boundaries = [0]
    while boundaries[-1] < len(text):
        next_boundary = candidates[
            bisect_left(candidates, min(boundaries[-1] + MIN_CHUNK_BYTES, len(text)))
        ]
        boundaries.append(min(next_boundary, boundaries[-1] + MAX_CHUNK_BYTES))
    return boundaries


class ChunkSummary(NamedTuple):
    """A chunk's code point count, number of unit starts after byte 0, and first and last bytes."""

    n_chars: int
    inner_starts: int
    first: int
    last: int


class ChunkCache:
    """LRU cache of chunk summaries, limited to ``capacity`` bytes.

    Chunks are looked up by ``digest`` and then compared by content, so hash collisions are safe.
    """

    def __init__(
        self,
        unit: str,
        capacity: int = MAX_CACHE_BYTES,
        digest: Callable[[bytes], int] = xxh3_64_intdigest,
    ):
        self.starts = UNIT_STARTS[unit]
        self.room = capacity
        self.digest = digest
        self.entries: OrderedDict[int, tuple[bytes, ChunkSummary]] = OrderedDict()
        self.hits = self.misses = 0

    def inner_starts(self, chunk: bytes) -> np.ndarray:
        """Return a mask of the bytes that start a unit, excluding the chunk's first byte."""
        data = np.frombuffer(chunk, np.uint8)
        return self.starts.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def summary(self, chunk: bytes) -> ChunkSummary:
        key = self.digest(chunk)
        cached_chunk, summary = self.entries.pop(key, (None, None))
        if cached_chunk is not None:
            self.room += len(cached_chunk) + _ENTRY_OVERHEAD_BYTES
        if cached_chunk == chunk:
            self.hits += 1
        else:
            self.misses += 1
            n_starts = int(np.count_nonzero(self.inner_starts(chunk)))
            summary = ChunkSummary(_count_chars(chunk), n_starts, chunk[0], chunk[-1])
        self.entries[key] = chunk, summary
        self.room -= len(chunk) + _ENTRY_OVERHEAD_BYTES
        while self.room < 0:
            _, (evicted_chunk, _) = self.entries.popitem(last=False)
            self.room += len(evicted_chunk) + _ENTRY_OVERHEAD_BYTES
        return summary


def _count_chars(text: bytes) -> int:
    return int(np.count_nonzero(_IS_CHAR_START.take(np.frombuffer(text, np.uint8))))


class ChunkedText:
    """UTF-8 text with prefix sums of the unit and code point counts of its chunks."""

    def __init__(self, text: bytes, cache: ChunkCache):
        self.text = text
        self.memo = cache
        self.borders = find_chunk_boundaries(text)
        summaries = [
            cache.summary(text[start:stop]) for start, stop in pairwise(self.borders)
        ]
        boundary_starts = [
            1,
            *(int(cache.starts[a.last, b.first]) for a, b in pairwise(summaries)),
        ]
        counts = (
            summary.inner_starts + starts_unit
            for summary, starts_unit in zip(summaries, boundary_starts)
        )
        self.units_before = list(accumulate(counts, initial=0))
        self.chars_before = list(
            accumulate((summary.n_chars for summary in summaries), initial=0)
        )
        self.n_units = self.units_before[-1]

    def locate(self, n_units: int) -> tuple[int, int]:
        """Return the length of the first ``n_units`` units in bytes and in code points."""
        if n_units >= self.n_units:
            return len(self.text), self.chars_before[-1]
        chunk_idx = bisect_right(self.units_before, n_units) - 1
        chunk = self.text[self.borders[chunk_idx] : self.borders[chunk_idx + 1]]
        # Index from the end of the chunk, so offset 0 is only selected if a unit starts there.
        offsets = [0, *(np.flatnonzero(self.memo.inner_starts(chunk)) + 1).tolist()]
        offset = offsets[n_units - self.units_before[chunk_idx + 1]]
        n_chars = self.chars_before[chunk_idx] + _count_chars(chunk[:offset])
        return self.borders[chunk_idx] + offset, n_chars
