"""Edit-distance self-join that finds each string's earliest preceding match, based on Pass-Join.

The segment index (:mod:`wardlens.llm.segment_index`) is partitioned by key, and only its compact
records are shuffled. It produces groups of candidate strings. Most strings belong to no group and
are never shuffled. The rest are first compared with their earliest candidate, which resolves almost
all of a large cluster of near-duplicates. Heavily overlapping groups are then merged, and the
unresolved strings are compared with the earlier members of their groups.

No step introduces false negatives, and pairs are never materialized as rows. Runtime is quadratic
only among strings that share a passage but do not match. Those are split into tiles and pruned in
bulk by :mod:`wardlens.llm.piece_filter`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.llm.edit_distance import EncodedStrings
from wardlens.llm.piece_filter import PieceFilter
from wardlens.llm.segment_index import (
    CLASS_STARTS,
    RECORD,
    SegmentIndex,
    EditTolerance,
    fit_balanced_char_codes,
    concat_ranges,
    batch_slices,
)
from wardlens.llm.texts import SLICE_ROWS
from wardlens.operators.columns import union_all
from wardlens.operators.joins import lookup_join, prefilter_by_keys
from wardlens.operators.ordering import assign_index
from wardlens.session import (
    ScratchScope,
    eager_shuffle_cleanup,
    materialize,
    materialize_and_free_shuffles,
    get_parallelism,
)

_BLOCK_CHARS = 2**21
_SEARCH_BATCH_BYTES = 2**23
_SAMPLES_PER_FRAGMENT = 2**15
_STRING_SAMPLE_SIZE = 2_000
_SMALL_TILE_THRESHOLD = 2**18
_FILTER_BATCH_CHARS = 2**18
_FILTER_BATCH_STRINGS = 2**10
_VERIFY_BATCH_CHARS = 2**21
_VERIFY_BATCH_PAIRS = 2**18


@dataclass(frozen=True)
class PartitionSizes:
    """Partition sizes in characters. They do not affect the result.

    A task holds the index records for about ``fragment`` characters, or two tiles of a group's
    strings with up to ``tile`` characters each. Length classes are processed in passes, so shuffle
    files hold only an eighth of the index at a time, or the records for ``turn`` characters if that
    is larger.
    """

    fragment: int = 2**20
    tile: int = 2**23
    turn: int = 2**25


def _decode_strings(strings: pa.Array) -> list[str]:
    return [raw.decode(errors="replace") for raw in strings.to_pylist()]


def _plan_passes(
    strings: DataFrame, sizes: PartitionSizes
) -> Iterator[tuple[range, int]]:
    """Yield the range of length classes and the character count for each of up to 16 passes."""
    lower_bounds = F.filter(F.lit(CLASS_STARTS), lambda start: start <= F.col("length"))
    chars_by_length = strings.groupBy("length").agg(F.sum("length").alias("chars"))
    class_sizes = sorted(
        chars_by_length.groupBy(F.size(lower_bounds) - 1).sum("chars").collect()
    )
    max_chars = max(sum(n for _, n in class_sizes) / 8, sizes.turn)
    first_class = 0
    n_chars = 0
    for class_idx, class_chars in class_sizes:
        if n_chars and n_chars + class_chars > max_chars:
            yield range(first_class, class_idx), n_chars
            first_class, n_chars = class_idx, 0
        n_chars += class_chars
    yield range(first_class, len(CLASS_STARTS) - 1), n_chars


def _pack_block(
    block: pa.RecordBatch, index: SegmentIndex, n_fragments: int
) -> pa.RecordBatch:
    """Pack the index records for a block of strings into one row per target fragment."""
    ids, record_batches = block["id"].to_numpy(), []
    for batch_slice in batch_slices(block["length"].to_numpy()):
        keys, records = index.records(_decode_strings(block["string"][batch_slice]))
        records["string"] = ids[batch_slice].take(records["string"])
        record_batches.append(
            (keys * np.uint64(n_fragments) >> 32, records.view(f"V{RECORD.itemsize}"))
        )
    fragments, records = map(np.concatenate, zip(*record_batches))
    order = np.argsort(fragments.astype(np.min_scalar_type(n_fragments)), kind="stable")
    counts = np.bincount(fragments.view(np.int64))
    fragment_ids = np.flatnonzero(counts)
    offsets = np.cumsum([0, *counts[fragment_ids] * RECORD.itemsize], dtype=np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(fragment_ids), buffers)
    base = np.full(len(fragment_ids), ids[0] >> 32 << 32)
    return pa.record_batch({"fragment": fragment_ids, "base": base, "records": packed})


def _build_packed_records(
    strings: DataFrame, index: SegmentIndex, n_fragments: int
) -> DataFrame:
    """Build index records packed by ``fragment``, with string ids stored relative to ``base``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases = batch["id"].to_numpy() >> 32
            for base_batch in (
                batch.filter(bases == base) for base in np.unique(bases)
            ):
                for block_slice in batch_slices(
                    base_batch["length"].to_numpy(), _BLOCK_CHARS
                ):
                    yield _pack_block(base_batch[block_slice], index, n_fragments)

    projected = strings.select("id", "string", "length")
    return projected.mapInArrow(
        pack_batches, "fragment long, base long, records binary"
    )


def _split_skewed_fragments(
    packed: DataFrame, sampled: DataFrame, max_sampled_bytes: float
) -> DataFrame:
    """Salt fragments skewed by hot keys, adding a ``parts`` key for every pair of salt values."""
    n_parts = F.ceil(F.sum(F.length("records")) / max_sampled_bytes).alias("n_parts")
    skewed = materialize(sampled.groupBy("fragment").agg(n_parts).where("n_parts > 2"))
    n_parts = F.coalesce("n_parts", F.lit(1))
    other_salt = F.col("other")
    salt = F.when(n_parts > 1, F.pmod(F.xxhash64("records"), n_parts)).otherwise(0)
    pair_key = F.least(salt, other_salt) * n_parts + F.greatest(salt, other_salt)
    return (
        lookup_join(packed, skewed, ["fragment"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .select("fragment", pair_key.alias("parts"), "base", "records")
    )


def _find_groups_for_length_classes(
    strings: DataFrame,
    classes: range,
    n_chars: int,
    char_codes: tuple[int, ...],
    tolerance: EditTolerance,
    sizes: PartitionSizes,
) -> DataFrame:
    """Return groups (``id``, ``label``) covering all matches whose longer string is in ``classes``."""
    start, stop = (
        int(CLASS_STARTS[class_idx]) for class_idx in (classes.start, classes.stop)
    )
    min_length = max(start - int(tolerance.limits(start)), tolerance.min_chars)
    strings = strings.where(F.col("length").between(min_length, stop - 1))

    # Each extra anchor character gives about four times as many keys to partition the index by.
    spans = tolerance.segment_spans(min_length)
    n_fragments = n_chars // sizes.fragment + 1
    index = SegmentIndex(
        tolerance, classes, spans, n_fragments.bit_length() // 2, char_codes
    )

    sample_fraction = min(_SAMPLES_PER_FRAGMENT / sizes.fragment, 1.0)
    packed, sampled = (
        _build_packed_records(df, index, n_fragments)
        for df in (strings, strings.sample(sample_fraction, 0))
    )
    salted = _split_skewed_fragments(
        packed, sampled, sample_fraction * sizes.fragment * RECORD.itemsize
    )

    def search_fragment(fragment: pa.Table) -> pa.Table:
        buffers = [row.as_buffer() for row in fragment["records"]]
        records = np.frombuffer(b"".join(buffers), RECORD)
        bases = (
            fragment["base"]
            .to_numpy()
            .repeat([len(buffer) // RECORD.itemsize for buffer in buffers])
        )
        return index.groups(records, bases + records["string"])

    n_partitions = max(get_parallelism(strings.sparkSession), ceil(n_fragments / 4))
    fragments = salted.repartition(n_partitions, "fragment", "parts").groupBy(
        "fragment", "parts"
    )
    return materialize_and_free_shuffles(
        fragments.applyInArrow(search_fragment, "id long, label long").distinct()
    )


def _find_candidate_groups(
    strings: DataFrame, tolerance: EditTolerance, sizes: PartitionSizes
) -> DataFrame:
    """Return the ``id`` and group ``label`` of every member of a candidate group."""
    # Any coarse character encoding gives the same result; a balanced one minimizes candidates.
    sample_rows = strings.select(F.substring("string", 1, 256)).take(
        _STRING_SAMPLE_SIZE
    )
    char_codes = fit_balanced_char_codes(
        b"".join(raw for (raw,) in sample_rows).decode(errors="replace")
    )
    edges = union_all(
        _find_groups_for_length_classes(
            strings, classes, n_chars, char_codes, tolerance, sizes
        )
        for classes, n_chars in _plan_passes(strings, sizes)
    )
    return edges.select(
        F.explode(F.array("id", "label")).alias("id"), "label"
    ).distinct()


def _find_tile_starts(rows: pa.Table) -> np.ndarray:
    labels = rows["label"].to_numpy()
    cells = rows["cell"].to_numpy()
    return np.flatnonzero(
        np.append(True, (labels[1:] != labels[:-1]) | (cells[1:] != cells[:-1]))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of a few megabytes without splitting any tile."""
    buffered, n_bytes = [], 0
    for chunk in chain.from_iterable(
        pa.table(batch).to_batches(SLICE_ROWS) for batch in batches
    ):
        buffered.append(chunk)
        if (n_bytes := n_bytes + chunk.nbytes) >= _SEARCH_BATCH_BYTES:
            rows = pa.Table.from_batches(buffered)
            if last_tile_start := _find_tile_starts(rows)[-1]:
                yield rows[:last_tile_start]
            buffered = rows[last_tile_start:].to_batches()
            n_bytes = 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _generate_candidate_pairs(
    rows: pa.Table, piece_filter: PieceFilter, is_unmatched: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays pairing unmatched rows with earlier indexed candidates in the same tile.

    Each row probes the indexed rows block by block, earliest first.
    """
    starts = _find_tile_starts(rows)
    sizes = np.diff(starts, append=len(rows))
    ends = (starts + sizes).repeat(sizes)

    # Small tiles share a block, and filtering is more selective when its string lengths are similar.
    order = np.argsort(
        np.maximum.reduceat(piece_filter.lengths, starts).repeat(sizes), kind="stable"
    )
    indexed = np.flatnonzero(rows["indexed"].to_numpy()[order])
    weights = piece_filter.lengths[order[indexed]].clip(
        min=_FILTER_BATCH_CHARS // _FILTER_BATCH_STRINGS
    )
    for block_slice in batch_slices(weights, _FILTER_BATCH_CHARS):
        block, (first, last) = (
            order[indexed[block_slice]],
            indexed[block_slice][[0, -1]],
        )
        later_rows = order[first + 1 : last + ends[block[-1]] - block[-1]]
        for later, earlier in piece_filter.pairs(
            later_rows[is_unmatched[later_rows]], block
        ):
            yield np.stack([later, earlier])[
                :, (earlier < later) & (later < ends[earlier])
            ]


def _batch_pairs(
    pair_arrays: Iterator[np.ndarray], lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Concatenate pair arrays into verification batches, sized by pair and character count."""
    buffered = []
    seen = np.zeros(len(lengths), bool)
    fill_ratio = 0
    for pairs in filter(np.size, pair_arrays):
        buffered.append(pairs)
        new_rows = np.unique(pairs[~seen[pairs]])
        seen[new_rows] = True
        fill_ratio += (
            lengths[new_rows].sum() / _VERIFY_BATCH_CHARS
            + pairs.shape[1] / _VERIFY_BATCH_PAIRS
        )
        if fill_ratio >= 1:
            yield np.hstack(buffered)
            buffered = []
            seen = np.zeros_like(seen)
            fill_ratio = 0
    if buffered:
        yield np.hstack(buffered)


def _find_first_matches(
    column: pa.ChunkedArray, pairs: np.ndarray, tolerance: EditTolerance
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Verify candidate pairs, yielding the later rows, their earliest matches and edit distances.

    All rows are first checked against their earliest candidate in one batch. Unmatched rows then
    try exponentially more candidates per round.
    """
    is_used = np.bincount(pairs.ravel(), minlength=len(column)) > 0
    strings = EncodedStrings(_decode_strings(column.filter(is_used)))
    row_indices = np.flatnonzero(is_used)
    later, earlier = (np.cumsum(is_used) - 1)[pairs]
    later, earlier = np.divmod(np.sort(later << 32 | earlier), 2**32)
    candidate_ranks = concat_ranges(0, np.bincount(later))
    rank_limit = 1
    while len(later):
        left = later[candidate_ranks < rank_limit]
        right = earlier[candidate_ranks < rank_limit]
        limits = tolerance.limits(
            np.minimum(strings.lengths[left], strings.lengths[right])
        )
        edits = strings.distances(left, right, limits)
        matches = np.flatnonzero(edits >= 0)
        first_matches = matches[np.unique(left[matches], return_index=True)[1]]
        yield row_indices[left[first_matches]], row_indices[
            right[first_matches]
        ], edits[first_matches]
        is_pending = (candidate_ranks >= rank_limit) & ~np.isin(
            later, left[first_matches]
        )
        later = later[is_pending]
        earlier = earlier[is_pending]
        candidate_ranks = candidate_ranks[is_pending]
        rank_limit *= 8


def _search_tiles(rows: pa.Table, tolerance: EditTolerance) -> pa.Table:
    """Match each probe row to the earliest preceding indexed row in its tile within tolerance."""
    piece_filter = PieceFilter(rows["string"], tolerance)
    is_unmatched = rows["probes"].to_numpy().copy()
    match_indices = np.full(len(rows), -1)
    distances = np.zeros(len(rows), np.int32)
    for pairs in _batch_pairs(
        _generate_candidate_pairs(rows, piece_filter, is_unmatched),
        piece_filter.lengths,
    ):
        for later, earlier, edits in _find_first_matches(
            rows["string"], pairs, tolerance
        ):
            match_indices[later], distances[later], is_unmatched[later] = (
                earlier,
                edits,
                False,
            )

    matched = np.flatnonzero(match_indices >= 0)
    positions = rows["place"]
    columns = [
        positions.take(matched),
        positions.take(match_indices[matched]),
        distances[matched],
    ]
    return pa.table(
        [rows["rank"].take(matched), *columns], ["rank", "place", "earlier", "edits"]
    )


def _assign_tiles(members: DataFrame, tile_chars: int) -> DataFrame:
    """Replicate each group's members to the grid cells in which they probe or are indexed.

    Each group is partitioned as a grid. A member probes one column and is indexed in one row, so
    each probe/indexed pair shares exactly one cell and no task holds all of a skewed group.
    """

    def count_tiles(role: str) -> Column:
        total_chars = F.sum(F.when(F.col(role), F.col("length")))
        return F.least(F.ceil(total_chars / tile_chars), F.count_if(role))

    grids = members.groupBy("label").agg(count_tiles("probes"), count_tiles("indexed"))
    grids = grids.toDF("label", "width", "height").where("width > 0 AND height > 0")
    width = F.col("width")
    height = F.col("height")
    cell = F.col("cell")
    column = F.pmod(F.xxhash64("id"), width)
    row_start = F.pmod(F.hash("id"), height) * width
    probe_cells = F.when(F.col("probes"), F.sequence(column, width * height - 1, width))
    index_cells = F.when(F.col("indexed"), F.sequence(row_start, row_start + width - 1))
    return (
        lookup_join(members, grids, ["label"])
        .withColumn(
            "cell",
            F.explode(
                F.coalesce(
                    F.array_union(probe_cells, index_cells), probe_cells, index_cells
                )
            ),
        )
        .select(
            *("id", "rank", "label", "cell"),
            (F.col("probes") & (cell % width == column)).alias("probes"),
            (F.col("indexed") & (cell - cell % width == row_start)).alias("indexed"),
        )
    )


def _search_groups(
    members: DataFrame, strings: DataFrame, tolerance: EditTolerance, tile_chars: int
) -> DataFrame:
    """Return the earliest matching ``indexed`` member per tile for each member that ``probes``."""
    output_template = strings.selectExpr(
        "0L AS rank", "place", "place AS earlier", "0 AS edits"
    )
    output_schema = to_arrow_schema(output_template.schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            yield from _search_tiles(rows, tolerance).cast(output_schema).to_batches()

    tiles = lookup_join(
        _assign_tiles(members, tile_chars), strings.drop("length"), ["id"]
    )
    partitioned = tiles.repartition(
        get_parallelism(strings.sparkSession), "label", "cell"
    )
    return partitioned.sortWithinPartitions("label", "cell", "rank").mapInArrow(
        search_partition, output_template.schema
    )


def _with_roles(members: DataFrame, probes: Column | bool, indexed: bool) -> DataFrame:
    roles = F.lit(probes).alias("probes"), F.lit(indexed).alias("indexed")
    return members.select("rank", "label", *roles)


def _merge_groups_by_leader(members: DataFrame) -> DataFrame:
    """Merge groups in which a majority of members have the same ``leader``.

    Each segment of a shared passage produces a group with nearly the same members. Merging them
    preserves all their pairs, and each string is then shuffled and compared about once.
    """
    leader_counts = members.groupBy("label", "leader").count()
    has_majority = 2 * F.max("count") > F.sum("count")
    merged_label = F.when(has_majority, F.max_by("leader", "count")).otherwise(
        F.col("label")
    )
    joined = lookup_join(
        members,
        leader_counts.groupBy("label").agg(merged_label.alias("home")),
        ["label"],
    )
    return joined.drop("label").withColumnRenamed("home", "label").distinct()


def find_candidates(
    strings: DataFrame,
    scratch: ScratchScope,
    tolerance: EditTolerance,
    sizes: PartitionSizes = PartitionSizes(),
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate group memberships and the strings that belong to any group.

    ``strings`` is a table from :func:`store_strings`. Both results outlive ``scratch``, so that
    table can be deleted before the groups are searched.
    """
    valid_utf8 = F.make_valid_utf8("string").cast("binary").alias("string")
    strings = strings.where(F.col("length") >= tolerance.min_chars)
    strings = strings.select("id", "place", valid_utf8, "length")
    with eager_shuffle_cleanup(strings.sparkSession):
        members = scratch.keep(_find_candidate_groups(strings, tolerance, sizes))
        return members, scratch.keep(prefilter_by_keys(strings, members, "id"))


def find_earliest_matches(
    members: DataFrame,
    strings: DataFrame,
    tolerance: EditTolerance,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Find the earliest preceding match, by ``place``, for each string from :func:`find_candidates`.

    The result has columns ``place``, ``earlier`` and ``edits``. Unmatched strings are omitted.
    """
    ranked = assign_index(strings.drop("string"), ["place"], "rank").drop("place")
    members = materialize_and_free_shuffles(
        members.join(ranked, "id").select("rank", "label")
    )

    # A string is replicated once per tile of its group, so scale tile size with the data per task.
    chars_per_task = (ranked.agg(F.sum("length")).first()[0] or 0) // get_parallelism(
        strings.sparkSession
    )
    tile_chars = min(max(chars_per_task, _SMALL_TILE_THRESHOLD), sizes.tile)

    def find_matches(roles: DataFrame) -> DataFrame:
        return _search_groups(
            materialize_and_free_shuffles(roles.join(ranked, "rank")),
            strings,
            tolerance,
            tile_chars,
        )

    # Try each string's leader (the earliest member of all its groups) first: no match can be earlier.
    min_ranks = members.groupBy("label").agg(F.min("rank").alias("first"))
    members = lookup_join(members, min_ranks, ["label"]).selectExpr(
        "rank", "first AS label"
    )
    leader = F.min("label").over(Window.partitionBy("rank"))
    members = materialize_and_free_shuffles(
        members.repartition("rank").distinct().withColumn("leader", leader)
    )
    followers = members.where("label = leader AND rank != leader")
    leaders = followers.selectExpr("label AS rank", "label").distinct()
    leader_groups = _with_roles(followers, True, False).union(
        _with_roles(leaders, False, True)
    )
    leader_matches = materialize_and_free_shuffles(find_matches(leader_groups))

    is_unmatched = (F.col("rank") != F.col("leader")) & F.isnull("edits")
    members = _with_roles(
        _merge_groups_by_leader(members).join(leader_matches, "rank", "left"),
        is_unmatched,
        True,
    )
    earliest_match = F.min(F.struct("earlier", "edits")).alias("best")
    remaining_matches = find_matches(members).groupBy("place").agg(earliest_match)
    return leader_matches.drop("rank").unionByName(
        remaining_matches.select("place", "best.*")
    )


def store_strings(strings: DataFrame) -> DataFrame:
    """Materialize rows with a ``string`` and a unique ``place``, adding ``id`` and ``length``.

    Rows are sorted by length within each file, so reading one length class can skip the others.
    """
    length = F.length(F.make_valid_utf8("string"))
    sorted_strings = strings.withColumn("length", length).sortWithinPartitions("length")
    return materialize_and_free_shuffles(
        sorted_strings.withColumn("id", F.monotonically_increasing_id())
    )
