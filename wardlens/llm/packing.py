"""Pack documents into as few training sequences as possible, without unnecessary splits.

Only documents longer than a sequence are split. Pieces that do not fill a sequence are distributed
round-robin by length into bounded pools, so each pool has the corpus's length distribution and
packs nearly as well as the whole corpus would. Each pool is optimized by an island-model genetic
algorithm (:mod:`wardlens.llm.grouping`) with one Spark group per island. Between epochs, a shuffle
migrates each island's best packing to the next island in the ring.

Planning uses only lengths. Token ids are shuffled once, when they are joined with the plan.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.grouping import Island
from wardlens.llm.texts import arrow_schema, document_key, map_slices, utf8_bytes
from wardlens.llm.tokens import ID_TYPE, CachingEncoder
from wardlens.operators.columns import unused_name, with_fields
from wardlens.operators.groups import dedup_by_key
from wardlens.operators.ordering import rank_in_strata
from wardlens.session import materialize, cache_per_worker, get_parallelism

MAX_SEQUENCE_LENGTH = 1_024

_PIECES_SCHEMA = "array<struct<start: long, length: long, ids: binary>>"
_INDIVIDUALS_SCHEMA = """
    pool long, island int, sizes array<int>, bins array<int>, n_bins long, evenness long"""


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm parameters for sequence packing.

    A pool has up to ``pool_pieces`` pieces and evolves on ``islands`` islands. Each island keeps
    ``population`` packings and generates ``births`` offspring in each of the ``epochs``. The result
    is never worse than packing each pool with best-fit decreasing.
    """

    pool_pieces: int = 8_192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 50
    seed: int = 42

    def __post_init__(self):
        if min(self.pool_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(f"No count but the births may be below 1: {self}.")


def tokenize_and_split(
    docs: DataFrame, tokenizer: bytes, eos_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize ``text`` with a serialized ``tokenizers`` tokenizer and split oversized documents.

    ``eos_id`` is appended to every document, so a null or empty text is one token. Any document
    longer than ``capacity`` is split into full pieces, with the remainder in the first piece. The
    result has ``document``, ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``ids``
    (``ID_TYPE`` values as bytes). Duplicate rows are each processed, and other columns are not read.
    """
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer, CachingEncoder)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize
    pieces_type = arrow_schema(f"pieces {_PIECES_SCHEMA}").field(0).type

    def split_ids(ids: bytes) -> list[tuple[int, int, bytes]]:
        n_ids = len(ids) // itemsize
        bounds = pairwise(
            [0, *range(n_ids % capacity or capacity, n_ids + 1, capacity)]
        )
        return [
            (start, stop - start, ids[start * itemsize : stop * itemsize])
            for start, stop in bounds
        ]

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = get_encoder().encode(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
        return pa.array([split_ids(ids + eos_bytes) for ids in encoded], pieces_type)

    pieces = map_slices(utf8_bytes(), encode_and_split, _PIECES_SCHEMA)
    tokenized = docs.select(document_key().alias("document"), pieces.alias("pieces"))
    exploded = tokenized.select(
        "document", F.posexplode("pieces").alias("piece", "content")
    )
    return exploded.select("document", "document.doc_id", "piece", "content.*")


def evolve_island(
    rows: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> list[tuple]:
    """Run one epoch. Return the new population, plus its best packing as the next island's migrant."""
    pool = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes = rows["sizes"].drop_null()[0].values.to_numpy()
    island = Island(
        sizes, capacity, np.random.default_rng([config.seed, pool, island_id, epoch])
    )
    # Row order after a shuffle is nondeterministic, so sort to keep the result reproducible.
    incoming = sorted(
        (bins.values.to_numpy() for bins in rows["bins"].drop_null()), key=bytes
    )
    initial_population = incoming or island.found_population(config.population)
    best, *others = island.evolve(initial_population, config.population, config.births)

    outgoing = [
        (island_id, sizes, best),
        ((island_id + 1) % config.islands, None, best),
    ]
    outgoing += [(island_id, None, packing) for packing in others]
    return [(pool, *record, *island.cost(record[-1])) for record in outgoing]


def _run_epoch(
    individuals: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    schema = arrow_schema(_INDIVIDUALS_SCHEMA)

    def evolve(rows: pa.Table) -> pa.Table:
        columns = zip(*evolve_island(rows, capacity, config, epoch))
        return pa.Table.from_pydict(dict(zip(schema.names, columns)), schema)

    # Islands are small but CPU-heavy, so set the partition count explicitly, not by data size.
    partitioned = individuals.repartition(
        get_parallelism(individuals.sparkSession), "pool", "island"
    )
    return partitioned.groupBy("pool", "island").applyInArrow(
        evolve, _INDIVIDUALS_SCHEMA
    )


def _pack_pools(pooled: DataFrame, capacity: int, config: EvolutionConfig) -> DataFrame:
    """Return the ``bin`` for each ``pool`` and ``slot``, from the best packing across islands."""
    lengths_by_slot = F.sort_array(F.collect_list(F.struct("slot", "length")))["length"]
    individuals = (
        pooled.groupBy("pool")
        .agg(lengths_by_slot.cast("array<int>").alias("sizes"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
        .withColumn("bins", F.lit(None).cast("array<int>"))
    )
    for epoch in range(config.epochs):
        individuals = _run_epoch(individuals, capacity, config, epoch)
    best = dedup_by_key(
        individuals.drop("sizes"), ["pool"], ["n_bins", "evenness", "bins"]
    )
    return materialize(best.select("pool", F.posexplode("bins").alias("slot", "bin")))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``document``, a ``piece`` and a ``length``.

    A sequence's pieces are contiguous from offset 0, longest first, and total at most ``capacity``
    tokens. Sequence ids may have gaps. Length ties are broken by document, so the result does not
    depend on partitioning or row order. Duplicate rows are each packed, other columns pass through,
    and empty input gives empty output. A null or out-of-range length raises an error.
    """
    row_id_col = unused_name(pieces, "_row")
    plan_col = unused_name(pieces, "_plan")
    indexed = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    length_error = F.raise_error(f"A piece must have 1 to {capacity} tokens.")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        length_error
    )
    projected = indexed.select(
        F.col(row_id_col).alias("row"), length.alias("length"), "document", "piece"
    )

    is_full = F.col("length") == capacity
    order = [-F.col("length"), "document", "piece", "row"]
    ranked, counts = rank_in_strata(projected, is_full, order, "seat")
    n_full = counts.get(True, 0)
    n_pools = ceil(counts.get(False, 1) / config.pool_pieces)
    pooled = ranked.filter(~is_full).selectExpr(
        "row", "length", f"seat % {n_pools} AS pool", f"int(seat div {n_pools}) AS slot"
    )
    packed = pooled.join(_pack_pools(pooled, capacity, config), ["pool", "slot"])

    sequence_id = n_full + F.col("bin").cast("long") * n_pools + F.col("pool")
    sequence_window = Window.partitionBy("pool", "bin").orderBy("slot")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    full_pieces = ranked.filter(is_full).select("row", "seat", F.lit(0))
    placements = (
        packed.select("row", sequence_id, offset)
        .union(full_pieces)
        .toDF(row_id_col, "sequence_id", "offset")
    )
    placements = materialize(
        placements.select(row_id_col, F.struct("sequence_id", "offset").alias(plan_col))
    )
    return with_fields(indexed.join(placements, row_id_col), F.col(plan_col)).drop(
        row_id_col, plan_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``n_tokens``, ``ids`` and ``pieces``.

    Piece offsets mark the boundaries that attention should not cross. Sequences are not padded.
    """
    metadata = F.struct("offset", "length", "doc_id", "piece").alias("described")
    parts = F.sort_array(F.collect_list(F.struct(metadata, "ids"))).alias("parts")
    # array_join accepts strings but not binaries; the casts leave the bytes unchanged.
    ids = F.array_join(F.col("parts.ids").cast("array<string>"), "").cast("binary")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.withColumns({"ids": ids, "pieces": F.col("parts.described")}).drop(
        "parts"
    )
