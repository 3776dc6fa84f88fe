"""Exact top-k inner product search over a distributed M-tree, with subtrees built in the tasks.

The root is a bounded sample of pivots, each with a covering radius for its candidates. Candidates
are shuffled once into bounded-size shards, regardless of the number of queries. A query is routed
only to shards whose score upper bound reaches the k-th best score in the sample. Each task builds a
shard's tree once and streams the queries through it. A ranking window merges the per-shard results,
and Spark applies its limit before the shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.m_tree import PAGE_SIZE, MTree
from wardlens.llm.texts import SLICE_ROWS, arrow_schema, map_slices
from wardlens.operators.columns import with_column_evaluated_once, with_fields
from wardlens.session import materialize, get_parallelism

SHARD_ROWS = 8_192

# Maximum number of sampled candidates in the root index, which is broadcast.
ROOT_ROWS = 4_096

_HITS_SCHEMA = "query_id long, row_hash long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)
# Tolerance on score bounds, relative to the product of the norms. Far above any rounding error.
_EPSILON = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, as a double to allow any magnitude.

    Returns null if the vector is null or contains null, NaN or infinity.
    """

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2**53, F.floor(x).cast("double")).otherwise(x)

    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: safe_floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    valid_df = with_column_evaluated_once(typed_df, "vector", F.col("vector")).dropna()
    return valid_df.withColumn("row_hash", F.xxhash64("vec_id", "vector"))


@dataclass(frozen=True)
class _RootIndex:
    """Sampled candidates. The leading entries are pivots, each with a radius and a shard range."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    n_shards: np.ndarray

    def shards_for(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int
    ) -> pa.Array:
        """Return, for each query, the shards that may contain one of its top ``k`` candidates."""
        norms = np.linalg.norm(queries, axis=1)[:, None]
        scores = queries @ self.vectors.T
        margin = _EPSILON * norms * np.linalg.norm(self.vectors, axis=1)
        n_pivots = len(self.radii)
        upper_bounds = (scores + margin)[:, :n_pivots] + norms * self.radii * (
            1 + _EPSILON
        )
        lower_bounds = np.hstack([scores - margin, np.full((len(queries), k), -np.inf)])
        if excluded_ids is not None:
            lower_bounds[:, :-k][excluded_ids[:, None] == self.ids] = -np.inf
        pivot_mask = upper_bounds >= np.partition(lower_bounds, -k, axis=1)[:, [-k]]
        return pa.array(
            [np.flatnonzero(row.repeat(self.n_shards)) for row in pivot_mask]
        )


def _shard_candidates(
    candidates: DataFrame, n_rows: int, width: int, shard_rows: int
) -> tuple[DataFrame, _RootIndex]:
    """Assign each candidate to a ``shard`` of its nearest pivot. Large clusters get many shards."""
    sample = candidates.orderBy("row_hash").limit(ROOT_ROWS).toArrow().combine_chunks()
    vectors = _to_matrix(sample["vector"].chunk(0), width)
    n_pivots = min(ceil(2 * n_rows / shard_rows), len(vectors))
    pivots_bc = candidates.sparkSession.sparkContext.broadcast(vectors[:n_pivots])

    def find_nearest_pivot(batch: pa.ListArray) -> pa.StructArray:
        matrix = _to_matrix(batch, width)
        pivots = pivots_bc.value
        indices = (np.vecdot(pivots, pivots) - 2 * matrix @ pivots.T).argmin(axis=1)
        distances = np.linalg.norm(matrix - pivots[indices], axis=1)
        return pa.StructArray.from_arrays(
            [indices.astype(np.int32), distances], ["pivot", "away"]
        )

    nearest = map_slices(
        F.col("vector"), find_nearest_pivot, "struct<pivot: int, away: double>"
    )
    assigned = with_fields(candidates, nearest).withColumn(
        "row", F.monotonically_increasing_id()
    )
    assigned = materialize(assigned)
    radii = np.zeros(n_pivots)
    n_shards = np.zeros(n_pivots, int)
    for pivot, size, radius in (
        assigned.groupBy("pivot").agg(F.count("*"), F.max("away")).collect()
    ):
        radii[pivot], n_shards[pivot] = radius, ceil(size / shard_rows)
    stop, count = (
        F.lit(values)[F.col("pivot")] for values in (n_shards.cumsum(), n_shards)
    )
    sharded_df = assigned.withColumn(
        "shard", stop - 1 - F.pmod(F.xxhash64("row"), count)
    )
    return sharded_df, _RootIndex(sample["vec_id"].to_numpy(), vectors, radii, n_shards)


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted rows into small batches by ``turn``: a shard's candidates or its queries."""
    for chunk in chain.from_iterable(
        pa.table(batch).to_batches(SLICE_ROWS) for batch in batches
    ):
        groups = np.unique(
            chunk["turn"].to_numpy(), return_index=True, return_counts=True
        )
        yield from (
            (sort_key, chunk.slice(start, size))
            for sort_key, start, size in zip(*groups)
        )


def _search_queries(
    tree: MTree, queries: pa.RecordBatch, k: int, skip_own_id: bool
) -> Iterable[tuple]:
    keys = zip(queries["vec_id"].to_pylist(), queries["row_hash"].to_pylist())
    for key, query in zip(keys, _to_matrix(queries["vector"], tree.vectors.shape[1])):
        for vec_id, score in zip(
            *tree.search(query, k, key[0] if skip_own_id else None)
        ):
            if score > _INT64_INFO.max:
                raise OverflowError(
                    f"A score of query {key[0]} does not fit into 64 bits."
                )
            yield *key, vec_id, score if score >= _INT64_INFO.min else None


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each query's top candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and a ``vector`` from :func:`quantize`. Other columns are ignored,
    and rows with a null in either are dropped. If there are fewer than ``k`` candidates, all are
    returned. Ties are broken by the smaller id. The shorter of two vectors is zero-padded.
    Duplicate candidates each get their own rank. Duplicate queries are deduplicated, and different
    vectors with the same query id are ranked separately.

    Vectors of any magnitude are supported, and scores are exact. An error is raised if a score that
    would be returned overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    candidates = materialize(_filter_valid_vectors(candidates))
    n_rows, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    sharded_df, root = _shard_candidates(candidates, n_rows, width, shard_rows)
    root_bc = spark.sparkContext.broadcast(vars(root))
    hit_type = pa.struct(arrow_schema(_HITS_SCHEMA))

    def route_queries(batch: pa.StructArray) -> pa.Array:
        excluded_ids = batch.field("vec_id").to_numpy() if skip_own_id else None
        return _RootIndex(**root_bc.value).shards_for(
            _to_matrix(batch.field("vector"), width), excluded_ids, k
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sort_key, group in groupby(_iter_shard_batches(batches), itemgetter(0)):
            if sort_key % 2 == 0:
                shard = pa.concat_batches([batch for _, batch in group])
                tree = MTree(
                    shard["vec_id"].to_numpy(),
                    _to_matrix(shard["vector"], width),
                    page_size,
                )
                continue
            for _, batch in group:
                hits = pa.array(
                    list(_search_queries(tree, batch, k, skip_own_id)), hit_type
                )
                yield pa.RecordBatch.from_struct_array(hits)

    query_df = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("vector", F.slice("vector", 1, width))
    )
    shards = map_slices(F.struct("vec_id", "vector"), route_queries, "array<long>")
    query_df = query_df.withColumn("shards", shards).withColumn(
        "shard", F.explode("shards")
    )
    keyed_dfs = [
        df.select(
            "vec_id",
            "row_hash",
            "vector",
            "shard",
            (2 * df.shard + order).alias("turn"),
        )
        for order, df in enumerate([sharded_df, query_df])
    ]
    n_tasks = min(int(root.n_shards.sum()), 16 * get_parallelism(spark))
    partitioned_df = (
        keyed_dfs[0]
        .union(keyed_dfs[1])
        .repartitionById(n_tasks, F.col("shard").cast("int"))
    )
    rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    overflow_message = F.format_string(
        "A score of query %d does not fit into 64 bits.", "query_id"
    )
    return (
        partitioned_df.sortWithinPartitions("turn")
        .mapInArrow(search_partition, _HITS_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
        .withColumn("score", F.coalesce("score", F.raise_error(overflow_message)))
    )
