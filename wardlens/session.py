"""Spark session setup, shared scratch storage, and partitioning and execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.filesystem import OwnedPath

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Compressed CSV and Parquet files can expand by this factor when loaded into a hash table.
_STORAGE_EXPANSION_FACTOR = 40

# Stack of active scopes, innermost last. Each entry lists that scope's scratch table paths.
_active_scopes: ContextVar[tuple[list[OwnedPath], ...]] = ContextVar(
    "scopes", default=()
)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("wardlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it survives executor loss.

    Storing it as Parquet enables column pruning downstream and lets Spark choose join strategies
    from its actual size. The files are deleted when the enclosing :class:`ScratchScope` exits, or
    at application exit if there is none.
    """
    spark = df.sparkSession
    scratch_dir = OwnedPath(spark, new_scratch_path(spark, "table"))
    try:
        df.write.parquet(scratch_dir.path, compression="zstd")
    finally:
        if scopes := _active_scopes.get():
            scopes[-1].append(scratch_dir)
        else:
            scratch_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted as each query ends, not on GC."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def size_checked_broadcasts(spark: SparkSession) -> AbstractContextManager:
    """Return a context that limits broadcast joins to tables that are small when decompressed.

    Spark estimates a scan from its compressed size, but the driver must hold all broadcast rows.
    Lowering the static threshold lets only tiny files qualify at planning time. Adaptive query
    execution (AQE) decides for other tables from their measured shuffle size.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    aqe_threshold_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": str(
            threshold // _STORAGE_EXPANSION_FACTOR
        ),
        aqe_threshold_key: spark.conf.get(aqe_threshold_key, None) or str(threshold),
    }
    return settings(spark, overrides)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` with eager shuffle cleanup, for queries with large shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


class ScratchScope:
    """Context manager that deletes, on exit, the tables :func:`materialize` wrote within it."""

    def __enter__(self) -> Self:
        self._outside, self._tables = copy_context(), []
        self._token = _active_scopes.set((*_active_scopes.get(), self._tables))
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the enclosing context so that it outlives this scope."""
        return self._outside.run(materialize, df)

    def __exit__(self, *exc_info) -> None:
        _active_scopes.reset(self._token)
        for table in self._tables:
            table.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a compute-heavy stage."""
    num_cores = spark.sparkContext.defaultParallelism
    # A cluster may scale up later, so also consider the configured shuffle partition count.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return num_cores if is_local(spark) else max(num_cores, shuffle_partitions)


def repartition_for_compute(df: DataFrame, key: str) -> DataFrame:
    """Repartition narrow rows across all cores by a unique key before expensive per-row work.

    AQE coalesces partitions by size, which would leave this work on only a few cores. The key is
    hashed so that Spark does not reuse an earlier shuffle on the same key instead.
    """
    return df.repartition(get_parallelism(df.sparkSession), F.xxhash64(key))


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to at least the shuffle partition count before a high-cardinality aggregation.

    AQE coalesces partitions by compressed size, but narrow rows take ten times that space in the
    aggregation's hash table. ``keys`` must be an evenly distributed subset of the grouping keys.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by an evenly distributed key if it has fewer partitions than cores.

    Large inputs already have enough partitions, so they are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def cache_per_worker[T](
    spark: SparkSession, content: bytes, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a getter that tasks call for a cached ``factory(content)``, such as a loaded model.

    The content is broadcast. Each Python worker builds the object once and caches it until the
    broadcast is evicted, which happens when the worker runs a task that does not use it.
    """
    broadcast_var = spark.sparkContext.broadcast({"content": content})

    def get_or_build() -> T:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = factory(broadcast_var.value["content"])
        return broadcast_var.value["built"]

    return get_or_build


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as fitted parameters or a training history."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
