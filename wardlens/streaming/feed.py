"""Read incoming files as streams and run checkpointed streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardlens.session import ScratchScope, settings
from wardlens.sources.delimited import READ_OPTIONS, cast_field
from wardlens.sources.outputs import Outputs
from wardlens.sources.schemas import INPUT_SCHEMAS, columns_ddl

# State grows with the number of patients, so keep it on executor disk instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[int, DataFrame], None]


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads a table's new rows from files in ``<inbox>/<table>``.

    ``file_format`` is 'parquet', or 'csv' with all declared columns in schema order. Without a
    trigger ``interval``, such as '1 minute', a job processes the available files and returns.
    Restarted with the same output directory, it resumes from its checkpoint.
    """

    inbox: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        reader = self._reader(spark)
        path = f"{self.inbox}/{table}"
        schema = StructType.fromDDL(INPUT_SCHEMAS[table])
        if self.file_format != "csv":
            return reader.load(path, self.file_format, schema)
        raw_df = reader.options(**READ_OPTIONS).csv(
            path, columns_ddl(schema.names, "string")
        )
        return raw_df.select([cast_field(field) for field in schema])

    def run(
        self, stream: DataFrame, outputs: Outputs, write_batch: BatchWriter
    ) -> None:
        """Pass each batch's ID and rows to ``write_batch``. A restart may replay the last batch."""
        with ExitStack() as exit_stack:
            self._start_storing(
                exit_stack, stream, outputs, write_batch
            ).awaitTermination()

    def run_with_state(
        self,
        joined: DataFrame,
        stateful_transform: Callable[[DataFrame], DataFrame],
        outputs: Outputs,
        write_batch: BatchWriter,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Like :meth:`run`, but write the rows updated by ``stateful_transform``.

        The stateless stream ``joined`` runs as a separate query, so adaptive query execution can
        split a skewed key. Its rows are passed on exactly once through the staging table ``joined``.
        """
        staging_path = outputs.path("joined")
        staging_writer = joined.writeStream.format("parquet").option(
            "path", staging_path
        )
        if partition_by:
            staging_writer = staging_writer.partitionBy(*partition_by)
        with ExitStack() as exit_stack:
            staging_query = self._start(
                exit_stack, staging_writer, outputs.path("joined_checkpoint")
            )
            if not self.interval:
                staging_query.awaitTermination()
            staged = (
                self._reader(outputs.spark).schema(joined.schema).parquet(staging_path)
            )
            stateful_query = self._start_storing(
                exit_stack, stateful_transform(staged), outputs, write_batch
            )
            while not stateful_query.awaitTermination(1):
                if self.interval and staging_query.awaitTermination(1):
                    break

    def _start_storing(
        self,
        exit_stack: ExitStack,
        stream: DataFrame,
        outputs: Outputs,
        write_batch: BatchWriter,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchScope():
                write_batch(batch_id, batch_df)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        with settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
            return self._start(exit_stack, writer, outputs.path("checkpoint"))

    def _start(
        self, exit_stack: ExitStack, writer: DataStreamWriter, checkpoint_dir: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        exit_stack.callback(query.stop)
        return query
