"""File stream source and helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from pushback.schema import FLIGHT_COLUMNS, TABLE_SCHEMAS, to_ddl
from pushback.settings import STATE_PARTITIONS
from pushback.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    drop_corrupt_records,
    add_file_metadata,
    read_header,
    read_text,
    require_columns,
    cast_columns_by_name,
)
from pushback.sources.lake import Dataset, Lake

# By default Spark ignores files over a week older than the newest one, and moved files keep their modification time.
UNLIMITED_FILE_AGE = "36500d"
_FAILURE_CHECK_SECONDS = 5
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# A cluster that is still starting reports fewer cores than it will have.
_MIN_CORES = 8

_shuffle_partitions_lock = RLock()


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory that is scanned recursively for new files. Files must be complete when they appear.

    With a `poll_interval` such as "1 minute", a job runs until it is stopped. Without one, it processes the
    available files and exits, which suits scheduled runs.

    `schema` is a DDL string such as "FL_DATE date, GATE string", in header order for CSV. If omitted, it is inferred
    from the files present at startup, falling back to the input table's schema if there are none.
    """

    folder: str
    files_per_batch: int | None = None
    poll_interval: str | None = None
    file_format: str = "parquet"
    schema: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream the files with all their columns, applying the input table's names and types to those it declares.

        A CSV header mismatch fails the stream. Records with the wrong field count are dropped and reported in the
        query progress as the `csv.damaged_lines` metric.
        """
        file_schema = (
            StructType.fromDDL(self.schema)
            if self.schema
            else self._layout_found(spark, table_name)
        )
        require_columns(
            file_schema.names,
            FLIGHT_COLUMNS if table_name == "flights" else TABLE_SCHEMAS[table_name],
            self.folder,
        )
        reader = self._reader(spark)
        if self.file_format != "csv":
            df = reader.load(
                self.folder, self.file_format, file_schema, recursiveFileLookup=True
            )
            return cast_columns_by_name(df, TABLE_SCHEMAS[table_name])
        raw_df = read_text(reader, self.folder, file_schema.names).observe(
            "csv", F.count(CORRUPT_RECORD_COLUMN).alias("damaged_lines")
        )
        declared_types = {
            field.name: field.dataType.simpleString() for field in file_schema
        }
        return cast_columns_by_name(
            drop_corrupt_records(raw_df), declared_types | TABLE_SCHEMAS[table_name]
        )

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Stream the files as text lines, regardless of their headers. Each micro-batch contains whole files."""
        return add_file_metadata(
            self._reader(spark).text(self.folder, recursiveFileLookup=True)
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def _layout_found(self, spark: SparkSession, table_name: str) -> StructType:
        try:
            if self.file_format == "csv":
                return StructType(
                    [
                        StructField(name, StringType())
                        for name in read_header(spark, self.folder)
                    ]
                )
            return spark.read.load(
                self.folder,
                self.file_format,
                recursiveFileLookup=True,
                mergeSchema=True,
            ).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name]))

    def append_to(
        self, lake: Lake, output: Dataset, stream_df: DataFrame, *partition_columns: str
    ) -> StreamingQuery:
        """Append the stream to a dataset with exactly-once semantics, partitioned by `partition_columns`."""
        writer = (
            stream_df.writeStream.format("parquet")
            .option("path", lake.path(output))
            .partitionBy(*partition_columns)
        )
        query = self._start(lake, output, writer)
        lake.declare(output, stream_df.schema)
        return query

    def for_each_batch(
        self,
        lake: Lake,
        output: Dataset,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df)
        )
        return self._start(lake, output, writer)

    def for_each_numbered_batch(
        self,
        lake: Lake,
        output: Dataset,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Like `for_each_batch`, but also pass the batch ID so that `process_batch` can detect replays."""
        return self._start(
            lake, output, stream_df.writeStream.foreachBatch(process_batch)
        )

    def _start(
        self, lake: Lake, output: Dataset, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        checkpoint_path = lake.path(Dataset("checkpoints", output.name))
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@contextmanager
def sized_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Set the number of state store partitions for stateful queries started in this context.

    Spark takes that number from `spark.sql.shuffle.partitions`, which is tuned for large batch jobs, and never
    coalesces state partitions: each costs a task and a file in every micro-batch, even if it is empty.
    """
    num_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    with _shuffle_partitions_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            partitions or STATE_PARTITIONS.get(spark) or num_cores,
        )
        try:
            yield
        finally:
            if original_partitions is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_FAILURE_CHECK_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
