"""The data lake: named datasets under one root, and the only state shared between jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pushback.errors import IncompleteDatasetError
from pushback.functions import quoted
from pushback.parallel import map_concurrently
from pushback.sources import files
from pushback.sources.csv_files import CSV_OPTIONS
from pushback.sources.scratch import create_scratch_folder
from pushback.sources.table_set import TableSet
from pushback.sources.tables import create_literal_table

_MARKER_FILE = "_dataset.json"
_ROWS_TABLE = "rows"

# A task only falls back to sorting by partition at this many open files, which twelve monthly partitions never reach.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16
# Each open Parquet file buffers one row group in memory.
_ROW_GROUP_BYTES = 16 * 1024 * 1024
# Per session: the number of active partitioned writes and the original concurrent writer limit.
_active_writes: dict[SparkSession, tuple[int, str | None]] = {}
_active_writes_lock = Lock()


@dataclass(frozen=True)
class Dataset:
    """A dataset directory in the lake. `format` defaults to the lake's `detail_format`.

    With `stays_readable`, it is stored in a `TableSet` so that readers see the last committed version during a write.
    """

    layer: str
    name: str
    format: str | None = None
    stays_readable: bool = False


CLEAN_FLIGHTS = Dataset("clean", "flights_clean")


def _align_to_saved_schema(df: DataFrame, saved_schema: StructType) -> DataFrame:
    """Reorder columns to match the saved schema, filling missing columns with null and appending new ones."""
    input_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in saved_schema:
        input_field = input_fields.pop(field.name.lower(), None)
        if (
            input_field
            and input_field.dataType.simpleString() != field.dataType.simpleString()
        ):
            raise ValueError(
                f"The column {input_field.simpleString()} was saved before as {field.simpleString()}"
            )
        columns.append(
            (
                F.col(quoted(input_field.name))
                if input_field
                else F.lit(None).cast(field.dataType)
            ).alias(field.name)
        )
    return df.select(*columns, *(quoted(field.name) for field in input_fields.values()))


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that tasks write each row directly to its partition's file.

    With a lower writer limit, each task would sort all its rows, and memory use would grow with the table. The
    session's original limit is therefore restored only after its last overlapping write finishes.
    """
    with _active_writes_lock:
        write_count, original_limit = _active_writes.get(spark) or (
            0,
            spark.conf.get(_OPEN_FILES_SETTING, None),
        )
        spark.conf.set(_OPEN_FILES_SETTING, max(int(original_limit or 0), _OPEN_FILES))
        _active_writes[spark] = write_count + 1, original_limit
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, original_limit = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_limit
            elif original_limit is None:
                spark.conf.unset(_OPEN_FILES_SETTING)
            else:
                spark.conf.set(_OPEN_FILES_SETTING, original_limit)


@dataclass(frozen=True)
class Lake:
    """Reads and overwrites datasets under `root`, on any file system accessible to the session.

    Every write ends by saving a marker file with the format and schema. Readers use that schema instead of
    inferring one and reject datasets without a marker, so a partially written dataset is never read.
    """

    spark: SparkSession
    root: str
    detail_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared directory that is deleted at application shutdown."""
        return cls(spark, create_scratch_folder(spark).path)

    def path(self, dataset: Dataset, *segments: str) -> str:
        """Return the dataset's directory, or a path inside it."""
        return files.join(self.root, dataset.layer, dataset.name, *segments)

    def version(self, dataset: Dataset) -> str | None:
        """Return a version ID that changes on every write, or None if the dataset is missing or incomplete."""
        marker = files.read_json(self.spark, self.path(dataset, _MARKER_FILE))
        return marker and marker["version"]

    def declare(self, dataset: Dataset, schema: StructType) -> None:
        """Write the marker file that makes a dataset readable."""
        self._mark(dataset, schema, uuid4().hex)

    def write(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite the dataset. Sort order is preserved across part files."""
        if dataset.stays_readable:
            tables = self.table_set(dataset)
            tables.write(_ROWS_TABLE, df)
            tables.commit()
            return
        with self._replacing(dataset, df):
            df.write.save(
                self.path(dataset), mode="overwrite", **self._options(dataset)
            )

    def write_all(self, outputs: Mapping[Dataset, DataFrame]) -> None:
        """Overwrite several datasets concurrently."""
        map_concurrently(
            self.spark, lambda dataset: self.write(dataset, outputs[dataset]), outputs
        )

    def write_partitions(
        self, dataset: Dataset, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Schema evolution is additive: existing columns keep their positions, so untouched partitions read back as
        written. A column is null in partitions that lack it. Changing the format or a column type raises ValueError.
        """
        if existing_marker := files.read_json(
            self.spark, self.path(dataset, _MARKER_FILE)
        ):
            if existing_marker["options"] != self._options(dataset):
                raise ValueError(
                    f"The folders that stay under {self.path(dataset)} are in another format"
                )
            df = _align_to_saved_schema(
                df, StructType.fromJson(existing_marker["schema"])
            )
        with self._replacing(dataset, df), _use_concurrent_writers(df.sparkSession):
            writer = df.write.partitionBy(partition_column).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.save(self.path(dataset), mode="overwrite", **self._options(dataset))

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the full dataset using its saved format and schema."""
        if dataset.stays_readable:
            return self.table_set(dataset).read(_ROWS_TABLE)
        schema, options = self._saved_as(dataset)
        return self.spark.read.load(self.path(dataset), schema=schema, **options)

    def read_partition(
        self, dataset: Dataset, partition_column: str, partition_value: int
    ) -> DataFrame:
        """Read one partition without listing the others. Return an empty DataFrame if it does not exist."""
        schema, options = self._saved_as(dataset)
        schema = StructType(
            [field for field in schema if field.name != partition_column]
        )
        partition_path = self.path(dataset, f"{partition_column}={partition_value}")
        if not files.exists(self.spark, partition_path):
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.load(partition_path, schema=schema, **options)

    def table_set(self, dataset: Dataset) -> TableSet:
        """Open a dataset that is updated in place rather than overwritten."""
        return TableSet(self.spark, self.path(dataset))

    def _options(self, dataset: Dataset) -> dict[str, str]:
        file_format = dataset.format or self.detail_format
        return {"format": file_format, **(CSV_OPTIONS if file_format == "csv" else {})}

    def _saved_as(self, dataset: Dataset) -> tuple[StructType, dict[str, str]]:
        marker = files.read_json(self.spark, self.path(dataset, _MARKER_FILE))
        if not (marker and marker["version"]):
            raise IncompleteDatasetError(
                f"{self.path(dataset)} is missing or was not written to the end"
            )
        return StructType.fromJson(marker["schema"]), marker["options"]

    def _mark(self, dataset: Dataset, schema: StructType, version: str | None) -> None:
        marker = {
            "version": version,
            "options": self._options(dataset),
            "schema": schema.jsonValue(),
        }
        files.write_json(self.spark, self.path(dataset, _MARKER_FILE), marker)

    @contextmanager
    def _replacing(self, dataset: Dataset, df: DataFrame) -> Iterator[None]:
        """Clear the marker's version during a write, keeping the format and schema for a rerun after a failure."""
        self._mark(dataset, df.schema, version=None)
        yield
        self.declare(dataset, df.schema)
