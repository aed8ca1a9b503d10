"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from pushback.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pushback-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a temporary directory on shared storage, deleted no later than application shutdown."""
    return files.TemporaryFolder(spark, get_shared_folder(spark))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating the lineage to avoid recomputation."""
    return _store(rows, create_scratch_folder(rows.sparkSession).path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    with create_scratch_folder(rows.sparkSession) as folder:
        yield _store(rows, folder)


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function like `materialize` whose outputs are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))
