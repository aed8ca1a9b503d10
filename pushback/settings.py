"""Performance tuning settings, read from the Spark session config. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast limit in bytes for a lookup, shared by all tables of a model. Tables that don't fit use a shuffle join.
BROADCAST_BYTES = Setting("spark.pushback.broadcastBytes", 128 * 1024 * 1024)

# Skew threshold for shuffle join lookups: a key with more rows than this is spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.pushback.hotKeyRows", 100_000)

# Target rows per task for analyses that sort individual flights, regardless of the shuffle partition count.
ROWS_PER_TASK = Setting("spark.pushback.rowsPerTask", 400_000)

# State partition count for a new stream, fixed by its checkpoint from then on. 0 means one per cluster core.
STATE_PARTITIONS = Setting("spark.pushback.statePartitions", 0)

# A part of an updatable table is split when it exceeds this row count, limiting the rows rewritten per update.
MAX_ROWS_PER_PART = Setting("spark.pushback.maxRowsPerPart", 1_000_000)
