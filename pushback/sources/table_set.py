"""Updatable Parquet tables with atomic multi-table commits.

Overwriting a directory with data read from it loses that data if the job fails midway. Each table, or each
partition of a large one, is therefore double-buffered across two slots (the `turn` directories): an update reads
the active slot and overwrites the inactive one. A small JSON commit file, written last, records the active slots.
Commit files alternate in the same way, so no step relies on an atomic rename. Concurrent writers are not supported.
"""

from collections.abc import Collection
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pushback.errors import IncompleteDatasetError
from pushback.sources import files
from pushback.sources.tables import create_literal_table


class TableSet:
    """The tables under `root` as of the last commit, plus this instance's uncommitted writes.

    `facts` holds small metadata values that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        commits = filter(
            None, (files.read_json(spark, self._commit_file(slot)) for slot in (0, 1))
        )
        empty_commit = {"version": 0, "tables": {}, "facts": {}}
        self._committed = max(
            commits, key=lambda commit: commit["version"], default=empty_commit
        )
        self._tables = deepcopy(self._committed["tables"])
        self.facts = deepcopy(self._committed["facts"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if name not in self:
            raise IncompleteDatasetError(
                f"No table '{name}' has been saved under {self.root}"
            )
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        slots = metadata["turns"]
        requested = slots if partitions is None else map(str, partitions)
        paths = [
            self._folder(name, partition, slots[partition])
            for partition in requested
            if partition in slots
        ]
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and return a DataFrame backed by the written files."""
        self._tables.pop(name, None)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` as a new partition and return a DataFrame backed by that partition."""
        partition = len(self._tables[name]["turns"]) if name in self else 0
        slot = self._spare_turn(name, partition)
        df.write.mode("overwrite").parquet(self._folder(name, partition, slot))
        self._note_written(name, df.schema, {partition: slot})
        return self.read(name, [partition])

    def write_parts(
        self, name: str, df: DataFrame, partitions: Collection[int]
    ) -> None:
        """Create or overwrite the given partitions. The `part` column of `df` must contain exactly these values."""
        slots = {
            partition: self._spare_turn(name, partition) for partition in partitions
        }
        if partitions:
            slot = (
                F.col("part")
                .isin([partition for partition in partitions if slots[partition]])
                .cast("int")
            )
            writer = (
                df.withColumn("turn", slot)
                .write.partitionBy("part", "turn")
                .mode("overwrite")
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                files.join(self.root, name)
            )
        self._note_written(name, df.drop("part").schema, slots)

    def start_over(self, source_version: str | None = None) -> None:
        """Drop all existing tables and `facts` from the next commit, and record the source version for the rebuild."""
        self._tables, self.facts = {}, {"source_version": source_version}

    @property
    def source_version(self) -> str | None:
        return self.facts.get("source_version")

    def commit(self) -> None:
        """Atomically publish all pending writes."""
        commit = {
            "version": self._committed["version"] + 1,
            "tables": self._tables,
            "facts": self.facts,
        }
        files.write_json(self.spark, self._commit_file(commit["version"] % 2), commit)
        self._committed = deepcopy(commit)

    def _note_written(
        self, name: str, schema: StructType, slots: dict[int, int]
    ) -> None:
        metadata = self._tables.setdefault(name, {"turns": {}})
        metadata["schema"] = schema.jsonValue()
        metadata["turns"].update(
            {str(partition): slot for partition, slot in slots.items()}
        )

    def _spare_turn(self, name: str, partition: int) -> int:
        active_slots = self._committed["tables"].get(name, {"turns": {}})["turns"]
        return 1 - active_slots.get(str(partition), 1)

    def _folder(self, name: str, partition: int | str, slot: int) -> str:
        return files.join(self.root, name, f"part={partition}", f"turn={slot}")

    def _commit_file(self, slot: int) -> str:
        return files.join(self.root, f"_commit_{slot}.json")
