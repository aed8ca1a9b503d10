"""Read input tables and create small DataFrames from in-memory values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pushback.schema import TABLE_SCHEMAS, to_ddl
from pushback.sources import files


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of an input table."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table `<data_dir>/<table_name>.parquet`."""
    return read_with_schema(
        spark, files.join(data_dir, f"{table_name}.parquet"), table_name
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted coefficients, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
