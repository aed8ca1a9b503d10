"""Pack input columns into a struct so that an operator's output columns cannot overwrite them on a name collision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns(docs: DataFrame) -> DataFrame:
    """Return `text` and a `row` struct of the other columns. An empty `row.text` placeholder preserves column order."""
    return docs.select("text", F.struct("*").withField("text", F.lit("")).alias("row"))


def unpack_columns(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns packed by `pack_columns`, replacing the values of those in `overrides`."""
    row = F.col("row")
    for name, value in ({"text": F.col("text")} | overrides).items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
