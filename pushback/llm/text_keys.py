"""Join per-text results back to documents by content hash, independently of document IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.operators.lookup import lookup, make_temp_column_name


def text_digest(text: Column) -> Column:
    """Return a 128-bit content hash, treating null as empty. Collisions are negligible even for trillions of texts."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def text_key() -> Column:
    return text_digest(F.col("text")).alias("text_key")


def join_by_text_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, a materialized table with one row per `text_key`. Unmatched texts get nulls."""
    join_key = make_temp_column_name()
    results = results.withColumnRenamed("text_key", join_key)
    return lookup(
        docs.drop(*results.columns).withColumn(join_key, text_key()),
        results,
        [join_key],
    ).drop(join_key)
