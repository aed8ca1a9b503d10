"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Null or duplicate ids, and nulls in columns other than
`text`, do not affect whether a row is kept. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushback.llm.decontamination import drop_contaminated
from pushback.llm.line_dedup import drop_common_lines
from pushback.llm.near_dedup import drop_near_duplicates
from pushback.llm.packing import pack_columns, unpack_columns
from pushback.llm.quality import drop_low_quality
from pushback.llm.queries import read_corpus_table
from pushback.llm.sentence_pieces import round_trip
from pushback.llm.similarity import Similarity
from pushback.sources.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts, using a classifier trained on `docs`."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank pass through unchanged.
    """
    deduped_df = drop_common_lines(pack_columns(docs), min_docs=10)
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
        F.length("kept_text")
    )
    return unpack_columns(
        deduped_df.filter(is_unchanged | F.col("kept_text").rlike(r"\S")),
        text=F.col("kept_text"),
        n_chars=n_chars,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates. Blank texts are not clustered."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids`, `n_tokens` and `is_lossless`. Null text counts as empty."""
    return round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
