"""Queries that apply the corpus operators to the Parquet tables `documents`, `benchmark` and `embeddings` in a folder.

Texts and long lists are reported as SHA-256 digests, which keeps results small and easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pushback.llm.decontamination import find_contamination
from pushback.llm.licenses import scan_licenses
from pushback.llm.line_dedup import drop_common_lines
from pushback.llm.near_dedup import find_near_duplicates
from pushback.llm.neighbours import nearest_neighbours
from pushback.llm.quality import QualityModel
from pushback.llm.secret_scan import LEARNED, RULES, scan_secrets
from pushback.llm.sentence_pieces import round_trip
from pushback.llm.sharding import hash_prefix, write_shards
from pushback.llm.similarity import Similarity
from pushback.llm.token_counts import count_tokens
from pushback.sources import files
from pushback.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of up to 64 MiB of text, and read back each document's shard assignment."""
    sharded = write_shards(
        read_corpus_table(spark, data_dir),
        files.join(create_scratch_folder(spark).path, "shards"),
    )
    return sharded.select(
        "doc_id",
        "shard_id",
        hash_prefix("shard_id").alias("hash_prefix"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being clean prose, using a classifier trained on the unlabelled corpus."""
    docs = _read_texts(spark, data_dir)
    return QualityModel.fit(docs).score(docs).drop("text")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard license texts and notices found in each document, with their positions."""
    return scan_licenses(_read_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a digest of each remaining text."""
    deduplicated = drop_common_lines(_read_texts(spark, data_dir), min_docs=10)
    text_digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_texts(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), Similarity(shingle_words=3, percent=85)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the rule-based matches."""

    def format_spans(condition: str) -> Column:
        spans = f"filter(secrets, span -> {condition})"
        return F.expr(
            f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(secrets, span -> span.kind = '{kind}')))"
            ).alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(f"span.kind != '{LEARNED}'"), 256).alias("base_sha256"),
        format_spans("true").alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts_df = count_tokens(_read_texts(spark, data_dir))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
