"""Run a corpus operator from one Parquet table to a new one. Cluster settings come from the Spark session."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pushback.llm.decontamination import (
    DEFAULT_WINDOW_WORDS,
    cut_contamination,
    drop_contaminated,
)
from pushback.llm.licenses import scan_licenses
from pushback.llm.line_dedup import strip_common_lines
from pushback.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pushback.llm.neighbours import DEFAULT_RELAXATION, nearest_neighbours
from pushback.llm.quality import QualityModel, drop_low_quality
from pushback.llm.secret_scan import SecretModel, scan_secrets
from pushback.llm.sentence_pieces import decode, encode
from pushback.llm.sharding import DEFAULT_SHARD_BYTES, write_shards
from pushback.llm.similarity import Similarity
from pushback.llm.token_counts import count_tokens
from pushback.sources import files


def _read_parquet(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.parquet(path)


def _run_train_quality(docs: DataFrame, args: Namespace):
    """Fit the quality classifier and save it as a JSON file."""
    QualityModel.fit(docs).save(docs.sparkSession, args.output)


def _run_filter_quality(docs: DataFrame, args: Namespace):
    """Keep the documents that the quality classifier accepts."""
    model = QualityModel.load(docs.sparkSession, args.model) if args.model else None
    return drop_low_quality(docs, model, args.threshold)


def _run_dedup_lines(docs: DataFrame, args: Namespace):
    """Remove lines that appear in many documents."""
    return strip_common_lines(docs, args.min_docs)


def _run_dedup(docs: DataFrame, args: Namespace):
    """Keep one document from each group of exact and near duplicates."""
    operator = find_near_duplicates if args.groups else drop_near_duplicates
    return operator(docs, Similarity(args.shingle_words, args.percent))


def _run_decontaminate(docs: DataFrame, args: Namespace):
    """Drop the documents that contain a benchmark passage."""
    operator = cut_contamination if args.cut else drop_contaminated
    return operator(docs, _read_parquet(docs, args.benchmark), args.window_words)


def _run_licenses(docs: DataFrame, args: Namespace):
    """List the license texts and notices in each document."""
    return scan_licenses(
        docs,
        _read_parquet(docs, args.templates) if args.templates else None,
        args.percent,
    )


def _run_secrets(docs: DataFrame, args: Namespace):
    """List the locations of credentials, without their values."""
    model = (
        SecretModel.fit(_read_parquet(docs, args.findings)) if args.findings else None
    )
    return scan_secrets(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", "inline(secrets)"
    )


def _run_encode(docs: DataFrame, args: Namespace):
    """Replace each text with its token ids."""
    return encode(docs, args.tokenizer).drop("text")


def _run_decode(rows: DataFrame, args: Namespace):
    """Replace token ids with the decoded text."""
    return (
        decode(rows.drop("text"), args.tokenizer)
        .drop("token_ids")
        .withColumnRenamed("decoded", "text")
    )


def _run_count_tokens(docs: DataFrame, args: Namespace):
    """Replace each text with its byte and token counts."""
    return count_tokens(docs, args.tokenizer).drop("text")


def _run_shard(docs: DataFrame, args: Namespace):
    """Write the documents as shards of bounded size."""
    write_shards(docs, args.output, args.max_bytes)


def _run_neighbours(vectors: DataFrame, args: Namespace):
    """Find the embeddings with the largest inner product for each query."""
    return nearest_neighbours(
        vectors, _read_parquet(vectors, args.queries), args.k, args.relaxation
    )


_ARGUMENTS = {
    "input": {"help": "a Parquet table"},
    "output": {"help": "where the result goes; it must not exist yet"},
    "benchmark": {"help": "a Parquet table of item_id and text"},
    "queries": {"help": "a Parquet table of vec_id and embedding"},
    "--model": {"help": "a file from train-quality, instead of fitting on the input"},
    "--threshold": {
        "type": float,
        "default": 0.5,
        "help": "the lowest probability of being clean that stays",
    },
    "--min-docs": {
        "type": int,
        "default": 10,
        "help": "a line goes if this many documents have it",
    },
    "--shingle-words": {
        "type": int,
        "default": Similarity.shingle_words,
        "help": "the words in a shingle",
    },
    "--percent": {
        "type": int,
        "default": Similarity.percent,
        "help": "the least share of shingles in common",
    },
    "--groups": {"action": "store_true", "help": "list each document's group instead"},
    "--window-words": {
        "type": int,
        "default": DEFAULT_WINDOW_WORDS,
        "help": "the words that make a passage",
    },
    "--cut": {
        "action": "store_true",
        "help": "keep all documents, and cut the passages out instead",
    },
    "--templates": {
        "help": "a Parquet table of license, template and text, instead of the standard ones"
    },
    "--findings": {
        "help": "a Parquet table of before, value, after and is_secret to train on"
    },
    "--tokenizer": {
        "help": "a SentencePiece model file, instead of the default one in $TOKENIZER_DIR"
    },
    "--max-bytes": {
        "type": int,
        "default": DEFAULT_SHARD_BYTES,
        "help": "the most text in a shard",
    },
    "--k": {"type": int, "default": 20, "help": "the neighbours per query"},
    "--relaxation": {
        "type": float,
        "default": DEFAULT_RELAXATION,
        "help": "1 is exact; more can miss most neighbours",
    },
}

_COMMANDS = {
    "train-quality": (_run_train_quality, []),
    "filter-quality": (_run_filter_quality, ["--model", "--threshold"]),
    "dedup-lines": (_run_dedup_lines, ["--min-docs"]),
    "dedup": (_run_dedup, ["--shingle-words", "--percent", "--groups"]),
    "decontaminate": (_run_decontaminate, ["benchmark", "--window-words", "--cut"]),
    "licenses": (_run_licenses, ["--templates", "--percent"]),
    "secrets": (_run_secrets, ["--findings"]),
    "encode": (_run_encode, ["--tokenizer"]),
    "decode": (_run_decode, ["--tokenizer"]),
    "count-tokens": (_run_count_tokens, ["--tokenizer"]),
    "shard": (_run_shard, ["--max-bytes"]),
    "neighbours": (_run_neighbours, ["queries", "--k", "--relaxation"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pushback.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in ["input", "output", *arguments]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pushback.llm {args.command}").getOrCreate()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    result = args.job(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
