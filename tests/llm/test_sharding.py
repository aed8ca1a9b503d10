from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pushback.llm import sharding
from pushback.llm.sharding import assign_shards, hash_prefix, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
)

TEXTS = [*EDGE_CASE_TEXTS, "é" * 3000, *("x" * (i * 37 % 400) for i in range(300))]


def size(text: str | None) -> int:
    return len((text or "").encode())


def expected_shard_prefixes(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Return the expected hash prefix for each ID, given (ID, hash bits, size in bytes) rows."""
    if len(rows) <= 1 or sum(row[2] for row in rows) <= max_bytes:
        return {row[0]: prefix for row in rows}
    buckets = ([row for row in rows if row[1][len(prefix)] == bit] for bit in "01")
    left, right = (
        expected_shard_prefixes(bucket, max_bytes, prefix + bit)
        for bucket, bit in zip(buckets, "01")
    )
    return left | right


@pytest.mark.parametrize("page_bits", [20, 5])
def test_splits_only_oversized_buckets(spark, monkeypatch, page_bits):
    monkeypatch.setattr(sharding, "_MOST_PAGE_BITS", page_bits)
    sharded_df = assign_shards(make_numbered_documents(spark, TEXTS), max_bytes=2000)
    rows = sharded_df.select(
        "doc_id", "text", F.xxhash64("doc_id"), hash_prefix("shard_id")
    ).collect()
    hashed_rows = [
        (doc_id, format(id_hash % 2**64, "064b"), size(text))
        for doc_id, text, id_hash, _ in rows
    ]
    assert len(rows) == len(TEXTS)
    assert {row[0]: row[3] for row in rows} == expected_shard_prefixes(
        hashed_rows, 2000
    )


def test_duplicate_keys_share_a_shard_unless_they_exceed_max_bytes(spark):
    rows = (
        [(7, "x" * 100)] * 200
        + [(None, "y" * 100)] * 50
        + [(8, "a"), (8, "b"), (9, "z" * 5000)]
    )
    sharded_rows = assign_shards(documents(spark, rows), max_bytes=1000).collect()
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard_id] += size(row.text)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert [n_bytes for n_bytes in shard_sizes.values() if n_bytes > 1000] == [5000]
    assert len({row.shard_id for row in sharded_rows if row.doc_id == 8}) == 1


def test_writes_one_file_per_shard_and_rejects_overwrite(spark, tmp_path):
    docs = make_numbered_documents(spark, TEXTS)
    path = tmp_path / "shards"
    assert collect_by_doc_id(
        write_shards(docs, str(path), max_bytes=20_000), "text"
    ) == [(text,) for text in TEXTS]
    file_counts = Counter(file.parent for file in path.glob("shard_id=*/*.parquet"))
    assert len(file_counts) > 3 and set(file_counts.values()) == {1}
    with pytest.raises(AnalysisException):
        write_shards(docs, str(path))


def test_uses_one_write_task_per_shard_regardless_of_shuffle_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 2)
    write_shards(
        make_numbered_documents(spark, ["x" * 100] * 1600),
        str(tmp_path / "shards"),
        max_bytes=10_000,
    )
    task_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("shards/shard_id=*/*.parquet")
    ]
    assert 16 < len(task_ids) == len(set(task_ids)) < 32


def test_empty_input_writes_no_shards(spark, tmp_path):
    written_df = write_shards(documents(spark, []), str(tmp_path / "shards"))
    assert (
        written_df.columns == ["doc_id", "text", "shard_id"]
        and written_df.collect() == []
    )
