from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pushback.llm.cli import main
from tests.llm.corpus import generate_corrupted_text, prose


@pytest.fixture
def table(tmp_path):
    """Provide a function that writes columns to Parquet with row numbers in `id_column` and returns the path."""

    def write_table(id_column: str = "doc_id", **columns: list) -> str:
        path = str(tmp_path / uuid4().hex)
        arrow_table = pa.table(columns)
        pq.write_table(
            arrow_table.add_column(0, id_column, pa.array(range(len(arrow_table)))),
            path,
        )
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output path."""

    def run_command(command: str, input_path: str, *arguments: str) -> str:
        output_path = str(tmp_path / uuid4().hex)
        main([command, input_path, output_path, *arguments])
        return output_path

    return run_command


def read(path: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(*pq.read_table(path, columns=list(columns) or None).to_pydict().values())
    )


def test_saved_quality_model_filters_new_documents(run, table):
    corpus = [prose(60, seed) for seed in range(200)] + [
        generate_corrupted_text(60, seed) for seed in range(40)
    ]
    model = run("train-quality", table(text=corpus))
    new_docs = table(text=[generate_corrupted_text(80, 500), prose(80, 501), None])
    assert read(run("filter-quality", new_docs, "--model", model)) == [
        (1, prose(80, 501))
    ]


def test_deduplicates_lines_then_documents(run, table):
    text_a, text_b = prose(60, 1), prose(60, 2)
    docs = table(
        text=[f"Menu\n{text_a}", f"{text_a}\nmenu", f"MENU\n{text_b}"],
        kept_text=["mine"] * 3,
    )
    line_deduplicated = run("dedup-lines", docs, "--min-docs", "3")
    assert read(line_deduplicated) == [
        (0, text_a, "mine"),
        (1, text_a, "mine"),
        (2, text_b, "mine"),
    ]
    assert read(run("dedup", line_deduplicated)) == [
        (0, text_a, "mine"),
        (2, text_b, "mine"),
    ]


def test_decontaminate_drops_documents_or_removes_matching_spans(run, table):
    docs = table(text=["so one two three.", "one two"])
    benchmark = table("item_id", text=["one two three four"])
    arguments = ("decontaminate", docs, benchmark, "--window-words", "3")
    assert read(run(*arguments)) == [(1, "one two")]
    assert read(run(*arguments, "--cut")) == [(0, "so ."), (1, "one two")]


def test_scans_report_locations_without_matched_text(run, table):
    # The password is a dummy test value.
    docs = table(text=["Released under the MIT License.", "use password=12345678"])
    assert read(run("licenses", docs), "doc_id", "license") == [(0, "MIT")]
    secrets = run("secrets", docs)
    assert pq.read_table(secrets).column_names == [
        "doc_id",
        "kind",
        "start",
        "end",
        "probability",
    ]
    assert read(secrets, "doc_id", "kind", "start", "end") == [(1, "assign", 4, 21)]


def test_encodes_decodes_and_counts_tokens(run, table, library):
    docs = table(text=["Grüße 😀"])
    token_ids = library.encode("Grüße 😀")
    encoded = run("encode", docs)
    assert read(encoded) == [(0, token_ids)]
    assert read(run("decode", encoded)) == read(docs)
    assert read(run("count-tokens", docs)) == [(0, 12, len(token_ids))]


def test_finds_neighbours_for_query_table(run, table):
    vectors = table("vec_id", embedding=[[1.0, 0.0], [2.0, 1.0], [3.0, -1.0]])
    assert read(
        run("neighbours", vectors, table("vec_id", embedding=[[0.0, 2.0]]), "--k", "1")
    ) == [(0, 1, 1, 2.0)]


def test_writes_shards_and_rejects_existing_output_path(run, table):
    docs = table(text=["abc", "def"])
    shards = run("shard", docs, "--max-bytes", "3")
    with pytest.raises(SystemExit):
        main(["dedup", docs, shards])
    assert read(shards, "doc_id", "text") == read(docs)
    assert len(set(read(shards, "shard_id"))) == 2
