import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pushback.llm import sentence_pieces, vocabulary
from pushback.llm.sentence_pieces import PieceCodec, decode, encode, round_trip
from pushback.llm.token_counts import TokenCounter, count_tokens
from pushback.llm.vocabulary import TokenizerMismatchError, merge_symbols, read_model
from pushback.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_numbered_documents,
    prose,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  two  spaces ",
    " " * 77,
    "=" * 5000 + "ab" * 5000,
    "a;\r\n}\r\r\n",
    prose(30_000, 1),
]


@pytest.fixture(scope="module")
def codec(library) -> PieceCodec:
    return PieceCodec(read_model())


@pytest.fixture(scope="module")
def counter(library) -> TokenCounter:
    return TokenCounter(read_model())


def symbols(segment: str, ranks: dict[str, int]) -> list[str]:
    ends, n_merges = merge_symbols(segment, ranks)
    pieces, start = [], 0
    while start < len(segment):
        pieces.append(segment[start : ends[start]])
        start = ends[start]
    assert len(pieces) == len(segment) - n_merges
    return pieces


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert symbols("abc", {"ab": 1, "bc": 0}) == ["a", "bc"]
    assert symbols("abc", {"ab": 0, "bc": 0}) == ["ab", "c"]
    assert symbols("aaaaa", {"aa": 0, "aaaa": 1}) == ["aaaa", "a"]
    assert symbols("abcd", {"bc": 0, "abc": 2, "bcd": 1}) == ["a", "bcd"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30) | st.text("the ▁\r\n;}é1", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_encode_count_and_decode_match_sentencepiece(library, codec, counter, texts):
    utf8_texts = [text.encode() for text in texts]
    expected = [library.encode(text) for text in texts]
    ids = codec.encode(utf8_texts)
    assert ids.to_pylist() == expected
    assert counter.count(utf8_texts).tolist() == list(map(len, expected))
    assert codec.decode(ids) == [library.decode(token_ids) for token_ids in expected]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 132, 153, 229, 258, 264, 28705])
        | st.integers(0, 300),
        max_size=8,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec, ids):
    assert codec.decode(pa.array([[5], ids], pa.list_(pa.int32()))[1:]) == [
        library.decode(ids)
    ]


def test_encoding_malformed_utf8_matches_sentencepiece(library, codec):
    # Synthetic input with deliberately invalid UTF-8.
    text = b"cut \xe2\x96 off \xff"
    assert codec.encode([text]).to_pylist() == [library.encode(text)]


def test_full_segment_cache_stays_bounded_without_changing_results(
    library, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_SEGMENTS", 10)
    cache = vocabulary.SegmentCache(int)
    assert [cache[str(i).encode("utf-32-le")] for i in range(100)] == list(
        range(100)
    ) and len(cache) <= 10
    assert PieceCodec(read_model()).encode([prose(500, 1).encode()]).to_pylist() == [
        library.encode(prose(500, 1))
    ]


def test_audit_raises_on_tokenizer_mismatch(codec):
    with pytest.raises(TokenizerMismatchError):
        codec.vocabulary.audit([b"some text"], 1, lambda row, ids: ids == [0])


@pytest.mark.parametrize("operator", [encode, round_trip])
@pytest.mark.parametrize("row", [1, 57, 149])
def test_detects_tokenizer_mismatch_in_any_row(library, monkeypatch, operator, row):
    faulty_codec = PieceCodec(read_model())
    faulty_codec.vocabulary.ids["▁the"] += 1
    monkeypatch.setattr(sentence_pieces, "_codec", lambda model: faulty_codec)
    # Run the batch function outside Spark, because workers would not see the patched codec.
    monkeypatch.setattr(
        sentence_pieces, "add_columns", lambda docs, inputs, added, compute: compute
    )
    process_batch = operator(None)
    texts = ["some text"] * 150
    process_batch(pa.array(texts))
    texts[row] = "the text"
    with pytest.raises(TokenizerMismatchError):
        process_batch(pa.array(texts))


def test_round_trip_and_separate_encode_decode_match_sentencepiece(spark, library):
    docs = make_numbered_documents(spark, TEXTS)
    expected = [
        (ids, library.decode(ids))
        for ids in (library.encode(text or "") for text in TEXTS)
    ]
    assert (
        collect_by_doc_id(round_trip(docs, check_every=1), "token_ids", "decoded")
        == expected
    )
    assert (
        collect_by_doc_id(decode(encode(docs, check_every=0)), "token_ids", "decoded")
        == expected
    )
    assert expected[-1][1] == TEXTS[-1]


def test_decodes_null_array_as_empty_string_and_null_id_as_unknown_token(
    spark, library
):
    tokens_df = create_literal_table(
        spark, [(0, None), (1, [264, None])], "doc_id long, token_ids array<long>"
    )
    assert collect_by_doc_id(decode(tokens_df), "decoded") == [
        ("",),
        (library.decode([264, 0]),),
    ]


def test_count_tokens_does_not_truncate_documents(spark, library):
    expected = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in TEXTS
    ]
    assert (
        collect_by_doc_id(
            count_tokens(make_numbered_documents(spark, TEXTS), check_every=0),
            "n_bytes",
            "n_tokens",
        )
        == expected
    )
