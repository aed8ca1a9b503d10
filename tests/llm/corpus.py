"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pushback.sources.tables import create_literal_table

_SYLLABLES = "ka lo mi ren tor sa vel nu pra den is ot ber han qui".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()

# Null, empty, blank, one word, control characters, letters unaffected by ASCII case folding, and rare scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "one",
    "nul\x00byte and\x1fseparators\x85here too",
    "İstanbul STRASSE Straße É é K",
    "😀 𝔘𝔫𝔦 日本語のテキスト � ▁mark <s> </s> <unk> <0x41>",
]


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(n_words: int, seed: int) -> str:
    """Generate a single line of sentences from synthetic words and English function words."""
    rng = random.Random(-seed - 1)
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in generate_words(n_words, seed)
    ]
    sentences = (words[start : start + 12] for start in range(0, n_words, 12))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def generate_corrupted_text(n_words: int, seed: int) -> str:
    """Generate text with one of four types of corruption, selected by `seed`."""
    words = prose(n_words, seed).split()
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " ".join([word.upper() + "!!" for word in words[:15]] * (n_words // 15)),
        " | ".join(generate_words(n_words, seed)),
        " ".join(generate_words(1, seed) * n_words),
    ][seed % 4]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    return create_literal_table(spark, rows, "doc_id long, text string").coalesce(
        partitions
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples sorted by `doc_id`, which must not be null."""
    return [
        tuple(row)[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
