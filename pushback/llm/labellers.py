"""Heuristics that vote on whether a text is clean prose. Each detects only a few kinds of junk, and they overlap."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from pushback.llm.arrays import lengths_to_offsets, concat_ranges
from pushback.llm.words import NON_SPACE, Words, byte_class

CLEAN, ABSTAIN, JUNK = 1, 0, -1

# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al lo
"""
_STOP_WORD_HASHES = np.unique(Words([_STOP_WORDS.encode()], NON_SPACE).hashes)

_SYMBOLS = byte_class(rb"[!#$%&*+<=>@\[\\\]^_`{|}~]")
_CAPITALS = byte_class(rb"[A-Z]")
_LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
_SENTENCE_ENDS = byte_class(rb"[.?!]")


def _mean_per_word(words: Words, values: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[words.first]) / np.maximum(
        words.counts, 1
    )


def _byte_ratio(words: Words, byte_table: bytes) -> np.ndarray:
    positions = np.flatnonzero(words.mask(byte_table))
    return np.diff(np.searchsorted(positions, words.text_starts)) / np.diff(
        words.text_starts
    )


def symbol_share(words: Words) -> np.ndarray:
    return _byte_ratio(words, _SYMBOLS)


def capital_share(words: Words) -> np.ndarray:
    return _byte_ratio(words, _CAPITALS)


def wordlike_share(words: Words) -> np.ndarray:
    """Return the fraction of words that start with a letter and end with one, allowing one trailing character."""
    is_letter = words.mask(_LETTERS)
    return _mean_per_word(
        words,
        is_letter[words.starts]
        & (is_letter[words.ends - 1] | is_letter[words.ends - 2]),
    )


def sentence_end_share(words: Words) -> np.ndarray:
    return _mean_per_word(words, words.mask(_SENTENCE_ENDS)[words.ends - 1])


def mean_word_bytes(words: Words) -> np.ndarray:
    return _mean_per_word(words, words.ends - words.starts)


def stop_word_share(words: Words) -> np.ndarray:
    candidate_hashes = _STOP_WORD_HASHES.take(
        np.searchsorted(_STOP_WORD_HASHES, words.hashes), mode="clip"
    )
    return _mean_per_word(words, candidate_hashes == words.hashes)


def echo_share(words: Words) -> np.ndarray:
    """Return the fraction of words that repeat one of the previous two, as in keyword stuffing and delimited lists."""
    positions = concat_ranges(np.zeros_like(words.counts), words.counts)
    is_repeat = np.zeros(len(positions), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (words.hashes[lag:] == words.hashes[:-lag]) & (
            positions[lag:] >= lag
        )
    return _mean_per_word(words, is_repeat)


def repeated_trigram_share(words: Words) -> np.ndarray:
    total = words.shingle_counts(3)
    return (total - words.shingle_sets(3)[1]) / np.maximum(total, 1)


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes clean if `measure` is within `usual`, junk if outside `tolerated`, else abstains.

    It also abstains on texts shorter than `min_words`, where the metric is too noisy.
    """

    measure: Callable[[Words], np.ndarray]
    usual: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 1

    def vote(self, words: Words) -> np.ndarray:
        values = self.measure(words)
        is_usual, is_tolerated = (
            (low <= values) & (values <= high)
            for low, high in (self.usual, self.tolerated)
        )
        return np.select(
            [words.counts < self.min_words, is_usual, is_tolerated],
            [ABSTAIN, CLEAN, ABSTAIN],
            JUNK,
        )


LABELLERS = (
    Labeller(symbol_share, usual=(0, 0.02), tolerated=(0, 0.06)),
    Labeller(capital_share, usual=(0, 0.15), tolerated=(0, 0.35), min_words=5),
    Labeller(wordlike_share, usual=(0.85, 1), tolerated=(0.65, 1)),
    Labeller(mean_word_bytes, usual=(3.5, 9), tolerated=(2.5, 14), min_words=5),
    Labeller(
        sentence_end_share, usual=(0.02, 0.3), tolerated=(0.005, 0.6), min_words=30
    ),
    Labeller(stop_word_share, usual=(0.12, 0.65), tolerated=(0.04, 0.8), min_words=20),
    Labeller(echo_share, usual=(0, 0.1), tolerated=(0, 0.3), min_words=10),
    Labeller(repeated_trigram_share, usual=(0, 0.2), tolerated=(0, 0.5), min_words=10),
)


def apply_labellers(words: Words, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(words) for labeller in labellers]).astype(
        np.int8
    )
