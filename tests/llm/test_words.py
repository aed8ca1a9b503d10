import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pushback.llm.words import NON_SPACE, Words
from tests.llm.brute_force import shingle_set

TEXTS = st.lists(st.text("aAb\x00é \n", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts], NON_SPACE)
    expected = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    tokens = words.spelled(np.arange(len(words.starts))).to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == sum(expected, [])
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    shingles, sizes = Words([text.encode() for text in texts], NON_SPACE).shingle_sets(
        width
    )
    expected = [shingle_set(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(shingles)) == len(set().union(*expected))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    texts = [
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
        b"x" * 50_000 + b"y" + b"x" * 50_000,
        b"x" * 100_001,
    ]
    assert len(set(Words(texts, NON_SPACE).hashes)) == 4
