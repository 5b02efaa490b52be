"""Test the array kernels against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import arrays
from paysieve.llm.text import ALPHANUMERIC
from tests.llm.corpus import ascii_lower, make_text_batch, words_of

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
TEXTS = st.lists(st.none() | st.text() | st.text("aAb \n\0é-", max_size=60), min_size=1)


@hypothesis_settings
@given(TEXTS)
def test_word_tokenization_matches_regex(texts):
    default_words = make_text_batch(texts).words()
    normalized_words = make_text_batch(texts).words(ALPHANUMERIC, lower=True)
    expected_normalized = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    for words, expected in (
        (default_words, list(map(words_of, texts))),
        (normalized_words, expected_normalized),
    ):
        actual = [
            words.spelled(np.arange(start, end))
            for start, end in pairwise(words.offsets)
        ]
        assert [
            [word.decode() for word in doc_words] for doc_words in actual
        ] == expected


@hypothesis_settings
@given(TEXTS)
def test_character_class_counts_sum_to_text_length(texts):
    counts = make_text_batch(texts).class_counts(make_text_batch(texts).offsets)
    assert counts.sum(axis=1).tolist() == [len(text or "") for text in texts]


def test_word_hashes_depend_on_every_byte_and_length():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for char in "ab\0"
    }
    space_hashes, newline_tab_hashes = (
        make_text_batch([sep.join(words)]).words().hashes for sep in (" ", "\n\t")
    )
    assert len(set(space_hashes)) == len(words)
    assert (space_hashes == newline_tab_hashes).all()


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(2**64 - 4, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sort_is_stable_and_compression_is_lossless(values):
    keys = np.array(values, np.uint64)
    assert (
        arrays.stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    )
    columns = [keys, arrays.downcast_unsigned(keys % 300)]
    assert [
        column.tolist() for column in arrays.decompress(arrays.compress(columns))
    ] == [values, list(keys % 300)]
