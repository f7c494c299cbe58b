"""Test the vectorised text helpers against pure Python equivalents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeyard.llm import words as words_module
from gaugeyard.llm.expressions import WORD_PATTERN
from gaugeyard.llm.words import WordCache, WordBatch, get_word_shapes

text_batches = st.lists(
    st.text("abÉ1-. \t\n\v\f\r\x1c\u00a0中", max_size=30), max_size=6
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def decode_words(batch: WordBatch) -> list[list[str]]:
    return [
        batch.vocabulary.take(batch.codes[row]).to_pylist()
        for row in range(len(batch.codes))
    ]


@deterministic_settings
@given(text_batches)
def test_words_split_on_ascii_whitespace_and_terms_on_non_word_characters(texts):
    batch = WordBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(batch) == [re.findall(WORD_PATTERN, text) for text in texts]
    assert decode_words(batch.terms()) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


@deterministic_settings
@given(text_batches)
def test_counts_and_sums_are_computed_per_row(texts):
    codes = WordBatch.of(pa.array(texts, pa.string())).codes
    distinct_codes, counts = codes.counted()
    for row in range(len(texts)):
        actual = list(
            zip(distinct_codes[row], distinct_codes.holding(counts)[row], strict=True)
        )
        assert actual == sorted(Counter(codes[row]).items())
        assert codes.sums()[row] == np.sum(codes[row])


def test_word_cache_is_bounded_and_encodes_correctly(monkeypatch):
    monkeypatch.setattr(words_module, "CACHED_WORDS", 40)
    monkeypatch.setattr(words_module, "WORDS_PER_CALL", 10)
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or [int(word)] for word in words]
    )
    text = pa.array([" ".join(map(str, range(500)))])
    for _ in range(2):
        assert cache.encode(WordBatch.of(text))[0].tolist() == list(range(500))
    assert 500 + 450 <= len(cache_misses) <= 500 + 470


def test_word_shapes_preserve_punctuation_and_collapse_alphanumeric_runs():
    words = pa.array(["Tom2!", "ÉTÉ!!", "x.y", "12-34"])
    assert get_word_shapes(words).to_pylist() == ["Aa9!", "A!!", "a.a", "9-9"]
