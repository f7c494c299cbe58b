"""Exact counts of words, symbols and repetition in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import WordBatch, python_values

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3


class TextCounts(NamedTuple):
    """Per-text word, symbol and repetition counts.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in trigrams that occur more than once in the text, including the first occurrence.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


COUNTS_SCHEMA = ", ".join(f"{name} long" for name in TextCounts._fields)


def count_text(texts: pa.Array, words: WordBatch) -> TextCounts:
    """Compute the counts for each text, given its tokenised words."""
    encoded = python_values(texts.cast(pa.large_binary()))
    return TextCounts(
        n_words=words.codes.lengths,
        word_chars=words.codes.looked_up(
            pc.utf8_length(words.vocabulary).to_numpy()
        ).sums(),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in encoded]),
        n_repeat_words=_count_repeated_words(words.codes),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(codes: RaggedArray) -> np.ndarray:
    rows, last_offset = codes.rows, WINDOW_WORDS - 1
    starts = np.flatnonzero(rows[:-last_offset] == rows[last_offset:])
    ngram_ids = rows[starts]
    # Extend the n-grams one word at a time, pruning those already unique within their text.
    for offset in range(WINDOW_WORDS):
        ngram_keys = (
            ngram_ids.astype(np.int64) * len(rows) + codes.values[starts + offset]
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(rows), bool)
    in_repeated_ngram[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return codes.holding(in_repeated_ngram).sums()
