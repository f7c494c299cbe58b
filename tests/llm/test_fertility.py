"""Tests for text counts, tokenizer fertility metrics and their acceptance bands."""

import math
from collections import Counter
from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeyard.llm.fertility import MEASURES, evaluate_fertility, measure_texts
from gaugeyard.llm.jobs import FERTILITY_VOCABULARIES
from gaugeyard.llm.text_counts import TextCounts, count_text
from gaugeyard.llm.vocabularies import vocabulary_path
from gaugeyard.llm.words import WordBatch
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)

LATIN_TO_CYRILLIC = str.maketrans("abdefghiklmnoprstuvw", "абдефгхиклмнопрстувш")


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [vocabulary_path(name) for name in FERTILITY_VOCABULARIES]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aaé#<   \n\n\r\u00a0", max_size=60), min_size=1, max_size=4))
def test_counts_match_reference_implementation(texts):
    batch = pa.array(texts)
    actual = list(zip(*count_text(batch, WordBatch.of(batch)), strict=True))
    assert actual == [plain.compute_text_counts(text) for text in texts]


def test_metrics_match_sentencepiece_tokenization(vocabularies):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=vocabularies[0])
    text = "The quick ᚠᚢ fox\n\n  and the other fox"
    ids = [token for word in text.split() for token in tokenizer.encode(word)]
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    n_chars = len("".join(text.split()))
    n_byte_tokens = sum(map(tokenizer.is_byte, ids))
    assert n_byte_tokens
    expected = (
        n_chars / len(ids),
        n_byte_tokens / len(ids),
        entropy / math.log2(len(ids)),
    )
    assert_rows_equal(
        measure_texts(documents(text), vocabularies[:1]).select(*MEASURES), [expected]
    )


def test_detects_dominant_script_by_letter_count(vocabularies):
    scripts = {
        "abc мирный 12345678": "Cyrillic",
        "ab αβ": "Latin",
        "中文": "Han",
        "1 ?": "Other",
    }
    actual = measure_texts(documents(*scripts), vocabularies).select("doc_id", "script")
    assert_rows_equal(actual, enumerate(scripts.values()))


def test_bands_are_per_language_with_script_fallback_for_rare_languages(vocabularies):
    def make_noise(alphabet: Sequence[str]) -> str:
        return " ".join("".join(Random(i).choices(alphabet, k=6)) for i in range(200))

    def make_cyrillic_text(seed: int) -> str:
        return prose(seed, 200).lower().translate(LATIN_TO_CYRILLIC)

    inliers = [("en", prose(seed, 200)) for seed in range(30)]
    inliers += [("runic", make_noise("ᚠᚢᚦᚨᚱᚲᚷᚹ"[seed % 2 :])) for seed in range(30)]
    inliers += [(None, make_cyrillic_text(seed)) for seed in range(30)]
    inliers += [
        ("rare", prose(1, 200)),
        ("rare", make_cyrillic_text(1)),
        ("rare", make_noise("αβγδ")),
    ]
    outliers = {
        ("en", make_noise("ᚠᚢᚦᚨᚱᚲᚷᚹ")): "chars_per_token",
        ("rare", make_noise("qX7z%J")): "chars_per_token",
        ("en", make_noise(["ka", "mi"])): "token_entropy",
    }
    rows = [(i, *row) for i, row in enumerate([*outliers, *inliers])]
    result = evaluate_fertility(
        create_dataframe(rows, "doc_id long, lang string, text string"), vocabularies
    )
    rejected = result.where("NOT kept").select("doc_id", "base_failed", "out_of_band")
    assert_rows_equal(
        rejected, [(i, False, metric) for i, metric in enumerate(outliers.values())]
    )


def test_base_rules_reject_texts_under_fifty_words_or_over_half_repeated(vocabularies):
    def make_text(n_repeated: int, n_words: int) -> str:
        return " ".join(
            ["x"] * n_repeated + [f"w{i}" for i in range(n_words - n_repeated)]
        )

    docs = documents(
        make_text(0, 49), make_text(0, 50), make_text(25, 50), make_text(26, 50)
    )
    result = evaluate_fertility(docs, vocabularies).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        result, [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    )


def test_returns_one_row_per_edge_case_document(vocabularies):
    result = evaluate_fertility(create_edge_case_documents(), vocabularies)
    expected = [
        (doc_id, *plain.compute_text_counts(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(result.select("doc_id", *TextCounts._fields), expected)
    blank_docs = result.where("n_words = 0").select(*MEASURES, "kept")
    assert_rows_equal(blank_docs, [(None, None, None, False)] * 3)
    assert evaluate_fertility(documents(), vocabularies).isEmpty()
