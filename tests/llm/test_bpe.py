"""Test that tree concatenation yields exactly the same token IDs as encoding the full text."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeyard.llm.bpe import (
    Codec,
    Encoded,
    concatenate_encodings,
    decode_documents,
    encode_documents,
)
from gaugeyard.llm.vocabularies import vocabulary_path
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Fragments whose encoding depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "ab",
        "the",
        "'",
        "'re",
        "'s",
        "!",
        "12",
        " ",
        "\n",
        "\u00a0",
        "\x1c",
        "Σ",
        "İ",
        "🙂",
    ),
    *(
        "e\u0301",
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
        "\u11a8",
        "中",
        "<|endoftext|>",
        "<|",
    ),
]
EDGE_CASE_TEXTS = [
    "a" * 3001,
    "ab" * 700 + " " * 900 + "!" * 777 + "'re",
    "x" + "\u0301" * 600 + "\u0323" + "y" * 200,
    "a<|endoftext|>" * 150,
    prose("unspaced", 600).replace(" ", ""),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def codec(name: str) -> Codec:
    return Codec(library(name).to_str())


def build_expected_row(name: str, doc_id: int | None, text: str | None) -> tuple:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return doc_id, ids, library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    runs=st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 2, 9, 70, 200])
        )
    ),
    places=st.lists(st.floats(0, 1), min_size=1, max_size=7),
)
def test_concatenation_matches_full_text_encoding_for_any_split(name, runs, places):
    text = "".join(fragment * count for fragment, count in runs)
    offsets = [0, *sorted(int(fraction * len(text)) for fraction in places), len(text)]
    chunks = [text[start:end] for start, end in pairwise(offsets)]
    ids = codec(name).encode(pa.array(chunks))
    concatenated = concatenate_encodings(
        codec(name), [Encoded(chunk, ids[i]) for i, chunk in enumerate(chunks)]
    )
    assert concatenated.ids.tolist() == build_expected_row(name, 0, text)[1]


def test_concatenating_prose_reencodes_only_a_small_window(monkeypatch):
    word_codec = codec(VOCABULARIES[0])
    input_sizes = []
    halves = [
        Encoded(text, word_codec.encode(pa.array([text]))[0])
        for text in [prose(1, 5000)] * 2
    ]
    original_encode = word_codec.encode
    monkeypatch.setattr(
        word_codec,
        "encode",
        lambda texts: input_sizes.append(texts.nbytes) or original_encode(texts),
    )
    concatenate_encodings(word_codec, halves)
    assert sum(input_sizes) < 1000


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_reference_tokenizer_with_small_leaf_size(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(2), "short"]
    expected = [build_expected_row(name, i, text) for i, text in enumerate(texts)]
    encoded = encode_documents(
        documents(*texts), vocabulary_path(name), 100, decode=True
    )
    assert_rows_equal(encoded, expected)
    assert_rows_equal(
        decode_documents(encoded, vocabulary_path(name)), [row[::2] for row in expected]
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    decoded = decode_documents(
        encode_documents(documents(*EDGE_CASE_TEXTS), path, 256), path
    )
    assert_rows_equal(decoded, enumerate(EDGE_CASE_TEXTS))


def test_returns_one_row_per_edge_case_document(spark):
    name = VOCABULARIES[0]
    encoded = encode_documents(
        create_edge_case_documents(), vocabulary_path(name), decode=True
    )
    assert_rows_equal(
        encoded, [build_expected_row(name, *row[:2]) for row in EDGE_CASE_ROWS]
    )
    assert encode_documents(documents(), vocabulary_path(name)).isEmpty()


def test_long_texts_with_duplicate_ids_are_encoded_separately(spark):
    name = VOCABULARIES[0]
    rows = [(None, prose(1)), (None, prose(1)), (None, prose(2))]
    encoded = encode_documents(
        create_dataframe(rows, "doc_id int, text string"), vocabulary_path(name), 100
    )
    assert_rows_equal(encoded, [build_expected_row(name, *row)[:2] for row in rows])


def test_decoding_skips_null_and_unknown_token_ids(spark):
    df = create_dataframe(
        [(1, None), (2, [None, -1, 320, 10**6])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(
        decode_documents(df, vocabulary_path(VOCABULARIES[0])), [(1, ""), (2, "a</w>")]
    )
