"""Byte-pair encoding by tree concatenation, and decoding.

A long text is repeatedly halved into chunks, regardless of token boundaries. The chunks are
distributed across the cluster, encoded in parallel, and merged pairwise up the tree. Each merge
re-encodes a window around the chunk boundary, doubling it until its tokens exactly match those on
both sides. This is sufficient because a token sequence is a text's encoding if every pair of
adjacent tokens is the encoding of the text it covers.
"""

import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    count,
    explode,
    format_string,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    sequence,
    xxhash64,
)
from tokenizers import Tokenizer

from gaugeyard.llm.batches import map_texts, broadcast_model_factory
from gaugeyard.llm.expressions import sanitize_text
from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import WordCache, WordBatch, python_values

MAX_CHUNK_CHARS = 16_384
INITIAL_WINDOW_RADIUS = 64
MIN_MATCHING_TOKENS = 8


class Codec:
    """A batch encoder and decoder built from the JSON of a ``tokenizers`` vocabulary file."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.first_reach = max([INITIAL_WINDOW_RADIUS, *map(len, added_tokens)])
        can_encode_by_word = (
            tokenizer.model.end_of_word_suffix
            and not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
            and all(token.split() == [token] for token in added_tokens)
        )
        self._words = WordCache(self._encode_each) if can_encode_by_word else None

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._words:
            return self._words.encode(WordBatch.of(texts))
        ids = self._encode_each(python_values(texts))
        return RaggedArray.of_arrow(pa.array(ids, pa.list_(pa.int32())))

    def decode(self, ids: RaggedArray) -> pa.Array:
        valid_ids = ids.where(
            (ids.values >= 0) & (ids.values < len(self._tokens))
        ).to_arrow()
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                valid_ids.offsets, self._tokens.take(valid_ids.values)
            )
            return pc.binary_join(tokens, " ")
        texts = (
            self._tokenizer.decode(row.as_py(), skip_special_tokens=False)
            for row in valid_ids
        )
        return pa.array(texts, pa.string())

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    vocab_path: str,
    max_chunk_chars: int = MAX_CHUNK_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) into (``doc_id``, ``ids``), adding ``decoded`` if ``decode``.

    The ids match the ``tokenizers`` output for the whole text, without added special tokens,
    truncation or padding, regardless of ``max_chunk_chars``. A text that fits in one chunk is not
    shuffled. Null and empty texts have no ids. Every input row produces one output row, including
    duplicates and rows with a null id. The file at ``vocab_path`` is only needed on the driver.
    """
    codec = _broadcast_codec(docs.sparkSession, vocab_path)
    schema = "ids array<int>, decoded string" if decode else "ids array<int>"

    def build_output_columns(ids: RaggedArray) -> dict[str, pa.Array]:
        return {"ids": ids.to_arrow()} | (
            {"decoded": codec.value.decode(ids)} if decode else {}
        )

    def encode_short_texts(texts: pa.Array) -> list[pa.Array]:
        return list(build_output_columns(codec.value.encode(texts)).values())

    def encode_chunks(texts: pa.Array) -> list[pa.Array]:
        return [texts, codec.value.encode(texts).to_arrow()]

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("leaf")
        chunk_token_ids = RaggedArray.of_arrow(chunks["ids"].combine_chunks())
        parts = [
            Encoded(text.as_py(), chunk_token_ids[i])
            for i, text in enumerate(chunks["text"])
        ]
        ids = concatenate_encodings(codec.value, parts).ids
        keys = {name: chunks[name][:1] for name in ("doc_id", "copies")}
        return pa.table(
            keys | build_output_columns(RaggedArray.of_lengths(ids, [len(ids)]))
        )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    is_long = F.length("text") > max_chunk_chars
    short_encoded = map_texts(texts.where(~is_long), encode_short_texts, schema)
    chunks = _split_into_chunks(texts.where(is_long), max_chunk_chars)
    long_encoded = (
        map_texts(chunks, encode_chunks, "text string, ids array<int>")
        .groupBy("doc_id", "digest")
        .applyInArrow(
            merge_chunks,
            f"doc_id {dict(texts.dtypes)['doc_id']}, copies long, {schema}",
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return short_encoded.unionByName(long_encoded.select(short_encoded.columns))


def decode_documents(encoded: DataFrame, vocab_path: str) -> DataFrame:
    """Decode (``doc_id``, ``ids``) into (``doc_id``, ``decoded``), keeping special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    codec = _broadcast_codec(encoded.sparkSession, vocab_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(RaggedArray.of_arrow(ids))

    ids = array_compact(coalesce("ids", array()))
    return encoded.select("doc_id", decode(ids).alias("decoded"))


def concatenate_encodings(codec: Codec, parts: Sequence[Encoded]) -> Encoded:
    """Recursively merge the encoded parts into the encoding of their concatenated text."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return _merge_encodings(
        codec,
        concatenate_encodings(codec, parts[:middle]),
        concatenate_encodings(codec, parts[middle:]),
    )


def _broadcast_codec(spark: SparkSession, vocab_path: str) -> Broadcast:
    return broadcast_model_factory(
        spark, partial(Codec, Path(vocab_path).read_text(encoding="utf-8"))
    )


def _split_into_chunks(texts: DataFrame, max_chunk_chars: int) -> DataFrame:
    """Halve each text until its chunks fit; one shuffle both distributes and deduplicates them."""
    depth = ceil(log2(F.length("text") / max_chunk_chars))
    chunk_chars = ceil(F.length("text") / F.pow(2.0, depth))
    chunks = regexp_extract_all("text", format_string("(?s).{1,%d}+", chunk_chars), 0)
    return (
        texts.withColumn("digest", xxhash64("text"))
        .select("doc_id", "digest", posexplode(chunks).alias("leaf", "text"))
        .groupBy("doc_id", "digest", "leaf", "text")
        .agg(count("*").alias("copies"))
    )


def _merge_encodings(codec: Codec, left: Encoded, right: Encoded) -> Encoded:
    """Merge two adjacent encodings by re-encoding a window around their boundary.

    Each half of the window is also encoded separately. It shares one end with the window and the
    other with ``left`` or ``right``, which aligns the three sequences without character offsets.
    """
    radius = codec.first_reach
    while True:
        before = left.text[-radius:]
        after = right.text[:radius]
        before_ids, after_ids, window_ids = codec.encode(
            pa.array([before, after, before + after])
        )
        prefix_len = _common_prefix_length(before_ids, window_ids)
        suffix_len = _common_prefix_length(
            after_ids[::-1], window_ids[prefix_len:][::-1]
        )
        n_stale_left = len(before_ids) - prefix_len
        n_stale_right = len(after_ids) - suffix_len
        n_matched_left = (
            _common_prefix_length(left.ids[::-1], before_ids[::-1]) - n_stale_left
        )
        n_matched_right = _common_prefix_length(right.ids, after_ids) - n_stale_right
        if _has_converged(left.text, before, n_matched_left) and _has_converged(
            right.text, after, n_matched_right
        ):
            left_ids = left.ids[: len(left.ids) - n_stale_left]
            right_ids = right.ids[n_stale_right:]
            ids = np.concatenate(
                [
                    left_ids,
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right_ids,
                ]
            )
            return Encoded(left.text + right.text, ids)
        radius *= 2


def _has_converged(text: str, half_window: str, n_matched: int) -> bool:
    # Unicode normalisation can reorder a run of combining marks, so the window must extend past it.
    has_base_char = any(
        not unicodedata.category(char).startswith("M") for char in half_window
    )
    return len(half_window) == len(text) or (
        n_matched >= MIN_MATCHING_TOKENS and has_base_char
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
