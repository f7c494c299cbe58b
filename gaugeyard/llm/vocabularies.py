"""Locate and load the vocabulary files of public tokenisers."""

import base64
import os
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

from gaugeyard.llm.words import WordCache

# Pre-tokenisation pattern used with byte-level BPE rank files.
TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """A word encoder and a mask of the fallback token ids, which represent raw bytes, not text."""

    words: WordCache
    is_fallback: np.ndarray


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level ``.tiktoken`` rank file, or any other file as a SentencePiece model."""
    content = Path(path).read_bytes()
    return (
        _load_tiktoken(content)
        if path.endswith(".tiktoken")
        else _load_sentencepiece(content)
    )


def _load_sentencepiece(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = [
        model.is_byte(piece_id) or model.is_unknown(piece_id)
        for piece_id in range(len(model))
    ]
    return Vocabulary(
        WordCache(partial(model.encode, num_threads=1)), np.array(is_fallback)
    )


def _load_tiktoken(content: bytes) -> Vocabulary:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=TIKTOKEN_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token

    def encode(words: list[str]) -> list[list[int]]:
        return [model.encode_ordinary(f" {word}") for word in words]

    return Vocabulary(WordCache(encode), is_fallback)
