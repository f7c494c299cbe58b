"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeyard.llm.ragged import RaggedArray

CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 4096
WORD_SHAPE_PATTERNS = {
    "a": r"[\p{Ll}\p{Lm}\p{Lo}\pM]+",
    "A": r"[\p{Lu}\p{Lt}]+",
    "9": r"\pN+",
}


@dataclass(frozen=True)
class WordBatch:
    """The words of each text, in order, as ``codes`` that index the batch's ``vocabulary``."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        lengths = pc.binary_length(words).to_numpy()
        layout = RaggedArray.of_lengths(
            lengths, word_lists.value_lengths().to_numpy()
        ).where(lengths > 0)
        encoded = words.filter(lengths > 0).dictionary_encode()
        return cls(encoded.dictionary, layout.holding(encoded.indices.to_numpy()))

    def terms(self) -> Self:
        """Split the words into lowercase alphanumeric terms."""
        lowercased = pc.utf8_lower(self.vocabulary)
        vocab_terms = WordBatch.of(
            pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        )
        return WordBatch(vocab_terms.vocabulary, self.codes.expanded(vocab_terms.codes))


class WordCache:
    """Encodes texts word by word, using a bounded cache of each word's token ids."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, words: WordBatch) -> RaggedArray:
        """Return the token ids of each text."""
        distinct_words = python_values(words.vocabulary)
        packed_ids = list(map(self._known.get, distinct_words))
        cache_misses = [code for code, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            self._make_room()
            codes = cache_misses[start : start + WORDS_PER_CALL]
            uncached_words = [distinct_words[code] for code in codes]
            for code, word, ids in zip(
                codes, uncached_words, self._encode_words(uncached_words), strict=True
            ):
                packed_ids[code] = array("i", ids).tobytes()
                if len(word) <= MAX_CACHED_WORD_LENGTH:
                    self._known[word] = packed_ids[code]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        lengths = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ids.itemsize
        )
        return words.codes.expanded(RaggedArray.of_lengths(ids, lengths))

    def _make_room(self) -> None:
        """If the cache is full, evict the newest entries, which tend to be the rarest words."""
        if len(self._known) >= CACHED_WORDS:
            for _ in range(CACHED_WORDS // 4):
                self._known.popitem()


def get_word_shapes(words: pa.Array) -> pa.Array:
    """Collapse runs of capitals to A, other letters to a and digits to 9: 'Tom2!' -> 'Aa9!'."""
    for symbol, pattern in WORD_SHAPE_PATTERNS.items():
        encoded = words.dictionary_encode()
        words = pc.replace_substring_regex(encoded.dictionary, pattern, symbol).take(
            encoded.indices
        )
    return words


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = python_values(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Return the SplitMix64 output at index ``seed``, with each unsigned value as initial state."""
    state = values + (np.atleast_1d(seed).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    state ^= state >> 30
    state *= 0xBF58476D1CE4E5B9
    state ^= state >> 27
    state *= 0x94D049BB133111EB
    state ^= state >> 31
    return state


def python_values(values: pa.Array) -> list:
    """Convert an Arrow array to a list; several times faster than ``to_pylist`` for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()
