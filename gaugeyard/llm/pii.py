"""Detect PII, using regexes for structured kinds and a skip-chain CRF for the rest."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, length

from gaugeyard.llm.batches import map_texts, broadcast_model
from gaugeyard.llm.expressions import WORD_PATTERN, sanitize_text
from gaugeyard.llm.sampling import hash_sample
from gaugeyard.llm.skip_chain import (
    PUNCTUATION,
    SkipChainGraph,
    SkipChainModel,
    fit_skip_chain,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("name", "address", "account")
LABELS = (None, *MODEL_KINDS)
SPANS_TYPE = "array<struct<kind string, start long, end long>>"
# Gazetteer of common given names in four languages. The model uses membership as a feature.
GIVEN_NAMES = """
    Alice Anna Carlos Carmen Claire Daniel David Elizabeth Emma François Hans James Jean Jennifer
    John José Juan Julia Klaus Laura Linda Lucía Maria Marie Mary Michael Paul Peter Pierre Robert
    Sarah Sophie Stefan Susan Thomas William
""".split()

# The domain is optional so that a local part without one is consumed rather than retried from
# each of its characters. This keeps the search linear in the length of the text.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def train_pii_model(
    annotations_df: DataFrame, max_examples: int = 1000, max_chars: int = 2000
) -> SkipChainModel:
    """Train the model on a hash sample of at most ``max_examples`` (``text``, ``spans``) rows.

    Passages longer than ``max_chars`` are skipped. A word that overlaps a ``MODEL_KINDS`` span gets
    that label, and null spans are ignored. A model trained on no examples detects nothing.
    """
    spans = array_compact(coalesce("spans", array()))
    passages_df = annotations_df.select(
        sanitize_text().alias("text"), spans.alias("spans")
    )
    short_passages_df = passages_df.where(length("text") <= max_chars)
    examples = hash_sample(short_passages_df, max_examples, "text").collect()
    graph = SkipChainGraph.of(
        pa.array([example.text for example in examples], pa.string()), GIVEN_NAMES
    )
    labels = [
        label for example in examples for label in _spans_to_word_labels(*example)
    ]
    return fit_skip_chain(graph, np.array(labels, np.int64), len(LABELS))


def detect_pii(
    docs: DataFrame, model: SkipChainModel, confidence: float = 0.85
) -> DataFrame:
    """Return doc_id and ``spans``, sorted by kind and start, for each (``doc_id``, ``text``) row.

    The model adds words whose label probability is at least ``confidence`` and never removes a
    regex match, so spans of different kinds may overlap. Texts are not truncated, null and empty
    texts have no spans, and every input row produces one output row.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def detect_spans(texts: pa.Array) -> list[list[list[Span]]]:
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
            spans[row] += find_pattern_spans(texts[row].as_py())
        labels = model_broadcast.value.labels(
            SkipChainGraph.of(texts, GIVEN_NAMES), confidence
        )
        for row in np.flatnonzero(labels.sums()):
            spans[row] += _word_labels_to_spans(texts[row].as_py(), labels[row])
        return [spans]

    return map_texts(docs.select("doc_id", "text"), detect_spans, f"spans {SPANS_TYPE}")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation."""
    matches_by_kind = {
        "email": (
            match
            for match in EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        "ip": (match for match in IP_PATTERN.finditer(text) if _is_valid_ip(match[0])),
        "card": (
            match
            for match in CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind in PATTERN_KINDS
        for match in matches_by_kind[kind]
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_valid_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _spans_to_word_labels(text: str, spans: Iterable[Span]) -> Iterator[int]:
    char_labels = np.zeros(len(text), np.int64)
    for kind, start, end in spans:
        if kind in MODEL_KINDS and None not in (start, end):
            char_labels[start:end] = LABELS.index(kind)
    return (
        char_labels[slice(*word.span())].max()
        for word in re.finditer(WORD_PATTERN, text)
    )


def _word_labels_to_spans(text: str, labels: np.ndarray) -> list[Span]:
    """Merge consecutive words with the same label into spans, trimming surrounding punctuation."""
    spans = []
    labelled_words = zip(labels.tolist(), re.finditer(WORD_PATTERN, text), strict=True)
    for label, group in groupby(labelled_words, lambda pair: pair[0]):
        if label:
            span_words = [word for _, word in group]
            start, end = span_words[0].start(), span_words[-1].end()
            start = end - len(text[start:end].lstrip(PUNCTUATION))
            end = start + len(text[start:end].rstrip(PUNCTUATION))
            spans.append((label, start, end))
    return [
        Span(LABELS[label], start, end)
        for label, start, end in sorted(spans)
        if start < end
    ]
