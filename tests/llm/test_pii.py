"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import re
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, xxhash64

from gaugeyard.llm.pii import (
    SPANS_TYPE,
    detect_pii,
    find_pattern_spans,
    train_pii_model,
)
from gaugeyard.llm.skip_chain import CONTEXT_OFFSETS, SkipChainGraph, SkipChainModel
from gaugeyard.llm.starter_annotations import generate_synthetic_annotations
from tests.builders import create_dataframe
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    "0",
    "1",
    "25",
    "256",
    "1.2",
    CARD_NUMBER,
    "é",
    "٣",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        generate_synthetic_annotations(documents(*map(prose, range(600))))
    )


def collect_pii_matches(model, *texts: str) -> list[list[tuple[str, str]]]:
    rows = sorted(detect_pii(documents(*texts), model).collect())
    return [
        [(kind, texts[i][start:end]) for kind, start, end in spans] for i, spans in rows
    ]


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == plain.find_pii_spans(text)


def test_matches_failing_validation_are_dropped_without_retry():
    text = f"a@b.c_d@e.f 300.1.2.3.4 0001.2.3.4, {CARD_NUMBER}, {CARD_NUMBER} 1, +1 (555) 010-0199, +12 345"
    assert [
        (kind, text[start:end]) for kind, start, end in find_pattern_spans(text)
    ] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "0001.2.3.4"),
        ("card", CARD_NUMBER),
        ("phone", "+1 (555) 010-0199"),
    ]


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_pattern_spans("@ " + "a" * 10**6 + " +" + "7" * 10**6 + ".1.1.1") == []


def test_belief_propagation_is_exact_on_a_chain_and_approximate_with_a_loop():
    graph = SkipChainGraph.of(pa.array(["Ann b c d Ann"]))
    rng = np.random.default_rng(0)
    features = np.unique(graph.features)
    weights = rng.normal(0, 0.2, (len(CONTEXT_OFFSETS), 3, len(features) + 1))
    for skip_weights, tolerance in ((np.zeros((3, 3)), 1e-9), (2 * np.eye(3), 0.02)):
        model = SkipChainModel(
            features, weights, rng.normal(0, 0.5, (3, 3)), skip_weights
        )
        feature_rows, context = model.feature_rows(graph), graph.context()
        unary = sum(
            weights[i][:, feature_rows[indices]].sum(axis=2)
            for i, indices in enumerate(context)
        )
        exact = np.zeros((3, 5))
        for path in product(range(3), repeat=5):
            chain_score = sum(model.chain[pair] for pair in pairwise(path))
            score = (
                unary[path, range(5)].sum()
                + chain_score
                + skip_weights[path[0], path[4]]
            )
            exact[path, range(5)] += np.exp(score)
        marginals = model.propagate(graph, feature_rows, context).marginals
        assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_link_consecutive_similar_mentions_within_a_text():
    graph = SkipChainGraph.of(
        pa.array(["Ann a a a ANN's, a a a (Ann) Ann", "", "a a a Ann"])
    )
    assert (graph.earlier.tolist(), graph.later.tolist()) == ([0, 4], [4, 8])


def test_distant_mention_is_detected_only_through_skip_edge(model):
    untitled_text = f"{prose(1, 300)} Ka de Okonkwo le mi ra"
    titled_text = f"Ba fi Dr. Okonkwo no se. {untitled_text}"
    name_match = ("name", "Okonkwo")
    assert collect_pii_matches(model, titled_text, untitled_text) == [
        [name_match, name_match],
        [],
    ]
    assert collect_pii_matches(replace(model, skip=0 * model.skip), titled_text) == [
        [name_match]
    ]


def test_model_spans_are_appended_after_pattern_spans(model):
    text = "🙂 ka Maria Kowalski, de lives at 12 Rosewood Street and passport X1234567 m@k.example"
    assert collect_pii_matches(model, text)[0] == [
        ("email", "m@k.example"),
        ("name", "Maria Kowalski"),
        ("address", "12 Rosewood Street"),
        ("account", "X1234567"),
    ]


def test_model_meets_held_out_precision_and_recall_and_ignores_plain_prose(model):
    held_out_df = documents(*map(prose, range(1000, 1200)))
    annotated_df = generate_synthetic_annotations(held_out_df, 200, seed=1).withColumn(
        "doc_id", xxhash64("text")
    )
    expected, predicted = (
        set(df.select("doc_id", inline("spans")).collect())
        for df in (annotated_df, detect_pii(annotated_df, model))
    )
    assert len(expected & predicted) >= 0.85 * len(predicted) and len(
        expected & predicted
    ) >= 0.8 * len(expected)
    assert detect_pii(held_out_df, model).where("size(spans) > 0").isEmpty()


def test_edge_case_rows_each_produce_one_output_row(model):
    rows = detect_pii(create_edge_case_documents(), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and not any(row.spans for row in rows[:-1])
    assert collect_pii_matches(model, f"{LONG_TEXT} 10.0.0.1")[0][0] == (
        "ip",
        "10.0.0.1",
    )
    assert detect_pii(documents(), model).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("Al", [None, ("name", None, 1)])]]
)
def test_only_pattern_spans_are_detected_without_annotations(spark, rows):
    untrained_model = train_pii_model(
        create_dataframe(rows, f"text string, spans {SPANS_TYPE}")
    )
    assert collect_pii_matches(untrained_model, f"Dear Al, {CARD_NUMBER}") == [
        [("card", CARD_NUMBER)]
    ]


def test_synthetic_annotations_support_empty_corpus(spark):
    for text, spans in generate_synthetic_annotations(documents(), 20).collect():
        assert all(
            re.fullmatch(r"\w.*\w", text[span.start : span.end]) for span in spans
        )
