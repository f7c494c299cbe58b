"""Tests for quality and toxicity scoring. The insults and group names are fictional."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugeyard.llm.examples import sample_labelled_documents
from gaugeyard.llm.quality import score_quality, train_quality
from gaugeyard.llm.toxicity import (
    TrainingOptions,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    labels,
    create_edge_case_documents,
    prose,
    insert_random_words,
)

INSULTS = ["grobble", "snarf", "wretchit"]
GROUPS = ["zorbians", "quellites"]
CLASSIFIERS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


def graded(seed: int) -> tuple[str, int]:
    words = prose(seed).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:4] for _ in range(20)),
    ]
    return (low_quality_texts[seed % 3], 0) if seed % 4 == 0 else (prose(seed), 1)


def insulting(seed: int) -> tuple[str, int]:
    insults = Random(seed).choices(INSULTS, k=2) if seed % 5 == 0 else []
    return insert_random_words(prose(seed), seed, *insults), int(bool(insults))


def train_classifier(train, make_example, **options):
    texts, true_labels = zip(*map(make_example, range(400)), strict=True)
    return train(documents(*texts), labels(*true_labels), **options)


def compute_accuracy(model, make_example) -> float:
    texts, true_labels = zip(*map(make_example, range(1000, 1300)), strict=True)
    return np.mean((model.score(pa.array(texts)) >= 0.5) == true_labels)


def test_knn_quality_model_is_accurate_on_held_out_texts(spark):
    assert compute_accuracy(train_classifier(train_quality, graded), graded) >= 0.99


def test_quality_score_is_cosine_weighted_vote_of_exact_nearest_neighbours(spark):
    model = train_classifier(
        train_quality, lambda seed: (prose(seed), seed % 2), neighbours=5
    )
    texts = [prose(seed) for seed in range(1000, 1300)]
    expected = []
    for doc_id, embedding in enumerate(model.embed(pa.array(texts))):
        nearest = sorted(zip(model.vectors @ embedding, model.labels, strict=True))[-5:]
        vote = sum(cosine * label for cosine, label in nearest) / sum(
            c for c, _ in nearest
        )
        expected.append((doc_id, round(float(vote), 6)))
    assert_rows_equal(score_quality(documents(*texts), model), expected)


def test_quality_score_includes_tied_neighbours_and_uses_mean_label_for_empty_text(
    spark,
):
    docs = documents(prose(1), prose(1), prose(2), prose(3))
    model = train_quality(docs, labels(0, 1, 1, 1), neighbours=1)
    assert_rows_equal(
        score_quality(documents(prose(1), None), model), [(0, 0.5), (1, 0.75)]
    )


def test_detects_held_out_toxic_texts_and_preserves_clean_rows(spark):
    model = train_classifier(train_toxicity, insulting)
    assert compute_accuracy(model, insulting) >= 0.99
    clean_text = prose(1, 3000)
    docs = documents(clean_text, f"{clean_text} {' '.join(INSULTS)}", None, "")
    assert_rows_equal(drop_toxic(docs, model), collect_rows(docs.where("doc_id != 1")))
    edge_case_docs = create_edge_case_documents().where("doc_id IS NULL OR doc_id < 9")
    assert_rows_equal(drop_toxic(edge_case_docs, model), collect_rows(edge_case_docs))


def test_learns_term_interactions_that_a_linear_model_cannot(spark):
    def make_interaction_example(seed: int) -> tuple[str, int]:
        """Make each insult toxic for only one group, so no single term predicts the label."""
        insult, group = seed % 2, seed // 2 % 2
        text = insert_random_words(
            prose(seed, 12), seed, INSULTS[insult], GROUPS[group]
        )
        return text, int(insult == group)

    assert (
        compute_accuracy(
            train_classifier(train_toxicity, make_interaction_example),
            make_interaction_example,
        )
        >= 0.95
    )
    linear_options = replace(TrainingOptions(), rank=0)
    assert (
        compute_accuracy(
            train_classifier(
                train_toxicity, make_interaction_example, training=linear_options
            ),
            make_interaction_example,
        )
        <= 0.75
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, train, score):
    edge_case_labels = [
        (1, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (4, 1),
        (None, 1),
        (77, 0),
        (2**63 - 1, 0),
    ]
    scores = collect_rows(
        score(
            create_edge_case_documents(),
            train(
                create_edge_case_documents(),
                create_dataframe(edge_case_labels, LABELS_SCHEMA),
            ),
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert len({value for doc_id, value in scores if doc_id in (1, 2, 3)}) == 1


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
@pytest.mark.parametrize("known", [(), (0,), (1, 1)])
def test_single_class_or_empty_labels_yield_constant_score(spark, train, score, known):
    docs = documents(prose(1), prose(2), None)
    model = train(docs, labels(*known))
    (value,) = {value for _, value in collect_rows(score(docs, model))}
    assert (value > 0.5) == (1 in known)
    assert score(documents(), model).isEmpty()


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_are_independent_of_partitioning(spark, train, score):
    texts, true_labels = zip(*map(insulting, range(60)), strict=True)
    docs = documents(*texts)
    repartitioned_docs = documents(*texts).repartition(5)
    expected, actual = (
        collect_rows(score(df, train(df, labels(*true_labels))))
        for df in (docs, repartitioned_docs)
    )
    assert sorted(expected) == sorted(actual)


def test_sampling_respects_limits_without_truncating_text(spark):
    docs = documents("x" * 1000, *["y" * 10] * 29)
    labels_df = labels(*[1] * 30)
    assert sample_labelled_documents(docs, labels_df, max_examples=7).count() == 7
    assert_rows_equal(
        sample_labelled_documents(docs, labels_df, 30, max_bytes=55).select("text"),
        [("y" * 10,)] * 5,
    )
