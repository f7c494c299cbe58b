"""Test BagMinHash signatures, and near-duplicate clusters against brute-force pairwise comparison."""

import math
from random import Random

import numpy as np
import pytest

from gaugeyard.llm import near_duplicates
from gaugeyard.llm.bag_minhash import bag_minhash
from gaugeyard.llm.components import connected_components
from gaugeyard.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import splitmix64
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    prose,
    insert_random_words,
)


def signatures(size: int, *bags: dict[int, int]) -> np.ndarray:
    elements = splitmix64(
        np.array([element for bag in bags for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return bag_minhash(
        RaggedArray.of_lengths(elements, list(map(len, bags))), weights, size
    )


def assert_duplicate_classes(
    texts: list[str], similarity: SimilarityOptions = SimilarityOptions()
) -> None:
    clusters = plain.find_duplicate_classes(dict(enumerate(texts)))
    expected = [
        (doc_id, min_doc_id, doc_id == min_doc_id)
        for doc_id, min_doc_id in clusters.items()
    ]
    assert_rows_equal(cluster_near_duplicates(documents(*texts), similarity), expected)


@pytest.mark.parametrize(
    ("first", "second", "jaccard"),
    [
        ({1: 5}, {1: 7}, 5 / 7),
        ({1: 1000, 2: 1}, {1: 300, 2: 1, 3: 2}, 301 / 1003),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1), 0.8),
        (dict.fromkeys(range(50), 3), dict.fromkeys(range(50), 4), 0.75),
        ({1: 3}, {2: 3}, 0.0),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard_index(first, second, jaccard):
    size = 20_000
    agreement = np.mean(np.equal(*signatures(size, first, second)))
    assert agreement == pytest.approx(
        jaccard, abs=4 * math.sqrt(jaccard * (1 - jaccard) / size)
    )


def test_signature_is_independent_of_other_rows_in_batch():
    bag = {1: 2, 5: 9}
    assert (signatures(64, bag)[0] == signatures(64, {1: 1}, bag, {7: 10**6})[1]).all()


@pytest.mark.parametrize("block_shingles", [1, 500, 2**17])
def test_clusters_match_brute_force_comparison(spark, block_shingles):
    rng = Random(3)
    texts = [prose(seed, 120) for seed in range(6)]
    texts += [
        f"{prose('footer', 100)} {prose(seed, rng.randint(5, 30))}"
        for seed in range(25)
    ]
    for seed in range(90):
        texts.append(
            insert_random_words(rng.choice(texts), seed, *["new"] * rng.randint(0, 4))
        )
    rng.shuffle(texts)
    assert_duplicate_classes(texts, SimilarityOptions(block_shingles=block_shingles))


def test_similarity_weights_repeated_shingles_and_threshold_is_inclusive(spark):
    phrase = "a b c d e "
    unique_words = [f"w{i}" for i in range(104)]
    texts = [phrase * 10, phrase * 11, phrase * 30]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]).upper(),
        " ".join(unique_words[21:]),
    ]
    clusters_df = cluster_near_duplicates(documents(*texts)).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(clusters_df, enumerate([0, 0, 2, 3, 3, 5]))


@pytest.fixture
def visits(monkeypatch) -> list:
    """Record the planned comparisons passed to ``_in_parties`` during a test."""
    recorded_rows = []
    original_fn = near_duplicates._in_parties
    monkeypatch.setattr(
        near_duplicates,
        "_in_parties",
        lambda df: recorded_rows.extend(df.collect()) or original_fn(df),
    )
    return recorded_rows


def test_large_clusters_and_templated_pages_need_no_extra_comparisons(spark, visits):
    original = prose("family", 200)
    template = prose("template", 160)
    texts = [
        insert_random_words(original, seed, f"new{seed}") for seed in range(1500)
    ] + [original] * 500
    texts += [f"{template} {prose(seed, 30 + seed % 40)}" for seed in range(1000)]
    clusters_df = cluster_near_duplicates(
        documents(*texts), SimilarityOptions(block_shingles=10_000)
    )
    cluster_sizes_df = clusters_df.groupBy("class_id").count()
    assert_rows_equal(cluster_sizes_df.groupBy("count").count(), [(2000, 1), (1, 1000)])
    assert not visits


def test_pages_cluster_transitively_through_their_template(spark):
    template = prose("template", 160)
    texts = [f"{template} {prose(seed, 30 + seed % 20)}" for seed in range(60)]
    assert_duplicate_classes(
        [*texts, f"Now {template}"], SimilarityOptions(block_shingles=1)
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    edited_df = (
        create_edge_case_documents()
        .where("doc_id = 2")
        .replace({2: 9})
        .replace({"": f"Now {LONG_TEXT}"})
    )
    docs_df = create_edge_case_documents().union(edited_df)
    min_long = -(2**63)
    clusters = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (9, 9),
        (2**63 - 1, 9),
        (min_long, min_long),
    ]
    expected = [(*pair, pair[0] == pair[1]) for pair in [*clusters, (None, None)]]
    assert_rows_equal(cluster_near_duplicates(docs_df), expected)
    expected_df = docs_df.where(
        f"doc_id IS NULL OR doc_id IN (1, 4, 9, {min_long})"
    ).distinct()
    columns = ["text", *docs_df.drop("text").columns]
    assert_rows_equal(
        drop_near_duplicates(docs_df.select(columns)),
        collect_rows(expected_df.select(columns)),
    )


def test_texts_sharing_a_doc_id_are_retained_or_dropped_together(spark):
    first, second = prose(1), prose(2)
    retained = [(1, first), (2, first), (2, second)]
    dropped = [(3, first), (3, second)]
    assert_rows_equal(
        drop_near_duplicates(
            create_dataframe(retained + dropped, "doc_id long, text string")
        ),
        retained,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents()).isEmpty()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    nodes = Random(1).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        *((200, leaf) for leaf in range(100, 110)),
    ]
    components_df = connected_components(
        create_dataframe([*edges, (7, 7), (300, 300)], "a long, b long")
    )
    star_rows = [(node, 100) for node in (*range(101, 110), 200)]
    assert_rows_equal(components_df, [(node, 0) for node in range(1, 60)] + star_rows)
