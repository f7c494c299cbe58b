"""Tests for I-Match signatures."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from gaugeyard.llm.imatch import (
    LexiconSubsets,
    build_lexicon,
    compute_signatures,
    signature_similarity,
)
from gaugeyard.operators.skew import SKEW_THRESHOLD_ROWS
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
    insert_random_words,
)

TEXTS = [prose(seed, 200) for seed in range(200)]
DOCUMENT_FREQUENCIES = Counter(
    term for text in TEXTS for term in set(re.findall(r"\w+", text.lower()))
)
MID_FREQUENCY_TERMS = sorted(
    term for term, n in DOCUMENT_FREQUENCIES.items() if 2 <= n <= 20
)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(*TEXTS))


def signatures(lexicon, *texts: str | None) -> list[list[int]]:
    return [
        hashes
        for _, hashes in sorted(
            collect_rows(compute_signatures(documents(*texts), lexicon))
        )
    ]


def test_lexicon_contains_exactly_the_mid_frequency_terms(lexicon):
    assert_rows_equal(
        lexicon.select("idf"),
        [(math.log(200 / DOCUMENT_FREQUENCIES[t]),) for t in MID_FREQUENCY_TERMS],
    )


def test_signatures_ignore_order_case_repeats_stop_words_and_typos(lexicon):
    lexicon_terms = [
        term
        for term in re.findall(r"\w+", TEXTS[0].lower())
        if term in MID_FREQUENCY_TERMS
    ]
    noisy_text = insert_random_words(
        TEXTS[0], 0, DOCUMENT_FREQUENCIES.most_common(1)[0][0], "tpyo"
    )
    original, *variants = signatures(
        lexicon, TEXTS[0], noisy_text, "! ".join(lexicon_terms[::-1] * 2).upper()
    )
    assert variants == [original, original]


def test_new_term_changes_signature_in_proportion_to_subset_size(lexicon):
    new_terms = [term for term in MID_FREQUENCY_TERMS if term not in TEXTS[0].lower()][
        :300
    ]
    original, *variants = signatures(
        lexicon, TEXTS[0], *(f"{TEXTS[0]} {term}" for term in new_terms)
    )
    for subset, share in enumerate(LexiconSubsets().shares):
        change_rate = sum(
            variant[subset] != original[subset] for variant in variants
        ) / len(variants)
        assert change_rate == pytest.approx(
            share, abs=4 * math.sqrt(share * (1 - share) / len(variants))
        )


def test_texts_without_lexicon_terms_do_not_collide(lexicon):
    texts = [
        None,
        "",
        "?!",
        "...",
        "unheard of",
        "never seen",
        LONG_TEXT,
        f"{LONG_TEXT[:50]}",
    ]
    keys = [hashes[0] for hashes in signatures(lexicon, *texts)]
    assert keys[0] == keys[1] and len(set(keys)) == len(texts) - 1


def test_last_word_of_long_text_affects_signature(lexicon):
    prefix = " ".join(MID_FREQUENCY_TERMS[:10]) + " filler" * 400_000
    original, extended = signatures(
        lexicon, prefix, f"{prefix} {MID_FREQUENCY_TERMS[10]}"
    )
    assert original[0] != extended[0]


def test_similarity_ignores_subsets_empty_in_both_documents(spark):
    pairs_df = create_dataframe(
        [([1, 2, 0, 0], [1, 3, 0, 4]), ([5, 0], [5, 0])], "a array<long>, b array<long>"
    )
    assert_rows_equal(
        pairs_df.select(signature_similarity("a", "b")), [(1 / 3,), (1.0,)]
    )


def test_joined_lexicon_matches_broadcast_lexicon(lexicon):
    docs_df = create_edge_case_documents().unionByName(
        documents(*TEXTS[:20]), allowMissingColumns=True
    )
    broadcast_rows = collect_rows(compute_signatures(docs_df, lexicon))
    assert len(broadcast_rows) == len(EDGE_CASE_ROWS) + 20
    assert_rows_equal(
        compute_signatures(docs_df, lexicon, max_broadcast_terms=0), broadcast_rows
    )


def test_lexicon_join_spreads_skewed_duplicates_across_partitions(spark, lexicon):
    text = " ".join(MID_FREQUENCY_TERMS[:8])
    duplicates_df = (
        spark.range(8 * SKEW_THRESHOLD_ROWS)
        .toDF("doc_id")
        .withColumn("text", lit(text))
    )
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        signatures_df = compute_signatures(
            duplicates_df, lexicon, max_broadcast_terms=0
        )
        partition_counts = (
            signatures_df.groupBy("signatures", spark_partition_id().alias("task"))
            .count()
            .collect()
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [row.signatures for row in partition_counts] == signatures(
        lexicon, text
    ) * len(partition_counts)
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 8 * SKEW_THRESHOLD_ROWS and max(sizes) < 0.6 * sum(sizes)


def test_empty_corpus_builds_usable_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents())
    assert (
        empty_lexicon.isEmpty()
        and compute_signatures(documents(), empty_lexicon).isEmpty()
    )
    first, second = signatures(empty_lexicon, *TEXTS[:2])
    assert first[0] != second[0]
    assert build_lexicon(create_edge_case_documents()).isEmpty()
