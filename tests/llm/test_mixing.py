"""Test mix targets, quotas and block selection against a sequential block allocation reference."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugeyard.llm import mixing
from gaugeyard.llm.mixing import MixOptions, apply_mix, plan_mix, assign_cyclic_weights
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpus import documents, create_edge_case_documents

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"B": 5, "a": 2, "b": 1, "c": 5, "d": 2, "é": 1, None: 5}
N_DOCUMENTS = {"B": 2, "a": 150, "b": 30, "c": 22, "d": 40, "é": 30, None: 1}
SOURCES = [
    source for source, n_documents in N_DOCUMENTS.items() for _ in range(n_documents)
]
ROWS = [
    (i, source, "word " * Random(i).randint(1, 60)) for i, source in enumerate(SOURCES)
]
SOURCE_WORD_COUNTS = {
    s: sum(len(text.split()) for _, source, text in ROWS if source == s)
    for s in WEIGHTS
}
TARGET_WORD_COUNTS = {
    source: plain.compute_capped_targets(SOURCE_WORD_COUNTS, WEIGHTS)[source]
    for source in WEIGHTS
}
OPTIONS = MixOptions(block_words=7, shard_blocks=50)


def build_mix_plan(docs_df, options: MixOptions = OPTIONS):
    return plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), options)


@pytest.fixture(scope="module")
def mix(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "STRETCH_WORDS", 40)
        return build_mix_plan(create_dataframe(ROWS, SCHEMA))


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(mix):
    assert [
        s
        for s, target in TARGET_WORD_COUNTS.items()
        if target == 3 * SOURCE_WORD_COUNTS[s]
    ] == ["B", "c", None]
    targets_df = mix.documents.select("source", "source_size", "target").distinct()
    assert_rows_equal(
        targets_df,
        [
            (source, SOURCE_WORD_COUNTS[source], TARGET_WORD_COUNTS[source])
            for source in WEIGHTS
        ],
    )


def test_shard_quotas_follow_highest_quotient_order(mix):
    order = plain.compute_allocation_order(
        TARGET_WORD_COUNTS,
        round(sum(SOURCE_WORD_COUNTS.values()) / OPTIONS.block_words),
    )
    quotas = Counter(
        (block_index // OPTIONS.shard_blocks, source)
        for block_index, source in enumerate(order)
    )
    expected = [(*key, n_blocks) for key, n_blocks in quotas.items()]
    assert_rows_equal(mix.quotas.select("shard", "source", "n_blocks"), expected)


def test_segments_fill_quotas_without_overlap_within_a_repeat(mix):
    segments = mix.pieces.collect()
    sampled_words = [
        (seg.doc_id, seg.repeat, seg.first_word + i)
        for seg in segments
        for i in range(seg.n_words)
    ]
    assert len(set(sampled_words)) == len(sampled_words)
    assert all(
        repeat < 3 and word_index < len(ROWS[i][2].split())
        for i, repeat, word_index in sampled_words
    )
    for shard, source, n_blocks in collect_rows(
        mix.quotas.select("shard", "source", "n_blocks")
    ):
        n_words = sum(
            seg.n_words
            for seg in segments
            if (seg.shard, seg.source) == (shard, source)
        )
        assert 0 <= n_blocks * OPTIONS.block_words - n_words < OPTIONS.block_words
    words_per_doc = Counter(doc_id for doc_id, _, _ in sampled_words)
    assert_rows_equal(
        mix.documents.select("doc_id", "taken"),
        [(i, words_per_doc[i]) for i, *_ in ROWS],
    )
    for source, n_words in Counter(
        SOURCES[doc_id] for doc_id, _, _ in sampled_words
    ).items():
        assert abs(n_words - TARGET_WORD_COUNTS[source]) <= OPTIONS.block_words


def test_selection_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    docs_df = create_dataframe(ROWS[::-1], SCHEMA).repartition(3)
    baseline_rows = collect_rows(mix.documents)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert_rows_equal(build_mix_plan(docs_df).documents, baseline_rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert set(
        collect_rows(build_mix_plan(docs_df, replace(OPTIONS, seed=1)).documents)
    ) != set(baseline_rows)


def test_apply_mix_repeats_whole_documents_as_planned(mix):
    repeat_counts = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.documents.collect()
    }
    expected = [row for row in ROWS for _ in range(repeat_counts[row[0]])]
    assert_rows_equal(apply_mix(create_dataframe(ROWS, SCHEMA), mix), expected)


def test_sources_without_positive_weight_are_excluded(spark):
    weight_rows = [("b", 1.0), ("c", -1.0), ("d", None), ("x", 9.0)]
    weights_df = create_dataframe(weight_rows, "source string, weight double")
    mix = plan_mix(
        create_dataframe(ROWS, SCHEMA), weights_df, MixOptions(block_words=1)
    )
    sampled_words_df = mix.documents.where("taken > 0").groupBy("source").sum("taken")
    assert_rows_equal(sampled_words_df, [("b", 3 * SOURCE_WORD_COUNTS["b"])])


def test_edge_case_rows_are_planned_once_and_keep_their_columns(spark):
    docs_df = create_edge_case_documents()
    mix = build_mix_plan(docs_df, MixOptions(block_words=1))
    expected = [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 80, 240), (-(2**63), 7, 21)]
    assert_rows_equal(
        mix.documents.where("doc_id < 9").select("doc_id", "size", "taken"), expected
    )
    assert mix.documents.agg(F.sum("taken") - F.sum("size")).first()[0] == 0
    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()


@pytest.mark.parametrize("texts", [(), (None, ""), ("one",)])
def test_corpus_smaller_than_one_block_yields_empty_mix(spark, texts):
    mix = build_mix_plan(documents(*texts))
    assert_rows_equal(mix.documents.select("taken"), [(0,)] * len(texts))


def test_physical_plan_has_no_python_udfs_or_cross_joins(mix):
    plan = get_physical_plan(mix.documents)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
