"""Test the pipeline from documents to token IDs. The toxic words and secret token are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeyard.llm.jobs import ENCODING_VOCABULARY
from gaugeyard.llm.secret_scan import MASK
from gaugeyard.llm.vocabularies import vocabulary_path
from gaugeyard.operators.reuse import materialize
from tests.builders import create_dataframe, write_parquet
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_edge_case_documents,
    prose,
    insert_random_words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TOKEN = "9c1185a5c5e9fc54612808977ee8f548b2258d31"


def collect_stage_results(spark, docs_df, data_dir) -> list[list]:
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(data_dir)))
        results.append(docs_df.collect())
    return results


@pytest.fixture
def unlabelled(spark, tmp_path):
    write_parquet(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = set(range(0, 150, 5))
    texts = {
        i: insert_random_words(prose(i), i, *["grobble", "snarf"] * (i in toxic_ids))
        for i in range(150)
    }
    texts |= {
        200: texts[1],
        201: f"{texts[2]} Again.",
        202: f'{prose(202)} token = "{TOKEN}"',
    }
    rows = [
        (i, text, "en", "rare" if i > 140 else "web", len(text))
        for i, text in texts.items()
    ]
    labels = [{"doc_id": i, "toxic": int(i in toxic_ids)} for i in range(120)]
    write_parquet(tmp_path / "labels.parquet", labels, LABELS_SCHEMA)

    docs_df = create_dataframe(rows, DOCUMENTS_SCHEMA)
    non_toxic, deduplicated, redacted, mixed, encoded = collect_stage_results(
        spark, docs_df, tmp_path
    )
    assert {row.doc_id for row in non_toxic} == texts.keys() - toxic_ids
    assert {row.doc_id for row in deduplicated} == texts.keys() - toxic_ids - {200, 201}
    expected_texts = {row.doc_id: row.text.replace(TOKEN, MASK) for row in deduplicated}
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    repeat_counts = Counter(row.doc_id for row in mixed)
    assert (
        repeat_counts[202] == 3
        and len(repeat_counts) < len(redacted)
        and set(mixed) <= set(redacted)
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(ENCODING_VOCABULARY))
    token_ids = {
        i: tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in expected_texts.items()
    }
    assert_rows_equal(
        encoded,
        [
            (row.doc_id, token_ids[row.doc_id], len(token_ids[row.doc_id]))
            for row in mixed
        ],
    )


def test_all_stages_handle_edge_case_rows(spark, unlabelled):
    non_toxic, deduplicated, redacted, mixed, encoded = collect_stage_results(
        spark, create_edge_case_documents(), unlabelled
    )
    assert Counter(non_toxic) == Counter(create_edge_case_documents().collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 4, None, -(2**63), 2**63 - 1]
    )
    assert Counter(row.text for row in redacted) == Counter(
        row.text for row in deduplicated
    )
    repeat_counts = Counter(row.doc_id for row in mixed)
    assert (repeat_counts[1], repeat_counts[4], repeat_counts[2**63 - 1]) == (0, 3, 1)
    assert Counter(row.doc_id for row in encoded) == repeat_counts


def test_empty_corpus_returns_no_rows(spark, unlabelled):
    write_parquet(unlabelled / "documents.parquet", [], DOCUMENTS_SCHEMA)
    result_df = corpus_pipeline.run(spark, str(unlabelled))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
