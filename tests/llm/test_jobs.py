"""Test the built-in corpus jobs on sample tables against Python references and held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import cycle
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugeyard.llm import jobs
from gaugeyard.llm.vocabularies import vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm import plain


def table(data_dir: str, name: str, key: str = "doc_id") -> dict[int, dict]:
    return {
        row[key]: row for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        doc_id: row["text"] or ""
        for doc_id, row in table(sample_dir, "documents").items()
    }


def test_url_verdicts_follow_rules_and_model_mostly_agrees(spark, sample_dir):
    pages = table(sample_dir, "pages", "page_id")
    agreements = []
    for row in jobs.url_verdicts(spark, sample_dir).collect():
        url = urlsplit(pages.pop(row.page_id)["url"])
        assert (row.host, row.path) == (url.netloc.lower(), url.path)
        matching_rules = {
            host + path: verdict
            for verdict, host, path in jobs.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        }
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(row.rule, model_verdict)
        agreements += [model_verdict == row.verdict] if matching_rules else []
    assert not pages and sum(agreements) >= 0.95 * len(agreements)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.ENCODING_VOCABULARY))

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_assigned_tokens_are_secrets_and_plain_numbers_are_not(
    spark, sample_dir, texts
):
    findings = jobs.secret_findings(spark, sample_dir).collect()
    token_findings = [
        row for row in findings if texts[row.doc_id][: row.start].endswith('token = "')
    ]
    numeric_findings = [
        row for row in findings if texts[row.doc_id][row.start : row.end].isdigit()
    ]
    assert len(token_findings) == sum(
        text.count('token = "') for text in texts.values()
    )
    assert all(row.is_secret for row in token_findings) and not any(
        row.is_secret for row in numeric_findings
    )


def test_pii_job_keeps_all_pattern_spans_and_adds_few_model_spans(
    spark, sample_dir, texts
):
    rows = jobs.personal_data(spark, sample_dir).collect()
    n_extended = 0
    for doc_id, *counts, digest, reported_spans in rows:
        spans = plain.find_pii_spans(texts[doc_id])
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(serialized_spans) and reported_spans.startswith(
            serialized_spans
        )
        n_extended += reported_spans != serialized_spans
    assert len(rows) == len(texts) and n_extended <= 0.01 * len(rows)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_predictions_beat_majority_baseline_on_held_out_fold(
    spark, sample_dir, texts, job, label
):
    rows = job(spark, sample_dir).collect()
    labels = table(sample_dir, "labels")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    pairs = [(row.predicted, labels[row.doc_id][label]) for row in held_out_rows]
    baseline_errors = min(Counter(expected for _, expected in pairs).values())
    assert (
        sum(predicted != expected for predicted, expected in pairs)
        <= baseline_errors / 2
    )
    training_rows = jobs.read_training_labels(spark, sample_dir, label).collect()
    assert not {row.doc_id for row in training_rows} & {
        row.doc_id for row in rows if row.held_out
    }


def test_near_duplicates_match_brute_force_comparison(spark, sample_dir, texts):
    clusters_df = jobs.near_duplicates(spark, sample_dir).select("doc_id", "class_id")
    assert_rows_equal(clusters_df, plain.find_duplicate_classes(texts).items())


def test_source_mix_is_within_one_block_of_each_target(spark, sample_dir, texts):
    rows = jobs.source_mix(spark, sample_dir).collect()
    source_sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        assert (
            row.size == len(plain.words(texts[row.doc_id]))
            and row.taken <= 3 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = plain.compute_capped_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    )
    assert (
        len(rows) == len(texts)
        and {row.source: row.source_size for row in rows} == source_sizes
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=32)


def test_fertility_rules_keep_high_quality_documents_and_reject_most_others(
    spark, sample_dir, texts
):
    labels = table(sample_dir, "labels")
    verdicts_by_quality = {0: [], 1: []}
    for row in jobs.fertility_rules(spark, sample_dir).collect():
        assert row[1:6] == plain.compute_text_counts(texts[row.doc_id])
        if row.doc_id in labels and row.n_words >= 50:
            verdicts_by_quality[labels[row.doc_id]["quality"]].append(row.kept)
    low_quality_pass_rate, high_quality_pass_rate = (
        sum(flags) / len(flags) for flags in verdicts_by_quality.values()
    )
    assert high_quality_pass_rate >= 0.99 and low_quality_pass_rate <= 0.3
