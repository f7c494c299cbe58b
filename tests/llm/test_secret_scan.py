"""Tests for the secret scanner. All credentials are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import avg, col, concat

from gaugeyard.llm.forest import fit_forest
from gaugeyard.llm.secret_scan import (
    MASK,
    redact_secrets,
    scan_secrets,
    train_secret_forest,
)
from gaugeyard.llm.starter_findings import BASE62, generate_synthetic_findings
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import LONG_TEXT, documents, create_edge_case_documents, prose

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)
FILES_SCHEMA = "doc_id long, text string, path string"
HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
TOKEN = "".join(Random(1).choices(BASE62, k=36))
PRIVATE_KEY_PEM = f"-----BEGIN RSA PRIVATE KEY-----\n{TOKEN}\n{TOKEN}==\n-----END RSA PRIVATE KEY-----"
SECRETS = [
    ('token = "', HEX_DIGEST, '"'),
    ("hash API_KEY=", TOKEN, ""),
    ("", "AKIA" + TOKEN[:16].upper(), ","),
    ("", "AKIA" + "".join(2 * char for char in TOKEN[:8].upper()), ""),
    ("password=", HEX_DIGEST[:18], ""),
    ("see ", "ghp_" + TOKEN, "."),
    ("mysql://root:", "t7#Kq9zLw2Xe", "@db.example"),
    ("\n", PRIVATE_KEY_PEM, "\n"),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_DIGEST}",
    'api_key = "your_api_key_here"',
    "password: xxxxxxxxxxxxxxxxxxxx",
    "call getDefaultConnectionManager now",
    "order 4736962573099581 shipped",
    "id 123e4567-e89b-12d3-a456-426614174000",
    "Donaudampfschifffahrtsgesellschaft",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def test_secrets_are_detected_at_code_point_offsets_and_redacted(forest):
    text = "🙂 é "
    expected_text = "🙂 é "
    expected_spans = []
    for before, value, after in SECRETS:
        start = len(text + before)
        expected_spans.append(
            (start, start + len(value), hashlib.sha256(value.encode()).hexdigest())
        )
        text += f"{before}{value}{after} {prose(value, 9)} "
        expected_text += f"{before}{MASK}{after} {prose(value, 9)} "
    findings_df = scan_secrets(documents(text), forest, "source").where("is_secret")
    assert_rows_equal(findings_df.select("start", "end", "digest"), expected_spans)
    assert (
        redact_secrets(documents(text), forest, "source").first().text == expected_text
    )


def test_classifier_rejects_false_positive_candidates(forest):
    docs_df = documents(
        *(f"{prose(line, 9)} {line} {prose(1, 9)}" for line in NON_SECRET_TEXTS)
    )
    findings_df = scan_secrets(docs_df, forest, "source").select("doc_id", "is_secret")
    assert_rows_equal(
        findings_df, [(i, False) for i in range(len(NON_SECRET_TEXTS) - 1)]
    )
    assert_rows_equal(redact_secrets(docs_df, forest, "source"), collect_rows(docs_df))


def test_text_after_unterminated_pem_key_is_not_redacted(forest):
    header = "-----BEGIN RSA PRIVATE KEY-----"
    suffix = " and so on." * 50
    mention = f"Such a file starts with {header}{suffix}"
    truncated_keys = [
        f"{header}{line_end}{TOKEN}{line_end}{TOKEN}{suffix}"
        for line_end in ("\n", "\\n")
    ]
    redacted_df = redact_secrets(
        documents(mention, *truncated_keys), forest, "source"
    ).select("text")
    assert_rows_equal(redacted_df, [(mention,), (MASK + suffix,), (MASK + suffix,)])


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    findings_df = generate_synthetic_findings(spark, per_kind=20, seed=1)
    lines_df = findings_df.withColumn("text", concat("before", "value", "after"))
    lines_df = lines_df.where(~col("before").endswith("app:"))
    is_correct = col("text").contains(MASK) == col("is_secret")
    assert (
        redact_secrets(lines_df, forest).agg(avg(is_correct.cast("int"))).first()[0]
        >= 0.93
    )


def test_forest_learns_path_features_from_custom_findings(spark):
    labels_by_path = {"deploy/prod.env": True, "tests/data.txt": False}
    labelled = [
        ("", HEX_DIGEST[i:], None, *path_label)
        for i in range(20)
        for path_label in labels_by_path.items()
    ]
    forest = train_secret_forest(
        create_dataframe([*labelled, (None,) * 5], FINDINGS_SCHEMA)
    )
    findings_df = scan_secrets(
        create_dataframe(
            [(i, HEX_DIGEST, path) for i, path in enumerate(labels_by_path)],
            FILES_SCHEMA,
        ),
        forest,
    )
    assert_rows_equal(
        findings_df.select("doc_id", "is_secret"), [(0, True), (1, False)]
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], True), ([("", HEX_DIGEST, "", "", False)], False)]
)
def test_empty_or_single_class_training_data_yields_constant_forest(
    spark, labelled, verdict
):
    forest = train_secret_forest(create_dataframe(labelled, FINDINGS_SCHEMA))
    assert (
        scan_secrets(documents(HEX_DIGEST), forest, "source").first().is_secret
        is verdict
    )


def test_vote_expression_matches_fitted_tree_predictions(spark, monkeypatch):
    rng = Random(0)
    models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    points = [[rng.uniform(-1e-4, 1e-4), rng.uniform(-1e8, 1e8)] for _ in range(200)]
    training_df = create_dataframe(
        [(p, int(p[0] * p[1] > 0)) for p in points], "features array<double>, label int"
    )
    votes_df = training_df.select(
        fit_forest(training_df, trees=3, depth=5, seed=0).vote(col("features"))
    )
    vectors_df = training_df.select(array_to_vector("features").alias("features"))
    tree_predictions = [
        collect_rows(tree.transform(vectors_df).select("prediction"))
        for tree in models[0].trees
    ]
    assert collect_rows(votes_df) == [
        (sum(v for (v,) in row) / 3,) for row in zip(*tree_predictions, strict=True)
    ]


def test_edge_case_rows_pass_through_unchanged(forest):
    assert_rows_equal(
        redact_secrets(create_edge_case_documents(), forest, "source"),
        collect_rows(create_edge_case_documents()),
    )
    assert scan_secrets(create_edge_case_documents(), forest, "source").isEmpty()
    assert scan_secrets(documents(), forest, "source").isEmpty()


def test_secret_at_end_of_long_duplicated_text_is_reported_once(forest):
    row = (None, f'{LONG_TEXT} token = "{HEX_DIGEST}"', None)
    findings_df = scan_secrets(create_dataframe([row, row], FILES_SCHEMA), forest)
    assert_rows_equal(
        findings_df.select("doc_id", "end", "is_secret"),
        [(None, len(row[1]) - 1, True)],
    )


def test_handles_very_long_candidates_and_high_candidate_counts(forest):
    texts = [
        TOKEN * 20_000,
        f"{HEX_DIGEST} " * 3000,
        "-----BEGIN PRIVATE KEY-----" + "a-" * 100_000,
    ]
    counts_df = (
        scan_secrets(documents(*texts), forest, "source").groupBy("doc_id").count()
    )
    assert_rows_equal(counts_df, [(0, 1), (1, 3000), (2, 1)])


def test_redaction_plan_has_no_shuffle_or_python_udfs(spark, forest, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(redact_secrets(docs_df, forest, "source"))
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
