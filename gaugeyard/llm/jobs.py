"""Predefined corpus jobs. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from gaugeyard.llm.bpe import encode_documents
from gaugeyard.llm.examples import is_held_out
from gaugeyard.llm.fertility import evaluate_fertility
from gaugeyard.llm.mixing import plan_mix, assign_cyclic_weights
from gaugeyard.llm.near_duplicates import cluster_near_duplicates
from gaugeyard.llm.pii import PATTERN_KINDS, detect_pii, train_pii_model
from gaugeyard.llm.quality import score_quality, train_quality
from gaugeyard.llm.secret_scan import scan_secrets, train_secret_forest
from gaugeyard.llm.starter_annotations import generate_synthetic_annotations
from gaugeyard.llm.starter_findings import generate_synthetic_findings
from gaugeyard.llm.text_counts import TextCounts
from gaugeyard.llm.toxicity import score_toxicity, train_toxicity
from gaugeyard.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from gaugeyard.llm.vocabularies import vocabulary_path
from gaugeyard.operators.skew import repartition_small_scan

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_FROM, TOXIC_FROM = 0.3, 0.5
ENCODING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet input table ``name``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use all cores."""
    return repartition_small_scan(read_table(spark, sf_dir, "documents"))


def read_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Read one label column as (``doc_id``, ``label``), excluding the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page URL by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, sf_dir, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_model(label_by_rules(pages, URL_RULES))
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocab_path = vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    return encode_documents(
        read_documents(spark, sf_dir), vocab_path, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all candidate credentials in the documents, each with its random forest prediction."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, sf_dir, "documents"), forest, path="source")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's PII matches per pattern, and list both pattern and model spans."""
    docs = read_documents(spark, sf_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return detect_pii(
        docs, train_pii_model(generate_synthetic_annotations(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from the labels of its nearest neighbours."""
    docs = read_documents(spark, sf_dir)
    model = train_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(score_quality(docs, model), GOOD_FROM)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2, 1 and return each document's sampled word count."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def fertility_rules(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag each document as kept or rejected based on length, repetition and tokeniser fertility."""
    vocabulary_paths = [
        vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    results = evaluate_fertility(read_documents(spark, sf_dir), vocabulary_paths)
    leading_cols = ["doc_id", *TextCounts._fields, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a factorization machine trained on the labels."""
    docs = read_documents(spark, sf_dir)
    model = train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXIC_FROM)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
