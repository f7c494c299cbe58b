"""Convert raw documents into token IDs for language model training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gaugeyard.llm import jobs
from gaugeyard.llm.bpe import encode_documents
from gaugeyard.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from gaugeyard.llm.near_duplicates import drop_near_duplicates
from gaugeyard.llm.secret_scan import MASK, redact_secrets, train_secret_forest
from gaugeyard.llm.starter_findings import generate_synthetic_findings
from gaugeyard.llm.toxicity import drop_toxic, train_toxicity
from gaugeyard.llm.vocabularies import vocabulary_path
from gaugeyard.operators.reuse import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. No-op without labels."""
    model = train_toxicity(docs, jobs.read_training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs, model, jobs.TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for the affected documents. No rows are dropped."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    masked = redact_secrets(docs, forest, path="source")
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times.

    Upsampled copies keep the original ID. Documents with no words are never sampled.
    """
    return apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every input row, including duplicates, and return doc_id, ids and n_tokens."""
    encoded = encode_documents(docs, vocabulary_path(jobs.ENCODING_VOCABULARY))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output as Parquet for the next."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
