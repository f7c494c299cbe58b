"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, xxhash64

from gaugeyard.llm.expressions import sanitize_text
from gaugeyard.llm.sampling import hash_sample
from gaugeyard.operators.bounded import create_lookup_df
from gaugeyard.operators.reuse import materialize


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the fold held out from training to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int | None = None
) -> DataFrame:
    """Return (``draw``, ``label``, ``text``) for at most ``max_examples`` labelled documents.

    Sampling is deterministic, based on a hash of the id. If ``max_bytes`` is set, a text that would
    exceed that total is skipped, never truncated. Labels other than 0 and 1 are ignored, an id with
    both labels gets 1, and an id with several texts uses the lexicographically greatest.
    """
    spark = docs.sparkSession
    schema = "draw long, label int"
    id_hash = xxhash64(col("doc_id").cast("string")).alias("draw")
    texts = docs.where(col("doc_id").isNotNull()).select(
        id_hash, sanitize_text().alias("text")
    )
    labelled = (
        labels.select(id_hash, col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .groupBy("draw")
        .agg(F.max("label").alias("label"))
        .join(texts.select("draw").distinct(), "draw")
    )
    sampled = hash_sample(materialize(labelled), max_examples, "draw").collect()
    if max_bytes is not None:
        sampled_texts = texts.join(create_lookup_df(spark, sampled, schema), "draw")
        sizes = (
            sampled_texts.groupBy("draw", "label")
            .agg(F.max(octet_length("text")))
            .collect()
        )
        sampled = []
        for *example, size in sorted(sizes):
            if size <= max_bytes:
                sampled.append(example)
                max_bytes -= size
    sampled_texts = texts.join(create_lookup_df(spark, sampled, schema), "draw")
    return sampled_texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
