"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Classification is a single projection of built-in functions, with no shuffle or join.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from gaugeyard.functions.columns import bind
from gaugeyard.llm.expressions import nested_literal, sanitize_text
from gaugeyard.llm.sampling import hash_sample
from gaugeyard.operators.reuse import cached

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic model: the block log-odds are ``intercept`` plus each n-gram's bucket weight."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def compute_log_odds(weights: Column) -> Column:
            def add_ngram_weight(acc: Column, ngram: Column) -> Column:
                # Matches the bucket that HashingTF assigns to an integer during training.
                return acc + weights[pmod(F.hash(ngram), len(self.weights))]

            return aggregate(
                _hash_ngrams(host, path), lit(self.intercept), add_ngram_weight
            )

        return 1 / (
            1
            + exp(
                -bind(nested_literal(self.weights, "array<double>"), compute_log_odds)
            )
        )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    n_buckets: int = 2**14,
    reg_param: float = 0.01,
) -> UrlModel:
    """Fit the model on a hash sample of at most ``max_examples`` (``url``, ``verdict``) rows.

    Duplicate rows count once, and verdicts other than 'allow' and 'block' are ignored. If the
    sample has only one class, the model always predicts it; if it is empty, it predicts 'allow'.
    """
    label = (col("verdict") == "block").cast("int").alias("label")
    valid_df = labelled_df.where(col("verdict").isin("allow", "block"))
    sample_df = hash_sample(
        valid_df.select(*_parse_host_and_path(), label), max_examples, "host", "path"
    )
    with cached(sample_df):
        labels = {row.label for row in sample_df.select("label").distinct().collect()}
        if len(labels) < 2:
            return UrlModel([0.0], 10.0 if labels == {1} else -10.0)
        ngrams_df = sample_df.withColumn(
            "grams", _hash_ngrams(col("host"), col("path"))
        )
        hashing_tf = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=n_buckets
        )
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=30, standardization=False
        )
        model = estimator.fit(hashing_tf.transform(ngrams_df))
    weights = [round(float(weight), 6) for weight in model.coefficients.toArray()]
    return UrlModel(weights, round(model.intercept, 6))


def label_by_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Return (``url``, ``verdict``) training labels for the pages that match a rule."""
    parsed_df = pages.select("url", *_parse_host_and_path())
    return parsed_df.select(
        "url", _best_matching_rule(rules).verdict.alias("verdict")
    ).dropna()


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], model: UrlModel
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and block_probability per (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by longer host, then 'block'. If no rule
    matches, ``rule`` is null and the page is blocked if its probability exceeds 0.5. A URL that is
    null or lacks '://' gets an empty host and path and is classified by the model as usual. URLs
    are never truncated, and each input row produces one output row.
    """
    scored_df = pages.select("page_id", *_parse_host_and_path()).select(
        "*",
        _best_matching_rule(rules).alias("best"),
        model.block_probability(col("host"), col("path")).alias("block_probability"),
    )
    model_verdict = when(col("block_probability") > 0.5, "block").otherwise("allow")
    verdict = coalesce("best.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "best.rule", verdict, "block_probability"
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lower_host.alias("host"), path.alias("path")


def _best_matching_rule(rules: Iterable[UrlRule]) -> Column:
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )[::-1]
    rules_array = nested_literal(
        [rule._asdict() | {"rule": rule.host + rule.path} for rule in ranked_rules],
        "array<struct<verdict string, host string, path string, rule string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule.host))
        return in_domain & col("path").startswith(rule.path)

    return get(F.filter(rules_array, matches_url), 0)


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of host and path in separate namespaces, with boundary markers."""

    def hash_part_ngrams(name: str, part: Column, size: int) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(ngrams, lambda ngram: F.hash(lit(name), ngram))

    parts = {"host": host, "path": path}
    return concat(
        *(
            hash_part_ngrams(*part, size)
            for part in parts.items()
            for size in NGRAM_SIZES
        )
    )
