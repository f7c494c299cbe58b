"""Score toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and each pair of terms in a text adds the
dot product of their vectors to the log-odds. This lets the model learn interactions, such as an
insult combined with a group name, at a cost linear in the number of terms (Rendle, 2010).
"""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gaugeyard.llm.batches import map_texts, text_score
from gaugeyard.llm.examples import sample_labelled_documents
from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import WordBatch, hash_strings, splitmix64

BUCKETS = 2**20
STEM_CHARS = 4
TYPICAL_TERMS = 200
# Examples with the same label and the same lowest buckets are near-duplicates and count once.
COPY_BUCKETS = 8
BATCH_SIZE = 64
# Salience uses the toxic rate of the texts containing a term, minus this many standard errors.
SALIENCE_Z_SCORE = 3.0
MIN_SALIENCE = 0.02
INITIAL_WEIGHT = 6.0


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters. The sample is capped at ``max_examples`` texts and ``max_bytes`` total."""

    max_examples: int = 12_000
    max_bytes: int = 32 * 2**20
    rank: int = 4
    steps: int = 400
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    factor_penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a ``salience`` and a ``parameters`` row (weight, then factors) per hash bucket.

    Both arrays have one row per ``known`` bucket, plus a final no-op row for all unknown buckets.
    """

    bias: float
    known: np.ndarray
    salience: np.ndarray
    parameters: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        buckets, strengths = _extract_features(texts)
        param_rows = _lookup_parameter_rows(buckets, self.known).values
        inputs = _build_model_inputs(
            strengths, self.salience[param_rows], self.parameters.shape[1] - 1
        )
        contributions = buckets.holding(self.parameters[param_rows] * inputs)
        return _predict_probability(self.bias, contributions, contributions.sums())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingOptions = TrainingOptions()
) -> FactorizationMachine:
    """Fit the model on a bounded sample of the documents that have a (``doc_id``, ``label``) row.

    Label 1 means toxic. Unless both classes are present, the model predicts a constant score,
    which is high only if all examples are toxic. The sample stays on the executors, where a single
    task fits the model.
    """

    def featurise(texts: pa.Array) -> list[pa.Array]:
        return [feature.to_arrow() for feature in _extract_features(texts)]

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw").combine_chunks()
        features = (
            RaggedArray.of_arrow(examples[name].chunk(0))
            for name in ("buckets", "strengths")
        )
        model = _fit(*features, examples["label"].to_numpy(), training)
        return pa.table({"model": [pickle.dumps(vars(model))]})

    sample_df = sample_labelled_documents(
        docs, labels, training.max_examples, training.max_bytes
    )
    model_rows = (
        map_texts(sample_df, featurise, "buckets array<int>, strengths array<float>")
        .groupBy("label", F.slice("buckets", 1, COPY_BUCKETS))
        .agg(F.min(struct("draw", "buckets", "strengths")).alias("first"))
        .select("label", "first.*")
        .groupBy()
        .applyInArrow(fit, "model binary")
        .collect()
    )
    return (
        FactorizationMachine(**pickle.loads(model_rows[0].model))
        if model_rows
        else _fit_constant_model([])
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and ``score``, the toxicity probability, for each (``doc_id``, ``text``).

    The score depends only on the text, which is never truncated. A null or empty text is scored as
    a text with no terms. Each input row produces one output row.
    """
    return docs.select(
        "doc_id", text_score(docs.sparkSession, model.score).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.where(text_score(docs.sparkSession, model.score) < threshold)


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's distinct term and stem hash buckets, and their strengths (feature values).

    Strength is sublinear in term frequency and only weakly normalized by text length, so that a
    long text cannot dilute a toxic term.
    """
    terms = WordBatch.of(texts).terms()
    stems = pc.utf8_slice_codeunits(terms.vocabulary, 0, STEM_CHARS)
    bucket_pairs = (
        np.stack(
            [hash_strings(terms.vocabulary), splitmix64(hash_strings(stems))], axis=1
        )
        % BUCKETS
    )
    bucket_lookup = RaggedArray.of_lengths(
        bucket_pairs.astype(np.int32).ravel(), np.full(len(bucket_pairs), 2)
    )
    buckets, counts = terms.codes.expanded(bucket_lookup).counted()
    length_norm = np.maximum(terms.codes.lengths / TYPICAL_TERMS, 1) ** 0.25
    strengths = np.sqrt(np.minimum(counts, 4)) / length_norm[buckets.rows]
    return buckets, buckets.holding(strengths.astype(np.float32))


def _build_model_inputs(
    strengths: RaggedArray, salience: np.ndarray, rank: int
) -> np.ndarray:
    """Build the input values that multiply the weight and factors of each bucket in each text.

    A term that is uninformative alone can still matter in an interaction, so the factor input of
    every known term also gets one component of a uniform unit-norm vector.
    """
    uniform_scale = (salience > 0) / np.sqrt(strengths.lengths, dtype=np.float32)[
        strengths.rows
    ]
    scales = np.stack([salience, *[salience + uniform_scale] * rank], axis=1)
    return scales * strengths.values[:, None]


def _predict_probability(
    bias: float, contributions: RaggedArray, sums: np.ndarray
) -> np.ndarray:
    """Predict toxicity, computing pairwise interactions as (square of sum - sum of squares) / 2."""
    factors = contributions.values[:, 1:]
    sum_of_squares = contributions.holding(
        np.einsum("ij,ij->i", factors, factors)
    ).sums()
    log_odds = bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))


def _compute_salience(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Compute how far the Wilson lower bound of each bucket's toxic rate exceeds the prior."""
    total_counts = toxic_counts + clean_counts
    z = SALIENCE_Z_SCORE
    margin = z * np.sqrt(
        toxic_counts * clean_counts / np.maximum(total_counts, 1) + z**2 / 4
    )
    lower_bound = (toxic_counts + z**2 / 2 - margin) / (total_counts + z**2)
    excess = np.maximum(lower_bound - prior, 0) / (1 - prior)
    return (excess + MIN_SALIENCE).astype(np.float32)


def _lookup_parameter_rows(
    buckets: RaggedArray, known_buckets: np.ndarray
) -> RaggedArray:
    row_by_bucket = np.full(BUCKETS, len(known_buckets), np.int32)
    row_by_bucket[known_buckets] = np.arange(len(known_buckets))
    return buckets.looked_up(row_by_bucket)


def _estimate_prior(labels: Sequence[int]) -> float:
    return (np.sum(labels) + 0.1) / (len(labels) + 1)


def _fit_constant_model(labels: Sequence[int]) -> FactorizationMachine:
    bias = np.log(_estimate_prior(labels) / (1 - _estimate_prior(labels)))
    return FactorizationMachine(
        bias, np.zeros(0, np.int32), np.zeros(1), np.zeros((1, 1))
    )


def _fit(
    buckets: RaggedArray,
    strengths: RaggedArray,
    labels: np.ndarray,
    training: TrainingOptions,
) -> FactorizationMachine:
    """Minimise the log loss with AdaGrad, ignoring buckets that occur in only one example."""
    if len(set(labels)) < 2:
        return _fit_constant_model(labels)
    known_buckets = np.flatnonzero(np.bincount(buckets.values) > 1).astype(np.int32)
    buckets = _lookup_parameter_rows(buckets, known_buckets)
    prior = _estimate_prior(labels)
    bias = _fit_constant_model(labels).bias
    is_toxic = np.repeat(labels == 1, buckets.lengths)
    toxic_counts = np.bincount(
        buckets.values[is_toxic], minlength=len(known_buckets) + 1
    )
    clean_counts = np.bincount(
        buckets.values[~is_toxic], minlength=len(known_buckets) + 1
    )
    is_known = np.arange(len(known_buckets) + 1) < len(known_buckets)
    salience = _compute_salience(toxic_counts, clean_counts, prior) * is_known

    rng = np.random.default_rng(training.seed)
    parameters = 0.05 * rng.standard_normal(
        (len(salience), 1 + training.rank), np.float32
    )
    parameters[:, 0] = INITIAL_WEIGHT * (
        1 - MIN_SALIENCE / np.maximum(salience, MIN_SALIENCE)
    )
    learning_rates = np.array(
        [training.weight_rate, *[training.factor_rate] * training.rank]
    )
    grad_sq_sum = np.full_like(parameters, 1e-4)
    bias_grad_sq_sum = 1e-2

    for _ in range(training.steps):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        batch = buckets.take(batch_indices)
        example_rows = batch.rows
        param_rows = batch.values
        # Use leave-one-out salience to avoid target leakage: unseen texts won't contribute to it.
        term_labels = labels[batch_indices][example_rows]
        loo_salience = _compute_salience(
            toxic_counts[param_rows] - term_labels,
            clean_counts[param_rows] - (1 - term_labels),
            prior,
        )
        inputs = _build_model_inputs(
            strengths.take(batch_indices),
            loo_salience * is_known[param_rows],
            training.rank,
        )
        contributions = batch.holding(parameters[param_rows] * inputs)
        sums = contributions.sums()
        errors = (
            _predict_probability(bias, contributions, sums) - labels[batch_indices]
        ) / BATCH_SIZE

        term_grads = sums[example_rows] - contributions.values
        term_grads[:, 0] = 1
        term_grads *= errors[example_rows, None] * inputs
        active_rows, inverse = np.unique(param_rows, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, grad) for grad in term_grads.T], axis=1, dtype=float
        )
        gradient[:, 1:] += training.factor_penalty * parameters[active_rows, 1:]
        grad_sq_sum[active_rows] += gradient**2
        parameters[active_rows] -= (
            learning_rates * gradient / np.sqrt(grad_sq_sum[active_rows])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= 0.3 * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return FactorizationMachine(float(bias), known_buckets, salience, parameters)
