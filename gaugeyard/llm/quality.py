"""Score text quality with k-nearest neighbours in a latent semantic space.

Each text is a TF-IDF vector of hashed terms and word shapes. The shapes capture markup, all-caps
words and repetition. A truncated SVD of the labelled texts defines the latent space. Their
embeddings are broadcast, and neighbours are found by exact brute-force search, one block of texts
at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeyard.llm.batches import map_texts, text_score
from gaugeyard.llm.examples import sample_labelled_documents
from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import WordBatch, hash_strings, splitmix64, get_word_shapes

TERM_BUCKETS = 1536
FORM_BUCKETS = 512
TEXTS_PER_BLOCK = 128
# Cosine similarities within this tolerance are ties, so summation order does not affect results.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model. ``vectors`` holds the labelled texts' embeddings, each with L2 norm 1 or 0."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalise(
            _tf_idf(_count_features(texts), self.idf) @ self.projection
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        k = min(self.neighbours, len(self.labels))
        if not k:
            return scores
        embeddings = self.embed(texts)
        for start in range(0, len(texts), TEXTS_PER_BLOCK):
            block = slice(start, start + TEXTS_PER_BLOCK)
            similarities = embeddings[block] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            similarities *= similarities > np.maximum(
                kth_similarity - TIE_TOLERANCE, TIE_TOLERANCE
            )
            total_weight = similarities.sum(axis=1)
            np.divide(
                similarities @ self.labels,
                total_weight,
                out=scores[block],
                where=total_weight > 0,
            )
        return scores.round(6)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 64,
    neighbours: int = 9,
) -> NeighbourModel:
    """Train the model on at most ``max_examples`` documents that have a (``doc_id``, ``label``).

    Label 1 means high quality. Model size is bounded by these parameters alone: 3 MB by default.
    """
    n_features = TERM_BUCKETS + FORM_BUCKETS

    def featurise(texts: pa.Array) -> list[pa.Array]:
        return [
            RaggedArray.of_lengths(
                _count_features(texts).ravel(), np.full(len(texts), n_features)
            ).to_arrow()
        ]

    sample_df = sample_labelled_documents(docs, labels, max_examples)
    examples = (
        map_texts(sample_df, featurise, "counts array<int>").toArrow().sort_by("draw")
    )
    counts = (
        examples["counts"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tf_idf = _tf_idf(counts, idf)
    projection = _top_singular_vectors(tf_idf, dimensions).astype(np.float64)
    train_labels = examples["label"].to_numpy().astype(np.float64)
    return NeighbourModel(
        idf, projection, _l2_normalise(tf_idf @ projection), train_labels, neighbours
    )


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Return doc_id and a quality ``score`` for each (``doc_id``, ``text``) row.

    The score is the mean label of the nearest neighbours, weighted by cosine similarity. Ties with
    the k-th neighbour are included, and neighbours must have positive similarity. A text with no
    neighbours, such as a null or empty one, gets the mean of all labels, or 0.5 if there are none.
    Texts are not truncated, and every input row produces one output row.
    """
    return docs.select(
        "doc_id", text_score(docs.sparkSession, model.score).alias("score")
    )


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: term bucket counts followed by word shape bucket counts."""
    words = WordBatch.of(texts)
    terms, codes = words.terms(), words.codes
    repeats_previous = np.zeros(len(codes.values), bool)
    repeats_previous[1:] = (np.diff(codes.values) == 0) & (np.diff(codes.rows) == 0)
    encoded_shapes = get_word_shapes(words.vocabulary).dictionary_encode()
    shape_hashes = hash_strings(encoded_shapes.dictionary)[
        encoded_shapes.indices.to_numpy()
    ]
    form_hashes = codes.holding(
        splitmix64(shape_hashes[codes.values], repeats_previous)
    )
    term_hashes = terms.codes.looked_up(hash_strings(terms.vocabulary))
    return np.hstack(
        [_histogram(term_hashes, TERM_BUCKETS), _histogram(form_hashes, FORM_BUCKETS)]
    )


def _histogram(hashes: RaggedArray, n_buckets: int) -> np.ndarray:
    flat_indices = hashes.rows * n_buckets + (hashes.values % n_buckets).astype(
        np.int64
    )
    return (
        np.bincount(flat_indices, minlength=len(hashes) * n_buckets)
        .astype(np.int32)
        .reshape(-1, n_buckets)
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, L2-normalising term and shape features separately to weight them equally."""
    weighted = np.sqrt(counts, dtype=np.float32) * idf.astype(np.float32)
    return np.hstack(
        [_l2_normalise(part) for part in np.hsplit(weighted, [TERM_BUCKETS])]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using seeded subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (len(matrix), 2 * dimensions), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix @ (matrix.T @ basis))[0]
    return np.linalg.svd(basis.T @ matrix, full_matrices=False)[2][:dimensions].T
