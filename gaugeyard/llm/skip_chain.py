"""A skip-chain conditional random field over words (Sutton and McCallum, 2004).

As in a linear-chain CRF, adjacent words share a pairwise potential. In addition, a skip edge links
each word containing a capital or digit to its next mention in the text, however distant, so that
evidence from one mention's context propagates to the others. These edges create cycles, so
marginals are estimated with loopy belief propagation. Per-word arrays have shape (labels, words).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import WordBatch, hash_strings, splitmix64, get_word_shapes

PUNCTUATION = string.punctuation + "«»‘’“”„¿¡…"
# Context window: relative positions of the words whose features contribute to a word's label.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
SWEEPS = 6
MIN_DOC_FREQUENCY = 3
INITIAL_LEARNING_RATE = 0.3
# Log potentials are clipped to these limits so that products of messages fit in float32.
MAX_WORD_EVIDENCE, MAX_PAIR_EVIDENCE = 20, 5


@dataclass(frozen=True)
class SkipChainGraph:
    """The words of a batch of texts, and the skip edges from ``earlier`` to ``later`` mentions.

    ``features`` has a row of hashes per distinct word, plus a padding row for positions outside a
    text. Its last column is constant and acts as each label's bias term.
    """

    codes: RaggedArray
    features: np.ndarray
    earlier: np.ndarray
    later: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, gazetteer: Sequence[str] = ()) -> Self:
        """Build the graph, using each word's term, shape and gazetteer membership as features."""
        words = WordBatch.of(texts)
        trimmed = pc.utf8_trim(words.vocabulary, PUNCTUATION)
        term_hashes = hash_strings(
            pc.replace_substring_regex(pc.utf8_lower(trimmed), "['’]s$", "")
        )
        in_gazetteer = np.asarray(
            pc.is_in(trimmed, pa.array(gazetteer, trimmed.type))
        ).astype(np.uint64)
        encoded_shapes = get_word_shapes(words.vocabulary).dictionary_encode()
        shapes = encoded_shapes.dictionary
        shape_indices = encoded_shapes.indices.to_numpy()
        trimmed_shapes = pc.utf8_trim(shapes, PUNCTUATION)
        suffixes = pc.utf8_slice_codeunits(shapes, -1)
        columns = [
            term_hashes,
            in_gazetteer,
            *(
                hash_strings(feature)[shape_indices]
                for feature in (shapes, trimmed_shapes, suffixes)
            ),
        ]
        features = np.pad(np.stack(columns, axis=1), (0, 1))

        has_upper_or_digit = np.asarray(pc.match_substring_regex(shapes, "[A9]"), bool)[
            shape_indices
        ]
        mentions = np.flatnonzero(has_upper_or_digit[words.codes.values])
        keys = splitmix64(
            term_hashes[words.codes.values[mentions]], words.codes.rows[mentions]
        )
        order = np.argsort(keys, kind="stable")
        mentions = mentions[order]
        is_skip_edge = (np.diff(keys[order]) == 0) & (
            np.diff(mentions) > max(CONTEXT_OFFSETS)
        )
        features = splitmix64(features, np.arange(features.shape[1]))
        return cls(
            words.codes,
            features,
            mentions[:-1][is_skip_edge],
            mentions[1:][is_skip_edge],
        )

    def context(self) -> list[np.ndarray]:
        """Return the ``features`` row index at each of ``CONTEXT_OFFSETS`` from every word.

        A word that repeats the previous one is treated as padding to avoid overcounting evidence.
        """
        radius = max(CONTEXT_OFFSETS)
        n_words = len(self.codes.values)
        padding_index = len(self.features) - 1
        positions = np.arange(n_words) + radius * (self.codes.rows + 1)
        padded = np.full(n_words + radius * (len(self.codes) + 1), padding_index)
        padded[positions] = self.codes.values
        padded[1:][np.diff(padded) == 0] = padding_index
        return [padded[positions + offset] for offset in CONTEXT_OFFSETS]


class Beliefs(NamedTuple):
    """Per-word marginals, and cavity beliefs that each exclude one neighbour's message."""

    marginals: np.ndarray
    without_next: np.ndarray
    without_previous: np.ndarray
    without_later: np.ndarray
    without_earlier: np.ndarray


@dataclass(frozen=True)
class SkipChainModel:
    """The log potentials of a skip-chain CRF.

    ``weights`` is indexed by offset, label and feature. The feature axis holds the ``known``
    features followed by one slot for all unknown features.
    """

    known: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def feature_rows(self, graph: SkipChainGraph) -> np.ndarray:
        indices = pc.index_in(pa.array(graph.features.ravel()), pa.array(self.known))
        return (
            indices.fill_null(len(self.known)).to_numpy().reshape(graph.features.shape)
        )

    def labels(self, graph: SkipChainGraph, confidence: float) -> RaggedArray:
        """Predict each word's label, or 0 if no label has probability at least ``confidence``.

        ``confidence`` must be greater than 0.5.
        """
        beliefs = self.propagate(graph, self.feature_rows(graph), graph.context())
        labels = np.zeros(len(graph.codes.values), np.int8)
        for label, marginals in enumerate(beliefs.marginals[1:], 1):
            labels[marginals >= confidence] = label
        return graph.codes.holding(labels)

    def propagate(
        self,
        graph: SkipChainGraph,
        feature_indices: np.ndarray,
        context: list[np.ndarray],
    ) -> Beliefs:
        """Run ``SWEEPS`` rounds of sum-product message passing on chain edges, then skip edges."""
        vocab_scores = sum(
            self.weights.take(column, axis=2) for column in feature_indices.T
        )
        scores = sum(
            table.take(codes, axis=1)
            for table, codes in zip(vocab_scores, context, strict=True)
        )
        evidence = np.exp(np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE))
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        nonempty_rows = np.flatnonzero(graph.codes.lengths)
        first_words = graph.codes.offsets[nonempty_rows]
        last_words = graph.codes.offsets[nonempty_rows + 1] - 1

        node_potentials = evidence
        from_previous = np.ones_like(evidence)
        from_next = np.ones_like(evidence)
        from_earlier = from_later = np.ones_like(evidence[:, graph.later])
        for _ in range(SWEEPS):
            without_next = node_potentials * from_previous
            without_previous = node_potentials * from_next
            from_previous[:, 1:] = _normalise_columns(chain.T @ without_next)[:, :-1]
            from_next[:, :-1] = _normalise_columns(chain @ without_previous)[:, 1:]
            from_previous[:, first_words] = from_next[:, last_words] = 1
            beliefs = node_potentials * from_previous * from_next
            without_later = _normalise_columns(beliefs[:, graph.earlier] / from_later)
            without_earlier = _normalise_columns(beliefs[:, graph.later] / from_earlier)
            from_earlier = _normalise_columns(skip.T @ without_later)
            from_later = _normalise_columns(skip @ without_earlier)
            node_potentials = evidence.copy()
            node_potentials[:, graph.later] *= from_earlier
            node_potentials[:, graph.earlier] *= from_later
        marginals = _normalise_columns(node_potentials * from_previous * from_next)
        return Beliefs(
            marginals, without_next, without_previous, without_later, without_earlier
        )


def fit_skip_chain(
    graph: SkipChainGraph,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int = 100,
    l2_penalty: float = 0.2,
) -> SkipChainModel:
    """Fit the CRF by maximising the conditional likelihood of the word labels with Adam.

    Expected counts come from the same loopy belief propagation used for inference. Features with
    low document frequency are dropped so that the model learns to label unknown words from context.
    """
    unique_features, inverse = np.unique(graph.features, return_inverse=True)
    word_features = RaggedArray.of_lengths(
        inverse.ravel(), np.full(len(inverse), inverse.shape[1])
    )
    doc_frequency = np.bincount(
        graph.codes.expanded(word_features).counted()[0].values,
        minlength=len(unique_features),
    )
    known_features = np.union1d(
        unique_features[doc_frequency >= MIN_DOC_FREQUENCY], graph.features[-1]
    )
    shapes = [
        (len(CONTEXT_OFFSETS), n_labels, len(known_features) + 1),
        (n_labels, n_labels),
        (n_labels, n_labels),
    ]
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    moments = [np.zeros((2, *shape)) for shape in shapes]
    model = SkipChainModel(known_features, *parameters)
    feature_indices = model.feature_rows(graph)
    context = graph.context()
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    log_counts = np.log(one_hot.sum(axis=1) + 1)
    model.weights[CONTEXT_OFFSETS.index(0)][:, feature_indices[-1, -1]] = (
        log_counts - log_counts.max()
    )
    chain_edges = np.flatnonzero(np.diff(graph.codes.rows) == 0)
    observed_chain_counts = one_hot[:, chain_edges] @ one_hot[:, chain_edges + 1].T
    observed_skip_counts = one_hot[:, graph.earlier] @ one_hot[:, graph.later].T

    def sum_errors_by_feature(errors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        word_errors = np.bincount(codes, errors, len(feature_indices))
        return np.bincount(
            feature_indices.ravel(),
            np.repeat(word_errors, feature_indices.shape[1]),
            len(known_features) + 1,
        )

    for step in range(1, n_steps + 1):
        beliefs = model.propagate(graph, feature_indices, context)
        errors = one_hot - beliefs.marginals
        left = beliefs.without_next[:, chain_edges]
        right = beliefs.without_previous[:, chain_edges + 1]
        skip_gradient = observed_skip_counts - _expected_pair_counts(
            model.skip, beliefs.without_later, beliefs.without_earlier
        )
        gradients = [
            np.array(
                [
                    [sum_errors_by_feature(row, codes) for row in errors]
                    for codes in context
                ]
            ),
            observed_chain_counts - _expected_pair_counts(model.chain, left, right),
            (skip_gradient + skip_gradient.T) / 2,
        ]
        learning_rate = (
            INITIAL_LEARNING_RATE * (1 - step / (n_steps + 1)) / (1 - 0.8**step)
        )
        for parameter, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients, strict=True
        ):
            regularised_gradient = gradient - l2_penalty * parameter
            first_moment += 0.2 * (regularised_gradient - first_moment)
            second_moment += 0.1 * (regularised_gradient**2 - second_moment)
            parameter += (
                learning_rate
                * first_moment
                / np.sqrt(second_moment / (1 - 0.9**step) + 1e-2)
            )
            parameter.clip(-MAX_PAIR_EVIDENCE, MAX_PAIR_EVIDENCE, out=parameter)
    return model


def _expected_pair_counts(
    log_potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return expected label pair counts over edges, given their endpoints' cavity beliefs."""
    potential = np.exp(log_potential)
    left = _normalise_columns(left)
    right = _normalise_columns(right)
    normalisers = (left * (potential @ right)).sum(axis=0)
    return potential * ((left / normalisers) @ right.T)


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
