"""Bags of word shingles, their BagMinHash signatures (Ertl, 2018), and exact similarity search."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeyard.llm.ragged import RaggedArray, concat_ranges
from gaugeyard.llm.words import WordBatch, hash_strings, splitmix64


def build_shingle_bags(
    texts: pa.Array, shingle_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with their counts.

    A shingle is ``shingle_size`` consecutive lowercased words. A shorter text is a single shingle.
    """
    words = WordBatch.of(texts)
    word_hashes = words.codes.looked_up(hash_strings(pc.utf8_lower(words.vocabulary)))
    n_shingles = np.maximum(word_hashes.lengths - shingle_size + 1, 1)
    starts = concat_ranges(word_hashes.offsets[:-1], n_shingles)
    n_words = np.repeat(word_hashes.lengths, n_shingles)
    padded = np.append(word_hashes.values, np.zeros(shingle_size, np.uint64))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64(hashes) + padded[starts + offset] * (offset < n_words)
    shingles = RaggedArray.of_lengths(hashes, n_shingles)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_first[shingles.offsets[:-1]] = True
    return shingles.where(is_first), np.diff(
        np.flatnonzero(is_first), append=len(hashes)
    )


def bag_minhash(
    elements: RaggedArray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a BagMinHash signature with ``n_hashes`` components for each bag.

    Two signatures match in each component with probability equal to the weighted Jaccard index.

    An element's weight is split into steps 1, 2, 3, ..., each with a rate-1 Poisson process whose
    points are assigned to random components. A component's value is its earliest point among the
    steps in the bag. Rather than being visited individually, steps are grouped into the ranges
    (0, 1], (1, 2], (2, 4], ..., each a single process with a rate equal to its width. A point is
    mapped to its step only to check that it is within the element's weight. A process stops once it
    exceeds the bag's largest component value, which usually happens after its first point.
    """
    n_ranges = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(weights)), n_ranges)
    level = concat_ranges(np.zeros(len(weights), np.int64), n_ranges)
    lower_bounds = (1 << level) >> 1
    rates, step_limits = (
        np.maximum(lower_bounds, 1),
        weights[element_idx] - lower_bounds,
    )
    seeds, bag_ids = (
        splitmix64(elements.values[element_idx], level),
        elements.rows[element_idx],
    )
    last_times = np.zeros(len(seeds))

    signatures = np.full((len(elements), n_hashes), np.inf)
    n_draws = 0
    while len(seeds):
        draw_idx = np.arange(n_draws, n_draws + 1 + n_draws // 2)[:, None]
        n_draws += len(draw_idx)
        time_bits = splitmix64(seeds, draw_idx)
        position_bits = splitmix64(time_bits).view(np.int64)
        wait_times = -np.log(((time_bits >> 11).view(np.int64) + 1) * 2.0**-53)
        times = last_times + np.cumsum(wait_times, axis=0) / rates
        last_times = times[-1].copy()
        steps = (((position_bits >> 32) & 0x7FFFFFFF) * rates) >> 31
        components = ((position_bits & 0xFFFFFFFF) * n_hashes) >> 32
        times[steps >= step_limits] = np.inf
        np.minimum.at(
            signatures.ravel(), (bag_ids * n_hashes + components).ravel(), times.ravel()
        )
        active = np.flatnonzero(last_times < signatures.max(axis=1)[bag_ids])
        seeds, bag_ids, last_times, rates, step_limits = (
            x[active] for x in (seeds, bag_ids, last_times, rates, step_limits)
        )
    return signatures


def pack_bags(elements: RaggedArray, weights: np.ndarray) -> list[bytes]:
    """Serialise each bag as a set, making repeats distinct by adding their occurrence index."""
    occurrence_idx = concat_ranges(np.zeros(len(weights), np.int64), weights).astype(
        np.uint64
    )
    sizes = elements.holding(weights).sums()
    sets = RaggedArray.of_lengths(
        np.repeat(elements.values, weights) + occurrence_idx, sizes
    )
    return [sets[row].tobytes() for row in range(len(sets))]


class BagIndex:
    """An inverted index over packed bags."""

    def __init__(self, bags: Sequence[bytes]):
        members = np.frombuffer(b"".join(bags), np.uint64)
        self._sizes = np.array([len(bag) // members.itemsize for bag in bags], np.int64)
        order = np.argsort(members)
        self._members = members[order]
        self._owners = np.repeat(np.arange(len(bags)), self._sizes)[order]

    def similar_to(self, bag: bytes, threshold: float) -> np.ndarray:
        """Return the indices of bags whose exact weighted Jaccard index meets ``threshold``."""
        members = np.frombuffer(bag, np.uint64)
        starts, ends = (
            self._members.searchsorted(members, side) for side in ("left", "right")
        )
        overlap = np.bincount(
            self._owners[concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        return np.flatnonzero(
            overlap / (self._sizes + len(members) - overlap) >= threshold
        )
