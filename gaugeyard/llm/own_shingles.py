"""Count the shingles exclusive to each document, which bound its similarity to any other."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import python_values

SHINGLES_PER_TASK = 2**21
_ARRAY_COLUMN_TYPES = {
    "members": "array<long>",
    "owners": "array<long>",
    "alone": "array<boolean>",
}


def count_exclusive_shingles(shingles_df: DataFrame) -> DataFrame:
    """Return (``id``, ``n_own``) for each (id, n_shingles, bag) row that has exclusive shingles.

    Each task pre-aggregates its batches to one entry per shingle, so a passage common to all
    documents does not cause skew. The entries are shuffled as arrays, one per hash range.
    """
    (n_shingles,) = shingles_df.agg(coalesce_zero(F.sum("n_shingles"))).first()
    parallelism = shingles_df.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(2 * parallelism, n_shingles // SHINGLES_PER_TASK)

    def partition_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                np.frombuffer(bag, np.int64) for bag in python_values(batch["bag"])
            ]
            doc_ids = np.repeat(batch["id"].to_numpy(), list(map(len, hashes)))
            entries = _deduplicate_members(
                np.concatenate(hashes), doc_ids, np.ones(len(doc_ids), bool)
            )
            range_ids, starts = np.unique(
                (entries[0] >> 32) * n_ranges >> 32, return_index=True
            )
            offsets = np.append(starts, len(entries[0]))
            array_columns = (
                RaggedArray(values, offsets).to_arrow() for values in entries
            )
            yield pa.record_batch(
                [range_ids, *array_columns], ["range", *_ARRAY_COLUMN_TYPES]
            )

    def count_exclusive_in_range(group: pa.Table) -> pa.Table:
        flat_columns = (
            np.asarray(group[name].combine_chunks().flatten())
            for name in _ARRAY_COLUMN_TYPES
        )
        _, doc_ids, is_exclusive = _deduplicate_members(*flat_columns)
        return pa.table(
            list(np.unique(doc_ids[is_exclusive], return_counts=True)), ["id", "n_own"]
        )

    schema = ", ".join(
        [
            "range long",
            *(f"{name} {dtype}" for name, dtype in _ARRAY_COLUMN_TYPES.items()),
        ]
    )
    by_range = (
        shingles_df.select("id", "bag")
        .mapInArrow(partition_by_hash_range, schema)
        .groupBy("range")
    )
    counts_df = by_range.applyInArrow(count_exclusive_in_range, "id long, n_own long")
    return counts_df.groupBy("id").agg(F.sum("n_own").alias("n_own"))


def _deduplicate_members(
    members: np.ndarray, doc_ids: np.ndarray, is_exclusive: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct shingles, each with one document ID and an exclusivity flag."""
    distinct, first_indices, counts = np.unique(
        members, return_index=True, return_counts=True
    )
    return [
        distinct,
        doc_ids[first_indices],
        is_exclusive[first_indices] & (counts == 1),
    ]
