"""Cluster near-duplicate documents using BagMinHash LSH banding and exact multiset similarity.

Any two texts that share an LSH bucket and meet the similarity threshold end up in one cluster.
Bucket sizes are not capped, but no task loads a whole bucket or enumerates all of its pairs:

1. Texts with identical shingle bags are deduplicated, keeping the smallest id.
2. Each text that shares a bucket is assigned an *anchor*: the text in its buckets with the most
   collisions. Anchor groups are split into bounded *blocks*, each with a copy of the anchor, and
   each block is clustered by exact similarity. This resolves even very large groups in linear time.
3. If a bucket still contains texts that are not known to be linked, those outside its largest group
   *probe* the bucket's other blocks in bounded batches and are compared with the texts there. A
   probe is pruned if a text's exclusive shingles rule out a match, as with pages generated from one
   template. Only this step can be superlinear, which happens when many texts consist almost
   entirely of shared passages but stay below the threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gaugeyard.llm.bag_minhash import (
    BagIndex,
    bag_minhash,
    pack_bags,
    build_shingle_bags,
)
from gaugeyard.llm.batches import map_texts
from gaugeyard.llm.components import connected_components
from gaugeyard.llm.own_shingles import count_exclusive_shingles
from gaugeyard.llm.words import splitmix64, python_values
from gaugeyard.operators.bounded import broadcast_if_small
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.skew import salted_join

BLOCK_KEYS = ["anchor", "part"]
# When sizing blocks, each text counts as at least this many shingles.
MIN_SHINGLES = 512
PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityOptions:
    """Texts are linked if the weighted Jaccard index of their shingles is at least ``threshold``.

    With the default bands, the probability that a pair shares no bucket is 0.00006 at similarity
    0.8 and 0.0000003 at similarity 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_shingles: int = 2**17


class BlockEntry(NamedTuple):
    """A text in a block. Texts with the same label are linked.

    ``visitor`` marks a probe from another block, which has no label. ``party`` is the probe batch id.
    """

    anchor: int
    part: int
    party: int
    visitor: bool
    id: int
    label: int
    bag: bytes


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return doc_id, ``class_id`` and ``kept`` for each (integer ``doc_id``, ``text``) row.

    A cluster is a connected component of linked texts. Its smallest id is the ``class_id`` and the
    document to keep. Full texts are compared, ignoring case and spacing. Null and empty texts are
    duplicates of each other, and texts shorter than a shingle match only exact duplicates. Each
    input row produces one output row. Rows with a null id create no links and are kept. Links
    connect ids, so if different texts share an id, a near duplicate of one can pull the others
    into its cluster.
    """
    sketch_fn = partial(_compute_sketches, similarity=similarity)
    schema = "digest binary, n_shingles long, buckets array<long>"
    sketches = materialize(map_texts(docs.select("doc_id", "text"), sketch_fn, schema))
    unique_sketches = materialize(
        sketches.where(col("doc_id").isNotNull())
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").cast("long").alias("id"))
    )
    components = connected_components(
        _find_verified_links(docs, _find_candidates(unique_sketches), similarity)
    )
    clusters = unique_sketches.join(components, "id", "left").select(
        "digest", coalesce("component", "id").alias("class_id")
    )
    assignments = salted_join(
        sketches.select("doc_id", "digest"), clusters, ["digest"], "doc_id", "left"
    )
    is_kept = coalesce(col("doc_id") == col("class_id"), lit(True))
    return assignments.select("doc_id", "class_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep one row per cluster, with all columns. Repeated rows are also deduplicated.

    Different texts that share an id are all retained if any of them is kept.
    """
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .where(~col("kept") | (col("n_rows") > 1))
    )
    same_id = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), same_id, "left_anti")
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("kept")), same_id, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: pa.Array, similarity: SimilarityOptions) -> list:
    shingles, counts = build_shingle_bags(texts, similarity.shingle_words)
    n_hashes = similarity.bands * similarity.band_rows
    signatures = splitmix64(
        bag_minhash(shingles, counts, n_hashes).view(np.uint64), np.arange(n_hashes)
    )
    buckets = (
        signatures.reshape(len(texts), similarity.bands, -1).sum(axis=2).view(np.int64)
    )
    digests = [xxhash.xxh3_128_digest(bag) for bag in pack_bags(shingles, counts)]
    return [digests, shingles.holding(counts).sums(), list(buckets)]


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return id, n_shingles, shared ``buckets`` and collision count (``n_mates``) of colliding texts."""
    entries = _explode_buckets(sketches)
    shared_buckets = materialize(
        entries.groupBy("bucket").count().where(col("count") > 1)
    )
    return materialize(
        entries.join(shared_buckets.hint("merge"), "bucket")
        .groupBy("id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            collect_set("bucket").alias("buckets"),
            F.sum(col("count") - 1).alias("n_mates"),
        )
    )


def _explode_buckets(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", explode("buckets")).drop("buckets")


def _find_verified_links(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return enough verified links to preserve the connected components of the matching candidates."""

    def serialize_bags(texts: pa.Array) -> list[list[bytes]]:
        return [pack_bags(*build_shingle_bags(texts, similarity.shingle_words))]

    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    bags = materialize(
        map_texts(candidate_texts, serialize_bags, "bag binary").distinct()
    )

    assignments = _assign_blocks(candidates, similarity.block_shingles)
    with_anchors = assignments.union(
        assignments.withColumn("id", col("anchor"))
    ).distinct()
    unlinked = with_anchors.withColumns({"label": col("id"), "party": lit(0)})
    linked = _map_blocks(
        unlinked, bags, partial(_link_block, threshold=similarity.threshold)
    )
    block_members = materialize(
        linked.join(assignments, [*BLOCK_KEYS, "id"], "left_semi")
    )

    unresolved = _get_unresolved_bucket_members(
        _explode_buckets(candidates.join(block_members, "id"))
    )
    probes = _in_parties(
        _plan_cross_block_probes(unresolved, bags, similarity.threshold)
    )
    targets = block_members.join(
        probes.select(*BLOCK_KEYS, "party").distinct(), BLOCK_KEYS
    )
    probe_batches = targets.unionByName(probes, allowMissingColumns=True)
    cross_block_links = _map_blocks(
        probe_batches, bags, partial(_link_probes, threshold=similarity.threshold)
    )
    return block_members.unionByName(cross_block_links).select("id", "label")


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each id to a block, keyed by (anchor, part)."""
    members = _explode_buckets(candidates)
    rank = struct((-col("n_mates")).alias("rank"), "id")
    bucket_anchors = members.groupBy("bucket").agg(F.min(rank).alias("leader"))
    effective_size = greatest(F.max("n_shingles"), lit(MIN_SHINGLES))
    with_anchors = materialize(
        salted_join(members, bucket_anchors, ["bucket"], "id")
        .groupBy("id")
        .agg(F.min("leader").id.alias("anchor"), effective_size.alias("room"))
    )
    n_parts = ceil(F.sum("room") / block_shingles).alias("n_parts")
    with_part_counts = salted_join(
        with_anchors, with_anchors.groupBy("anchor").agg(n_parts), ["anchor"], "id"
    )
    part = pmod(xxhash64("id"), "n_parts").alias("part")
    return materialize(with_part_counts.select("anchor", part, "id"))


def _get_unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple labels, adding the most common label as ``largest``."""
    unresolved_buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).label.alias("largest"),
            count("*").alias("groups"),
        )
        .where(col("groups") > 1)
    )
    return materialize(salted_join(members, unresolved_buckets, ["bucket"], "id"))


def _plan_cross_block_probes(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return (anchor, part, id) for each block, other than its own, that a text must still probe.

    A text with n shingles, u of them exclusive to it, has similarity at most (n - u) / n to any
    other. In a linked pair, the text with the smaller u also meets the threshold under the tighter
    bound (n - u) / (n + u). Texts that do so are *hubs*; non-hubs only probe blocks containing a hub.
    """
    sizes = broadcast_if_small(members.select("id", "n_shingles").distinct())
    n_shared = col("n_shingles") - col("n_own")
    eligible = materialize(
        members.join(count_exclusive_shingles(bags.join(sizes, "id")), "id", "left")
        .fillna({"n_own": 0})
        .where(n_shared / col("n_shingles") >= threshold)
        .withColumn(
            "is_hub", n_shared / (col("n_shingles") + col("n_own")) >= threshold
        )
    )
    blocks = eligible.groupBy("bucket", *BLOCK_KEYS).agg(
        bool_or("is_hub").alias("has_hub")
    )
    allowed_hub_flags = explode(array_distinct(array(lit(True), ~col("has_hub"))))
    return materialize(
        eligible.where(col("label") != col("largest"))
        .select("bucket", "is_hub", "id", struct(*BLOCK_KEYS).alias("home"))
        .join(blocks.withColumn("is_hub", allowed_hub_flags), ["bucket", "is_hub"])
        .where(struct(*BLOCK_KEYS) != col("home"))
        .select(*BLOCK_KEYS, "id")
        .distinct()
    )


def _in_parties(visits: DataFrame) -> DataFrame:
    batch_counts = visits.groupBy(*BLOCK_KEYS).agg(
        ceil(count("*") / PROBE_BATCH_SIZE).alias("n_parties")
    )
    batch_id = pmod(F.hash("id"), "n_parties").alias("party")
    return salted_join(visits, batch_counts, BLOCK_KEYS, "id").select(
        *BLOCK_KEYS, batch_id, "id"
    )


def _map_blocks(
    entries: DataFrame,
    bags: DataFrame,
    link_fn: Callable[[Iterator[BlockEntry]], Iterable[tuple]],
) -> DataFrame:
    """Apply ``link_fn`` to each block, with probes sorted last, and return (anchor, part, id, label)."""
    output_cols = [*BLOCK_KEYS, "id", "label"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            BlockEntry(*row)
            for batch in batches
            for row in zip(*map(python_values, batch.columns))
        )
        blocks = groupby(rows, lambda entry: (entry.anchor, entry.part, entry.party))
        links = (
            (*block_key, *pair)
            for (*block_key, _), block in blocks
            for pair in link_fn(block)
        )
        while chunk := list(islice(links, 10_000)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), output_cols)

    return (
        bags.join(broadcast_if_small(materialize(entries)), "id")
        .withColumn("visitor", col("label").isNull())
        .fillna({"label": 0})
        .select(*BlockEntry._fields)
        .repartition(*BLOCK_KEYS, "party")
        .sortWithinPartitions(*BLOCK_KEYS, "party", "visitor")
        .mapInArrow(
            process_partition, ", ".join(f"{name} long" for name in output_cols)
        )
    )


def _link_block(
    block: Iterator[BlockEntry], threshold: float
) -> Iterable[tuple[int, int]]:
    """Label each text with the anchor if connected to it, otherwise with its component's smallest id."""
    entries = list(block)
    index = BagIndex([entry.bag for entry in entries])
    labels = np.array([entry.label for entry in entries])
    for entry in entries:
        matched = labels[index.similar_to(entry.bag, threshold)]
        labels[np.isin(labels, matched)] = (
            entry.anchor if entry.anchor in matched else matched.min()
        )
    return zip((entry.id for entry in entries), labels.tolist(), strict=True)


def _link_probes(
    block: Iterator[BlockEntry], threshold: float
) -> Iterable[tuple[int, int]]:
    """Pair each probe with the labels of matching block members. Only the members are held in memory."""
    groups = groupby(block, lambda entry: entry.visitor)
    members = list(next(groups)[1])
    index = BagIndex([member.bag for member in members])
    labels = np.array([member.label for member in members])
    for probe in next(groups)[1]:
        for label in np.unique(labels[index.similar_to(probe.bag, threshold)]).tolist():
            yield probe.id, label
