"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in functions.

Each source's documents are concatenated in a seeded order and repeated up to the repeat limit. The
resulting stream is split into blocks with a fixed word count. A source's k-th block has the
quotient ``target / (2k - 1)``. Shards are filled in order with the highest remaining quotients, so
each shard has integer quotas and every prefix of the shards is as proportional as the block size
allows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeyard.llm.expressions import WORD_PATTERN
from gaugeyard.operators.bounded import broadcast_if_small
from gaugeyard.operators.reuse import materialize

# Bin size, in words of a source's stream, for the range join between documents and quotas.
STRETCH_WORDS = 2**16


@dataclass(frozen=True)
class MixOptions:
    """Mixing options. ``budget`` is the output size as a multiple of the total input size."""

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    shard_blocks: int = 2**17
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    documents: doc_id, source, size, source_size, target and ``taken`` (words sampled, with repeats).
    quotas: shard, source, first_block and n_blocks.
    pieces: the contents of each shard, as shard, source, doc_id, repeat, first_word and n_words.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (``source``, ``weight``), assigning weights round-robin in code point order, nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[position % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> MixPlan:
    """Plan a mix of (``doc_id``, ``source``, ``text``) rows using (``source``, ``weight``) rows.

    Sizes are word counts. Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed to the other sources by weight. Each source meets its target to within
    about one block. The result is deterministic for the same documents and seed, regardless of
    partitioning. No task needs all of a source's documents, but the source list (one row per
    source) is processed in a single task.

    Null is a valid source and id. Null or empty texts have size 0, and sources without a positive
    weight have target 0; neither is sampled. Rows with the same id and source are deduplicated,
    keeping the maximum size. Ties between quotients go to the source that sorts first.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source").agg(F.max(size).alias("size"))
    )
    sources = materialize(_compute_source_targets(doc_sizes, weights, options))
    docs_with_targets = _join_null_safe(
        doc_sizes, broadcast_if_small(sources), ["source"]
    )
    quotas = _allocate_shard_quotas(sources, options)
    pieces = _select_blocks(
        _compute_stream_offsets(docs_with_targets, options.seed), quotas, options
    )
    sampled_words = pieces.groupBy("doc_id", "source").agg(
        F.sum("n_words").alias("taken")
    )
    documents = _join_null_safe(
        docs_with_targets, sampled_words, ["doc_id", "source"]
    ).fillna({"taken": 0})
    return MixPlan(documents.drop("source_no"), quotas.drop("source_no"), pieces)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs``, with all columns, as many times as the plan samples it.

    Texts are never truncated. If a source's last block ends partway through a document, that final
    copy is included only if at least half of it was sampled.
    """
    copies = F.round(try_divide("taken", "size")).cast("int").alias("copies")
    counts = plan.documents.select("doc_id", "source", copies).where(col("copies") > 0)
    sampled = broadcast_if_small(materialize(counts))
    join_condition = [
        docs[key].eqNullSafe(sampled[key]) for key in ("doc_id", "source")
    ]
    repeats = explode(sequence(lit(1), sampled["copies"]))
    return (
        docs.join(sampled, join_condition)
        .select(struct(docs["*"]).alias("row"), repeats)
        .select("row.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute one target per source by water-filling to a common level of words per unit weight.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that exactly the sources
    before a given one are capped gives a lower bound on the level, so the maximum is the true level.
    """
    positive_weights = weights.where(col("weight") > 0).groupBy("source")
    sources = _join_null_safe(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive_weights.agg(F.max("weight").cast("double").alias("weight")),
        ["source"],
    ).fillna({"weight": 0.0})
    global_window = Window.partitionBy()
    source_order = asc_nulls_last("source")
    cap = when(col("weight") > 0, col("source_size") * options.max_repeats).otherwise(0)
    cap_per_weight = try_divide(cap, "weight")
    capped_words = _exclusive_running_sum(cap, Window.orderBy(cap_per_weight, "source"))
    remaining_words = (
        F.sum("source_size").over(global_window) * options.budget - capped_words
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(cap_per_weight.desc(), desc("source"))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select(
        "source",
        row_number().over(Window.orderBy(source_order)).alias("source_no"),
        "source_size",
        least(cap, level * col("weight")).alias("target"),
    )


def _allocate_shard_quotas(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Compute per-shard quotas as differences between cumulative block allocations.

    With n sources and b blocks to allocate, each source receives between its proportional share of
    b - n/2 and of b + n/2 blocks, so only a few quotients per source and shard need ranking.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    total_words = F.sum("target").over(global_window)
    shares = sources.where(col("target") > 0).withColumns(
        {
            "share": col("target") / total_words,
            "blocks": F.round(total_words / options.block_words).cast("long"),
            "slack": count("*").over(global_window) / 2,
        }
    )
    shard_ids = sequence(lit(0), ceil(col("blocks") / options.shard_blocks) - 1)
    cumulative_blocks = least((col("shard") + 1) * options.shard_blocks, "blocks")
    lower_bound = greatest(
        floor((cumulative_blocks - col("slack")) * col("share") - 0.5), lit(0)
    )
    upper_bound = floor((cumulative_blocks + col("slack")) * col("share") + 1.5)
    candidates = (
        shares.where(col("blocks") > 0)
        .withColumn("shard", explode(shard_ids))
        .repartition("shard")
        .withColumn("sure", lower_bound)
        .withColumn("seat", explode(sequence(col("sure") + 1, upper_bound)))
    )
    quotient = col("target") / (2 * col("seat") - 1)
    reserved = F.sum(when(col("seat") == col("sure") + 1, col("sure"))).over(
        shard_window
    )
    is_selected = (
        row_number().over(shard_window.orderBy(quotient.desc(), "source_no"))
        <= cumulative_blocks - reserved
    )
    first_block = lag("won", 1, 0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    return (
        candidates.withColumn("wins", is_selected)
        .groupBy("shard", "source", "source_no")
        .agg((F.max("sure") + count_if("wins")).alias("won"))
        .withColumns({"first_block": first_block, "n_blocks": col("won") - first_block})
        .where(col("n_blocks") > 0)
        .drop("won")
    )


def _compute_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute each document's start offset in its source's stream.

    Each source is split into ranges of a seeded hash, several per shuffle partition, so only the
    range totals are combined in a single task. The order is independent of the number of ranges.
    """
    prefix_bits = (
        int(
            doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 2
    )
    hashed = (
        doc_sizes.where(col("size") > 0)
        .select("doc_id", "source_no", "size", "source_size")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .withColumn("part", shiftright("draw", 64 - prefix_bits))
    )
    keys = ["source_no", "part"]
    part_start = _exclusive_running_sum(
        F.sum("size"), Window.partitionBy("source_no").orderBy("part")
    )
    part_offsets = hashed.groupBy(*keys).agg(part_start.alias("part_start"))
    local_offset = _exclusive_running_sum(
        col("size"), Window.partitionBy(*keys).orderBy("draw", "doc_id")
    )
    return hashed.join(part_offsets, keys).withColumn(
        "start", col("part_start") + local_offset
    )


def _select_blocks(
    doc_offsets: DataFrame, quotas: DataFrame, options: MixOptions
) -> DataFrame:
    """Intersect document ranges in the stream with each shard's block range, using a binned join."""

    def to_bin(position: Column) -> Column:
        return floor(position / STRETCH_WORDS)

    def explode_bins(start_col: str, end_col: str) -> Column:
        return explode(sequence(to_bin(col(start_col)), to_bin(col(end_col) - 1)))

    doc_ranges = (
        doc_offsets.withColumn("repeat", explode(lit(list(range(options.max_repeats)))))
        .withColumn("start", col("start") + col("repeat") * col("source_size"))
        .withColumn("end", col("start") + col("size"))
        .withColumn("stretch", explode_bins("start", "end"))
    )
    quota_ranges = (
        quotas.withColumn("run_start", col("first_block") * options.block_words)
        .withColumn("run_end", col("run_start") + col("n_blocks") * options.block_words)
        .withColumn("stretch", explode_bins("run_start", "run_end"))
    )
    overlap_start = greatest("start", "run_start")
    overlap_end = least("end", "run_end")
    return (
        doc_ranges.join(quota_ranges, ["source_no", "stretch"])
        .where(
            (overlap_start < overlap_end) & (to_bin(overlap_start) == col("stretch"))
        )
        .withColumns(
            {
                "first_word": overlap_start - col("start"),
                "n_words": overlap_end - overlap_start,
            }
        )
        .select("shard", "source", "doc_id", "repeat", "first_word", "n_words")
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _join_null_safe(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a null-safe left join by wrapping the join keys in a struct."""
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("key", join_key).drop(*keys)
    return (
        rows.withColumn("key", join_key).join(keyed_lookup, "key", "left").drop("key")
    )
