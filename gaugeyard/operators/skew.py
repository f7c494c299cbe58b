"""Mitigate data skew: detect skewed keys, salt joins and repartition small scans."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaugeyard.operators.bounded import MAX_BROADCAST_BYTES

# Keys with at most this many rows need no skew handling.
SKEW_THRESHOLD_ROWS = 20_000
# Limit skew handling to the keys that fit in a broadcast, at 64 bytes each. Any key beyond the
# limit accounts for less than two millionths of the rows.
MAX_SKEWED_KEYS = MAX_BROADCAST_BYTES // 64
MAX_SALTS = 4096


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return the largest keys above ``skew_threshold`` with ``n_rows``, capped for broadcast."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") > skew_threshold)
        .orderBy(desc("n_rows"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Inner or left join ``fact_df`` to ``lookup_df``, which must have one row per join key.

    For each skewed key, fact rows are salted by a hash of the ``spread_by`` column and the lookup
    row is replicated once per salt. Other keys are joined without replication.
    """
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    skewed_keys_df = find_skewed_keys(
        fact_df.select(key_hash), ["_key_hash"], skew_threshold
    ).select(
        "_key_hash",
        least(ceil(col("n_rows") / skew_threshold), lit(MAX_SALTS)).alias("_salts"),
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.select("*", key_hash).join(
            broadcast(skewed_keys_df), "_key_hash", "left"
        )

    fact_salt = pmod(xxhash64(spread_by), n_salts)
    lookup_salts = explode(sequence(lit(0), n_salts - 1))
    salted_fact_df = add_salt_count(fact_df).select(
        *fact_df.columns, fact_salt.alias("_salt")
    )
    salted_lookup_df = add_salt_count(lookup_df).select(
        *lookup_df.columns, lookup_salts.alias("_salt")
    )
    return salted_fact_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def repartition_small_scan(df: DataFrame, waves: float = 0.5) -> DataFrame:
    """Repartition a scan with at most ``waves`` partitions per core; return larger ones unchanged.

    Telemetry compresses so well that one small file can take many seconds to process. Its rows
    are several times larger in a shuffle, so each task gets at most half an input split.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > waves * n_cores:
        return df
    return df.repartition(n_cores * max(math.ceil(2 * n_partitions / n_cores), 1))
