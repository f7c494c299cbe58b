"""Draw bounded, deterministic samples for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return at most ``max_rows`` distinct rows, sampled deterministically by a hash of ``keys``.

    A pre-filter reduces the input to a small multiple of ``max_rows``, so the data sent to a
    single task does not grow with the table.
    """
    key_hash = xxhash64(*keys)
    prefiltered_df = df.where(pmod(key_hash, max(df.count(), 1)) < 2 * max_rows + 100)
    return prefiltered_df.distinct().orderBy(key_hash, *df.columns).limit(max_rows)
