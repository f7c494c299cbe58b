"""Replay dead letters using corrected bodies for the payloads that failed to decode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeyard.ingest.metrics import DEAD_LETTERS, LoadOptions, load_requests
from gaugeyard.operators.reuse import cached
from gaugeyard.operators.skew import salted_join
from gaugeyard.sources.payloads import decode_payloads
from gaugeyard.store.group import TableLayout
from gaugeyard.store.wide import RowCounts, WideStore

RECOVERED_LETTERS = TableLayout(
    "recovered_letters", "payload_id bigint, correction_id bigint"
)


def replay_dead_letters(
    store: WideStore, corrections: DataFrame, options: LoadOptions = LoadOptions()
) -> RowCounts:
    """Load the latest valid correction for each dead letter and return row counts per table.

    ``corrections`` has a unique correction_id, a payload_id and a body. The points keep the
    original receive time, and the dead letter moves to ``RECOVERED_LETTERS``, all in one commit.
    Dead letters without a valid correction are unchanged, and unmatched corrections are ignored.
    """
    dead_letters = store.read(DEAD_LETTERS)
    dead_letter_ids = dead_letters.select("payload_id").distinct()
    candidates = corrections.select("payload_id", "correction_id", "body")
    matched = salted_join(
        candidates, dead_letter_ids, ["payload_id"], spread_by="correction_id"
    )
    with cached(decode_payloads(matched).drop("body")) as decoded:
        valid = decoded.where(~col("is_bad"))
        if not valid.count():
            return {}
        latest_ids = valid.groupBy("payload_id").agg(
            F.max("correction_id").alias("correction_id")
        )
        with store.transaction():
            recovered = store.read(
                RECOVERED_LETTERS, store.append(RECOVERED_LETTERS, latest_ids)
            )
            affected_segments = store.segments_holding(
                DEAD_LETTERS, recovered.select("payload_id")
            )
            unrecovered = store.read(DEAD_LETTERS, affected_segments).join(
                recovered, "payload_id", "anti"
            )
            store.replace(DEAD_LETTERS, affected_segments, unrecovered)
            receive_times = dead_letters.select("payload_id", "received_at")
            requests = valid.join(recovered, "correction_id", "semi").join(
                receive_times, "payload_id"
            )
            return load_requests(store, requests, options)
