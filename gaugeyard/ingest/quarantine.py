"""Quarantine rejected points in a separate table so that none are lost."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_keys

from gaugeyard.operators.flatten import ARRIVAL_TYPE
from gaugeyard.operators.routing import validate_keys
from gaugeyard.operators.strict import ABANDONED, LATE_TAG
from gaugeyard.store.catalog import TableOptions
from gaugeyard.store.group import TableLayout
from gaugeyard.store.retention import insert_unexpired
from gaugeyard.store.wide import RowCounts, WideStore

QUARANTINE = TableLayout(
    "quarantine",
    f"""db string, metric string, ts timestamp, val double, tags map<string,string>,
        fields map<string,string>, arrival {ARRIVAL_TYPE}, bad_key string, reason string""",
    partition_by=("reason",),
)


def store_or_quarantine(
    store: WideStore,
    points: DataFrame,
    options: TableOptions,
    now: datetime | None = None,
) -> RowCounts:
    """Insert the points with no rejection ``reason`` and quarantine the rest, in one commit.

    ``points`` is read several times, so cache it if it is expensive to compute.
    """
    is_accepted = col("reason").isNull()
    accepted = points.where(is_accepted)
    rejected = points.where(~is_accepted)
    with store.transaction():
        if now:
            row_counts = insert_unexpired(store, accepted, options, now)
        else:
            row_counts = store.insert(accepted, options)
        if rejected.count():
            store.append(QUARANTINE, rejected)
    return row_counts


def replay_quarantine(
    store: WideStore, options: TableOptions = TableOptions()
) -> RowCounts:
    """Replay the points rejected only by the strict rules and return row counts per table.

    Late tags become columns outside the hash key. A point whose own keys conflict stays
    quarantined with that as its reason, so a second replay is a no-op.
    """
    replayable_segments = [
        s
        for s in store.segments(QUARANTINE)
        if s.values["reason"] in (LATE_TAG, ABANDONED)
    ]
    if not replayable_segments:
        return {}
    validation_columns = validate_keys(map_keys("tags"), map_keys("fields"))
    points = store.read(QUARANTINE, replayable_segments).withColumns(validation_columns)
    with store.transaction():
        store.drop(replayable_segments)
        return store_or_quarantine(store, points, options)
