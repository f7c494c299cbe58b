"""Load metric requests, JSON payloads and export files into wide tables."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gaugeyard.functions.times import partition_day
from gaugeyard.ingest.quarantine import QUARANTINE, store_or_quarantine
from gaugeyard.operators.bounded import collect_metadata
from gaugeyard.operators.inference import first_tag_keys
from gaugeyard.operators.reuse import cached
from gaugeyard.operators.routing import get_candidate_points
from gaugeyard.operators.strict import abandon_after_failure, mark_late_tags
from gaugeyard.sources.lines import as_payloads, with_files
from gaugeyard.sources.payloads import decode_payloads
from gaugeyard.store.catalog import TableInfo, TableOptions
from gaugeyard.store.group import TableLayout, LoadId
from gaugeyard.store.wide import RowCounts, WideStore

log = logging.getLogger(__name__)

DEAD_LETTERS = TableLayout(
    "dead_letters",
    """payload_id bigint, received_at timestamp, file_name string, line_no bigint, body string,
       day date""",
    partition_by=("day",),
)


@dataclass(frozen=True)
class LoadOptions(TableOptions):
    """Options for new tables, plus three strict rules that discard data the defaults would keep.

    ``int_as_zero`` stores 0 for a point that has only an integer value. ``reject_late_tags``
    rejects a point with a tag outside its table's hash key instead of adding a column.
    ``abandon_entry`` rejects the rest of an entry after its first failed point.

    If ``now`` is set, points already past their table's retention are counted as expired on load.
    """

    int_as_zero: bool = False
    reject_late_tags: bool = False
    abandon_entry: bool = False
    now: datetime | None = None


STRICT_OPTIONS = LoadOptions(
    int_as_zero=True, reject_late_tags=True, abandon_entry=True
)


def load_requests(
    store: WideStore,
    requests: DataFrame,
    options: LoadOptions = LoadOptions(),
    load: LoadId | None = None,
) -> RowCounts:
    """Append each point to the table for its service and metric; return row counts per table.

    Databases, tables and columns are created as needed, and points that cannot be stored are
    quarantined, all in one commit. A ``load`` that has already been applied is skipped.
    """
    if store.applied(load):
        return {}
    candidates = get_candidate_points(requests, int_as_zero=options.int_as_zero)
    with store.transaction(load), store.staged(
        candidates.select(*QUARANTINE.schema.names)
    ) as points:
        if options.reject_late_tags or options.abandon_entry:
            with store.staged(_apply_strict_rules(store, points, options)) as validated:
                row_counts = store_or_quarantine(store, validated, options, options.now)
        else:
            row_counts = store_or_quarantine(store, points, options, options.now)
    for (db, metric), n_rows in row_counts.items():
        log.info("wrote %d rows to %r in %r", n_rows, metric, db)
    return row_counts


def load_payloads(
    store: WideStore,
    payloads: DataFrame,
    options: LoadOptions = LoadOptions(),
    load: LoadId | None = None,
) -> RowCounts:
    """Decode and load JSON payloads. Malformed bodies go to the dead-letter table unchanged."""
    if store.applied(load):
        return {}
    if "file_name" not in payloads.columns:
        null_source_columns = {
            "file_name": lit(None).cast("string"),
            "line_no": lit(None).cast("bigint"),
        }
        payloads = payloads.withColumns(null_source_columns)
    decoded = decode_payloads(payloads).withColumn(
        "body", when(col("is_bad"), col("body"))
    )
    with store.transaction(load), cached(decoded) as requests:
        malformed = requests.where("is_bad").withColumn(
            "day", partition_day("received_at")
        )
        store.append(DEAD_LETTERS, malformed)
        return load_requests(store, requests, options)


def load_export_folder(
    store: WideStore,
    folder: str,
    write_time: datetime,
    options: LoadOptions = LoadOptions(),
    load: LoadId | None = None,
) -> RowCounts:
    """Load a folder of JSON Lines files, ordered by file name and line number."""
    return load_lines(
        store, with_files(store.spark.read.text(folder)), write_time, options, load
    )


def load_lines(
    store: WideStore,
    lines: DataFrame,
    write_time: datetime,
    options: LoadOptions = LoadOptions(),
    load: LoadId | None = None,
) -> RowCounts:
    """Load each line as a request, dead-lettering malformed ones with their file and line number.

    Payload ids continue from the number of lines the store has already ingested.
    """
    if store.applied(load):
        return {}
    with store.transaction(load):
        first_id = store.properties.get("n_lines", 0)
        payloads, n_lines = as_payloads(lines, lit(write_time), first_id)
        store.properties["n_lines"] = first_id + n_lines
        return load_payloads(store, payloads, options)


def _apply_strict_rules(
    store: WideStore, points: DataFrame, options: LoadOptions
) -> DataFrame:
    if options.reject_late_tags:
        # A table's first valid point determines its hash key, even if that point is later abandoned.
        initial_tag_keys = first_tag_keys(points.where(col("reason").isNull()))
        for db, metric, key_tags, request_id in collect_metadata(
            initial_tag_keys, "tables in one load"
        ):
            store.create_table(TableInfo.new(db, metric, key_tags, options, request_id))
        points = mark_late_tags(points, store.lookup())
    return abandon_after_failure(points) if options.abandon_entry else points
