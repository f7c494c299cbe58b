"""The command line: loads, streams, upkeep, SQL and the ready-made jobs."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeyard.functions.times import utc
from gaugeyard.ingest.adoption import import_points, import_tables
from gaugeyard.ingest.backfill import backfill
from gaugeyard.ingest.dead_letters import replay_dead_letters
from gaugeyard.ingest.metrics import (
    LoadOptions,
    load_export_folder,
    load_payloads,
    load_requests,
)
from gaugeyard.ingest.quarantine import replay_quarantine
from gaugeyard.ingest.spans import SPAN_DATABASE, SpanStore, export_spans
from gaugeyard.operators.span_routing import SpanRules, Target, get_rules_for_scope
from gaugeyard.plans.index import discover_jobs
from gaugeyard.session import build_session
from gaugeyard.sources import schemas
from gaugeyard.sources.tables import read_payloads, read_points, read_requests
from gaugeyard.store.audit import audit
from gaugeyard.store.catalog import DEFAULT_PARTITIONS, TableOptions
from gaugeyard.store.compaction import compact
from gaugeyard.store.export import export_store
from gaugeyard.store.group import LoadId, TableGroup
from gaugeyard.store.rekey import rekey
from gaugeyard.store.retention import expire
from gaugeyard.store.sql import run_sql
from gaugeyard.store.typed import TypedColumn, declare_table, insert_batch
from gaugeyard.store.wide import RowCounts, WideStore
from gaugeyard.streaming import live_tables
from gaugeyard.streaming.feed import Feed
from gaugeyard.streaming.ingest import (
    stream_lines,
    stream_payloads,
    stream_requests,
    stream_spans,
)
from gaugeyard.streaming.traces import start_traces_stream

Args = argparse.Namespace

STREAMS = {
    "requests": stream_requests,
    "payloads": stream_payloads,
    "lines": stream_lines,
}
LIVE_TABLES = {
    "windows": live_tables.update_windows,
    "first-copies": live_tables.pass_first_copies,
    "latest-values": live_tables.update_latest_values,
    "host-sessions": live_tables.update_host_sessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(args.cores), args)


def _load(spark: SparkSession, args: Args) -> None:
    """Load requests, JSON payloads or a folder of JSON lines into a store."""
    store = WideStore(spark, args.store)
    options = _build_load_options(args)
    load = args.load_id and LoadId(args.load_id)
    if args.format == "lines":
        _print_row_counts(
            load_export_folder(store, args.source, args.write_time, options, load)
        )
    elif args.format == "payloads":
        _print_row_counts(
            load_payloads(store, read_payloads(spark, args.source), options, load)
        )
    else:
        _print_row_counts(
            load_requests(store, read_requests(spark, args.source), options, load)
        )


def _stream(spark: SparkSession, args: Args) -> None:
    """Load the requests, payloads or JSON-lines files that arrive in a folder."""
    store = WideStore(spark, args.store)
    upkeep = (args.expire_every, args.compact)
    STREAMS[args.format](
        store, _build_stream_config(args), _build_load_options(args), *upkeep
    ).awaitTermination()


def _follow(spark: SparkSession, args: Args) -> None:
    """Keep a live table current from the requests, or spans, that arrive in a folder."""
    tables = TableGroup(spark, args.store)
    if args.table == "traces":
        start_traces_stream(tables, _build_stream_config(args)).awaitTermination()
    else:
        live_tables.start_points_stream(
            tables, _build_stream_config(args), LIVE_TABLES[args.table]
        ).awaitTermination()


def _backfill(spark: SparkSession, args: Args) -> None:
    """Merge the requests of a range of receive times into a store, by point time."""
    store = WideStore(spark, args.store)
    requests = read_requests(spark, args.source)
    _print_row_counts(
        backfill(store, requests, args.since, args.until, _build_table_options(args))
    )


def _adopt(spark: SparkSession, args: Args) -> None:
    """Set a store up from a dump of rows and a list of tables."""
    store = WideStore(spark, args.store)
    with store.transaction():
        import_tables(
            store, spark.read.schema(schemas.STORE_TABLES).parquet(args.tables)
        )
        _print_row_counts(import_points(store, read_points(spark, args.source)))


def _spans(spark: SparkSession, args: Args) -> None:
    """Export spans to tables by rules; with a checkpoint, as a stream."""
    rules = get_rules_for_scope(
        spark.read.schema(schemas.SPAN_RULES).parquet(args.rules), args.scope
    )
    fallback = Target(args.fallback_table, tuple(args.dimensions), tuple(args.fields))
    rules = replace(rules, fallback=fallback)
    store = SpanStore(spark, args.store)
    options = _build_table_options(args)
    if args.checkpoint:
        upkeep = args.expire_every, args.compact
        stream_spans(
            store, _build_stream_config(args), rules, options, *upkeep
        ).awaitTermination()
    else:
        spans = spark.read.schema(schemas.SPANS).parquet(args.source)
        counts = export_spans(store, spans, rules, options)
        _print_row_counts(
            {(SPAN_DATABASE, table): n_rows for table, n_rows in counts.items()}
        )


def _replay(spark: SparkSession, args: Args) -> None:
    """Store the quarantined points that only the strict rules kept out."""
    _print_row_counts(replay_quarantine(WideStore(spark, args.store)))


def _correct(spark: SparkSession, args: Args) -> None:
    """Load corrected bodies in place of dead letters."""
    corrections = spark.read.schema(schemas.CORRECTIONS).parquet(args.source)
    _print_row_counts(
        replay_dead_letters(
            WideStore(spark, args.store), corrections, _build_load_options(args)
        )
    )


def _insert(spark: SparkSession, args: Args) -> None:
    """Append a typed Parquet batch to any table."""
    store = WideStore(spark, args.store)
    with store.transaction():
        if args.columns:
            declare_table(
                store, args.db, args.table, [TypedColumn(**c) for c in args.columns]
            )
        n_rows = insert_batch(
            store, args.db, args.table, spark.read.parquet(args.source)
        )
    _print_row_counts({(args.db, args.table): n_rows})


def _rekey(spark: SparkSession, args: Args) -> None:
    """Rewrite a table under a new hash key or number of partitions."""
    store = WideStore(spark, args.store)
    _print_row_counts(rekey(store, args.db, args.table, args.key_tags, args.partitions))
    _print_orphan_file_stats(store)


def _audit(spark: SparkSession, args: Args) -> None:
    """Compare a store with archived requests, and write the rows that differ to the findings."""
    requests = read_requests(spark, args.source)
    findings = TableGroup(spark, args.findings)
    _write_or_show(audit(WideStore(spark, args.store), requests, findings), args)


def _export(spark: SparkSession, args: Args) -> None:
    """Write a store out as JSON-lines requests."""
    for table in export_store(
        WideStore(spark, args.store), args.folder, args.max_points
    ).collect():
        print(json.dumps(table.asDict()))


def _expire(spark: SparkSession, args: Args) -> None:
    """Remove the rows that are older than their table's retention."""
    store = WideStore(spark, args.store)
    _print_row_counts(expire(store, args.now))
    _print_orphan_file_stats(store)


def _compact(spark: SparkSession, args: Args) -> None:
    """Merge the small files of closed days."""
    store = WideStore(spark, args.store)
    print(json.dumps({"segments": compact(store, args.before)}))
    _print_orphan_file_stats(store)


def _leftovers(spark: SparkSession, args: Args) -> None:
    """List the folders of a store that no table uses any more."""
    for path in TableGroup(spark, args.store).leftovers():
        print(path)


def _describe(spark: SparkSession, args: Args) -> None:
    """Print the definition of every table."""
    for table in WideStore(spark, args.store).tables.values():
        print(json.dumps(asdict(table)))


def _sql(spark: SparkSession, args: Args) -> None:
    """Run a query over a store; bare table names are those of the database, if one is given."""
    store = WideStore(spark, args.store)
    days = (args.first_day, args.last_day)
    _write_or_show(
        run_sql(store, args.db, args.statement, args.bind, days=days, now=args.now),
        args,
    )


def _job(spark: SparkSession, args: Args) -> None:
    """Run a ready-made job on a folder of input tables."""
    _write_or_show(discover_jobs()[args.name](spark, args.data_dir), args)


def _build_table_options(args: Args) -> TableOptions:
    return TableOptions(args.partitions, args.ttl_hours)


def _build_load_options(args: Args) -> LoadOptions:
    rules = args.int_as_zero, args.reject_late_tags, args.abandon_entry
    return LoadOptions(args.partitions, args.ttl_hours, *rules)


def _build_stream_config(args: Args) -> Feed:
    return Feed(args.source, args.checkpoint, args.max_files, args.interval)


def _print_row_counts(counts: RowCounts) -> None:
    for (db, table), n_rows in sorted(counts.items()):
        print(json.dumps({"db": db, "table": table, "rows": n_rows}))


def _print_orphan_file_stats(store: TableGroup) -> None:
    n_files, n_bytes = store.leftover_size()
    if n_files:
        print(json.dumps({"leftover_files": n_files, "leftover_bytes": n_bytes}))


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeyard", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not a cluster"
    )
    commands = parser.add_subparsers(required=True)
    now = datetime.now(UTC)

    def command(
        run: Callable, *positionals: str, groups: Sequence[Callable] = ()
    ) -> Callable:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name)
        for add_group in groups:
            add_group(sub.add_argument)
        return sub.add_argument

    add = command(_load, "source", "store", groups=[_table_flags, _strict_flags])
    add("--format", choices=["requests", "payloads", "lines"], default="requests")
    add("--write-time", type=utc, default=now, help="the ts of rows from JSON lines")
    add("--load-id", help="skip the load if one of this name was applied before")

    add = command(
        _stream, "source", "store", "checkpoint", groups=[_table_flags, _strict_flags]
    )
    add("--format", choices=list(STREAMS), default="requests")
    _feed_flags(add)
    _add_maintenance_flags(add)

    add = command(_follow, "source", "store", "checkpoint", groups=[_feed_flags])
    add("--table", choices=[*LIVE_TABLES, "traces"], required=True)

    add = command(_backfill, "source", "store", groups=[_table_flags])
    add("--since", type=utc)
    add("--until", type=utc)

    add = command(
        _spans, "source", "rules", "store", groups=[_table_flags, _feed_flags]
    )
    add("--scope", default="name", help="the key scope whose rules apply")
    add("--checkpoint")
    _add_maintenance_flags(add)
    add(
        "--fallback-table",
        default=SpanRules.fallback.table,
        help="for spans without a rule",
    )
    add(
        "--dimensions",
        nargs="*",
        default=SpanRules.fallback.dimensions,
        help="its tags",
    )
    add("--fields", nargs="*", default=SpanRules.fallback.fields, help="its fields")

    add = command(_expire, "store")
    add("--now", type=utc, default=now)

    add = command(_compact, "store")
    add(
        "--before",
        type=date.fromisoformat,
        default=now.date(),
        help="the first open day",
    )

    add = command(_insert, "source", "store", "db", "table")
    add(
        "--columns",
        type=json.loads,
        help="to create it: [{name, data_type, default, not_null}]",
    )

    add = command(_rekey, "store", "db", "table")
    add("--key-tags", nargs="*")
    add("--partitions", type=int)

    add = command(_export, "store", "folder")
    add("--max-points", type=int, default=10_000, help="the most points in one request")

    add = command(_sql, "store", groups=[_output_flags])
    add("db", nargs="?")
    add("statement")
    add(
        "--now",
        type=utc,
        nargs="?",
        const=now,
        help="hide the rows that have expired by then",
    )
    add(
        "--bind",
        type=json.loads,
        help="a JSON object with the values of the :name markers",
    )
    add(
        "--first-day",
        type=date.fromisoformat,
        default=date.min,
        help="read no earlier day",
    )
    add(
        "--last-day",
        type=date.fromisoformat,
        default=date.max,
        help="read no later day",
    )

    add = command(_job, groups=[_output_flags])
    add(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("data_dir")

    command(_correct, "source", "store", groups=[_table_flags, _strict_flags])
    command(_audit, "source", "store", "findings", groups=[_output_flags])
    command(_adopt, "source", "tables", "store")
    for run in (_replay, _describe, _leftovers):
        command(run, "store")
    return parser


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _table_flags(add: Callable) -> None:
    add(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="hash partitions of new tables",
    )
    add("--ttl-hours", type=int, default=0, help="retention of new tables; 0 means 24")


def _strict_flags(add: Callable) -> None:
    add(
        "--int-as-zero",
        action="store_true",
        help="store 0 for points with an integer value",
    )
    add(
        "--reject-late-tags",
        action="store_true",
        help="never add a tag column to a table",
    )
    add(
        "--abandon-entry",
        action="store_true",
        help="give up an entry after a failed point",
    )


def _feed_flags(add: Callable) -> None:
    add(
        "--max-files",
        type=int,
        default=Feed.max_files,
        help="the most files in one batch",
    )
    add("--interval", help="such as '30 seconds'; without it, stop once caught up")


def _add_maintenance_flags(add: Callable) -> None:
    add(
        "--expire-every",
        type=_minutes,
        help="minutes between expiries; 0 means every batch",
    )
    add("--compact", action="store_true", help="merge small files between the batches")


def _output_flags(add: Callable) -> None:
    add(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
