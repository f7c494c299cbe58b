"""Streaming ingestion of requests, payloads, export files and spans into their stores."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from gaugeyard.functions.columns import coalesce_zero
from gaugeyard.functions.times import EPOCH, to_micros
from gaugeyard.ingest.metrics import (
    LoadOptions,
    load_lines,
    load_payloads,
    load_requests,
)
from gaugeyard.ingest.spans import SpanStore, export_spans
from gaugeyard.operators.span_routing import SpanRules
from gaugeyard.sources import schemas
from gaugeyard.sources.lines import with_files
from gaugeyard.store.catalog import TableOptions
from gaugeyard.store.compaction import compact, compact_open_days
from gaugeyard.store.retention import expire
from gaugeyard.store.wide import WideStore
from gaugeyard.streaming.feed import Feed

Clock = Callable[[], datetime]
wall_clock: Clock = partial(datetime.now, UTC)


def stream_requests(
    store: WideStore,
    feed: Feed,
    options: LoadOptions = LoadOptions(),
    expire_every: timedelta | None = None,
    compacting: bool = False,
) -> StreamingQuery:
    """Ingest a stream of requests, expiring old rows once per ``expire_every`` interval.

    A zero interval expires rows on every batch; a longer one rewrites the rows at the cutoff less
    often. With ``compacting``, each day is compacted when it closes and after late data arrives,
    and the open day's file count is kept low. Stream time is the latest receive time seen so far,
    not the wall clock, so a stream processing a backlog behaves like one running in real time.
    """
    requests_df = feed.read(store.spark, schemas.request_schema())
    return _start_stream(
        load_requests, store, feed, requests_df, options, expire_every, compacting
    )


def stream_payloads(
    store: WideStore,
    feed: Feed,
    options: LoadOptions = LoadOptions(),
    expire_every: timedelta | None = None,
    compacting: bool = False,
) -> StreamingQuery:
    """Ingest JSON payloads, with the same options as ``stream_requests``.

    Invalid bodies are dead-lettered and do not stop the stream.
    """
    payloads_df = feed.read(store.spark, schemas.PAYLOADS)
    return _start_stream(
        load_payloads, store, feed, payloads_df, options, expire_every, compacting
    )


def stream_lines(
    store: WideStore,
    feed: Feed,
    options: LoadOptions = LoadOptions(),
    expire_every: timedelta | None = None,
    compacting: bool = False,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Ingest JSON Lines files, with the same options as ``stream_requests``.

    The files have no receive times, so ``clock`` timestamps each batch. Files are batched in
    arrival order, and lines within a batch are ordered by file name and position.
    """

    def process_batch(batch_df: DataFrame) -> None:
        now = clock()
        _advance_clock(store, to_micros(now - EPOCH), expire_every)
        load_lines(store, batch_df, now, options)

    lines_df = with_files(feed.read(store.spark, "value string", "text"))
    return feed.start(
        lines_df, store, process_batch, _make_compaction_callback(store, compacting)
    )


def stream_spans(
    store: SpanStore,
    feed: Feed,
    rules: SpanRules,
    options: TableOptions = TableOptions(),
    expire_every: timedelta | None = None,
    compacting: bool = False,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Route a stream of spans to tables by ``rules``. ``clock`` drives retention and compaction."""

    def process_batch(batch_df: DataFrame) -> None:
        export_spans(store, batch_df, rules, options)
        _advance_clock(store, to_micros(clock() - EPOCH), expire_every)

    spans_df = feed.read(store.spark, schemas.SPANS)
    return feed.start(
        spans_df, store, process_batch, _make_compaction_callback(store, compacting)
    )


def get_stream_time(store: WideStore) -> datetime:
    """Return the store's current stream time, which drives retention and compaction."""
    return EPOCH + timedelta(microseconds=store.properties.get("clock_us", 0))


def _start_stream(
    load_fn: Callable,
    store: WideStore,
    feed: Feed,
    stream_df: DataFrame,
    options: LoadOptions,
    expire_every: timedelta | None,
    compacting: bool,
) -> StreamingQuery:
    expiry_enabled = expire_every is not None

    def process_batch(batch_df: DataFrame) -> None:
        if expiry_enabled or compacting:
            (latest_us,) = batch_df.agg(
                coalesce_zero(unix_micros(F.max("received_at")))
            ).first()
            _advance_clock(store, latest_us, expire_every)
        load_fn(
            store,
            batch_df,
            replace(options, now=get_stream_time(store) if expiry_enabled else None),
        )

    return feed.start(
        stream_df, store, process_batch, _make_compaction_callback(store, compacting)
    )


def _advance_clock(
    store: WideStore, now_us: int, expire_every: timedelta | None
) -> None:
    """Advance the store's clock monotonically and expire old rows when due."""
    properties = store.properties
    clock_us = properties["clock_us"] = max(properties.get("clock_us", now_us), now_us)
    if expire_every is not None and clock_us >= properties.get(
        "next_expiry_us", clock_us
    ):
        expire(store, get_stream_time(store))
        properties["next_expiry_us"] = clock_us + to_micros(expire_every)


def _make_compaction_callback(
    store: WideStore, compacting: bool
) -> Callable[[], None] | None:
    def run_compaction() -> None:
        today = get_stream_time(store).date()
        compact(store, today)
        compact_open_days(store, today)

    return run_compaction if compacting else None
