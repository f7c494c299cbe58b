"""Run SQL over a store.

Spark's catalog lowercases names and rejects dots and hyphens in them. To avoid this, table
references are extracted with Spark's parser and registered as temporary views in an isolated session.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeyard.operators.bounded import create_local_df
from gaugeyard.store import pruning
from gaugeyard.store.pruning import items, plan_nodes
from gaugeyard.store.typed import get_table_columns, read_declared, table_names
from gaugeyard.store.wide import WideStore

TableName = tuple[str | None, str]

_IDENTIFIER_PARAM_PATTERN = re.compile(r"IDENTIFIER\s*\(\s*:(\w+)\s*\)", re.IGNORECASE)
# Maps Spark's unresolved-column errors to the message parameter that holds the column name.
_MISSING_COLUMN_ERRORS = {
    "UNRESOLVED_COLUMN": "objectName",
    "UNRESOLVED_USING_COLUMN_FOR_JOIN": "colName",
}


def run_sql(
    store: WideStore,
    db: str | None,
    statement: str,
    args: Mapping[str, object] | None = None,
    expects: Mapping[str, Sequence[str]] | None = None,
    days: tuple[date, date] = (date.min, date.max),
    now: datetime | None = None,
) -> DataFrame:
    """Run a query, SHOW DATABASES, SHOW TABLES or DESCRIBE statement and return the result.

    Tables are referenced as ``db.table``; unqualified names resolve against ``db``. Names are
    case-sensitive and timestamps are in UTC. ``args`` binds values to ``:name`` parameter markers.
    A missing table is treated as empty, with the columns the query references. ``expects`` maps
    table names to columns that default to '' until an ingested point adds them to the schema.
    Rows outside ``days`` or expired as of ``now`` are excluded. Day and hash partitions are pruned
    using the predicates on ``ts`` and key tags.
    """
    session = _create_isolated_session(store.spark)
    args = dict(args or {})
    session_store = type(store)(session, store.location)
    parsed_plan = _get_sql_parser(session).parsePlan(statement)
    if catalog_result := _run_catalog_statement(session_store, db, parsed_plan):
        return create_local_df(store.spark, *catalog_result)

    # Reject non-query statements here, because Spark executes them eagerly during planning.
    _get_sql_parser(session).parseQuery(statement)
    query, views = _rewrite_table_references(session, statement, parsed_plan, db, args)
    wide_tables = {
        view: session_store.tables[name]
        for view, name in views.items()
        if name in session_store.tables
    }
    existing_tables = set(table_names(session_store))

    def register_view(view: str, df: DataFrame) -> None:
        _create_view(view, df, (expects or {}).get(views[view][1], ()))

    for view, name in views.items():
        if view in wide_tables:
            register_view(
                view,
                session_store.named(
                    wide_tables[view],
                    pruning.stand_in(session, wide_tables[view], view),
                ),
            )
        elif name in existing_tables:
            register_view(view, read_declared(session_store, *name))
    missing_views = [
        view for view, name in views.items() if name not in existing_tables
    ]
    predicates = defaultdict(list)
    for view, predicate in pruning.scan_conditions(
        _resolve_missing_columns(session_store, query, args, missing_views)
    ):
        predicates[view].append(predicate)

    segments = session_store.segments_between(*days)
    for view, table in wide_tables.items():
        scan_segments = pruning.on_needed_days(
            session_store.segments_of([table], segments), predicates[view]
        )
        bucket_filter = pruning.in_needed_buckets(table, predicates[view])
        register_view(
            view,
            session_store.named(
                table,
                session_store.scan_table(table, scan_segments, now).where(
                    bucket_filter
                ),
            ),
        )
    result_df = session.sql(query, args=args)
    # A union uses the session of its left side, so this moves the plan back to the caller's session.
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in result_df.schema
    )
    return store.spark.range(0).select(*columns).limit(0).union(result_df)


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier from one or more name parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration and its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


def _get_sql_parser(session: SparkSession) -> JavaObject:
    return session._jsparkSession.sessionState().sqlParser()


def _run_catalog_statement(
    store: WideStore, db: str | None, parsed_plan: JavaObject
) -> tuple[Iterable[tuple], str] | None:
    """Return the result rows and schema of a supported catalog statement, or None otherwise."""

    def matches_pattern(name: str) -> bool:
        pattern = (
            parsed_plan.pattern().get() if parsed_plan.pattern().isDefined() else "*"
        )
        alternatives = (
            ".*".join(map(re.escape, part.split("*"))) for part in pattern.split("|")
        )
        return bool(re.fullmatch("|".join(alternatives), name, re.DOTALL))

    node_type = parsed_plan.nodeName()
    names = table_names(store)
    if node_type.startswith("ShowNamespaces"):
        return (
            sorted({name[:1] for name in names if matches_pattern(name[0])}),
            "namespace string",
        )
    if node_type == "ShowTables":
        if parsed_plan.namespace().nodeName() == "UnresolvedNamespace":
            (db,) = items(parsed_plan.namespace().multipartIdentifier())
        matching_tables = [
            name for name in names if db in (None, name[0]) and matches_pattern(name[1])
        ]
        return matching_tables, "namespace string, tableName string"
    if node_type == "DescribeRelation":
        name = _qualify_table_name(
            db, items(parsed_plan.relation().multipartIdentifier())
        )
        columns = get_table_columns(store, *name) if name in names else []
        return [column[:2] for column in columns], "col_name string, data_type string"
    return None


def _qualify_table_name(db: str | None, parts: list[str]) -> TableName:
    if len(parts) > 2:
        raise ValueError(
            f"{'.'.join(parts)} is not db.table; put names with dots in backticks"
        )
    return (db, *parts)[-2:]


def _rewrite_table_references(
    session: SparkSession,
    statement: str,
    parsed_plan: JavaObject,
    db: str | None,
    args: dict,
) -> tuple[str, dict[str, TableName]]:
    """Return the statement rewritten to use single-part view names, and a view-to-table mapping."""
    views, edits, parent_type = {}, {}, None
    for node in plan_nodes(parsed_plan):
        node_type = node.nodeName()
        if node_type in ("UnresolvedRelation", "PlanWithUnresolvedIdentifier"):
            start = node.origin().startIndex().get()
            end = node.origin().stopIndex().get() + 1
            if node_type == "UnresolvedRelation":
                parts = items(node.multipartIdentifier())
            elif param_match := _IDENTIFIER_PARAM_PATTERN.fullmatch(
                statement, start, end
            ):
                parts = items(
                    _get_sql_parser(session).parseMultipartIdentifier(
                        args[param_match[1]]
                    )
                )
            else:
                raise ValueError(
                    f"name a table outright or by one marker: {statement[start:end]}"
                )
            view = parts[0] if len(parts) == 1 else quote_identifier(*parts)
            views[view] = _qualify_table_name(db, parts)
            if len(parts) > 1:
                alias = (
                    ""
                    if parent_type in (None, "SubqueryAlias")
                    else f" AS {quote_identifier(parts[1])}"
                )
                edits[start, end] = quote_identifier(view) + alias
        parent_type = node_type
    for (start, end), replacement in sorted(edits.items(), reverse=True):
        statement = statement[:start] + replacement + statement[end:]
    return statement, views


def _resolve_missing_columns(
    store: WideStore, query: str, args: dict, missing_views: list[str]
) -> DataFrame:
    """Analyze the query, adding unresolved columns to the views of missing tables until it resolves."""
    empty_df = store.scan_wide(0, []).select(*store.value_columns)
    columns = []
    while True:
        for view in missing_views:
            _create_view(view, empty_df, columns)
        try:
            return store.spark.sql(query, args=args)
        except AnalysisException as error:
            message_param = _MISSING_COLUMN_ERRORS.get(
                (error.getCondition() or "").split(".")[0]
            )
            if not missing_views or not message_param:
                raise
            name = error.getMessageParameters()[message_param]
            column = items(_get_sql_parser(store.spark).parseMultipartIdentifier(name))[
                -1
            ]
            if column in columns:
                raise
            columns.append(column)


def _create_view(view: str, df: DataFrame, expected_cols: Iterable[str]) -> None:
    missing_cols = (
        lit("").alias(name) for name in expected_cols if name not in df.columns
    )
    df.select("*", *missing_cols).createOrReplaceTempView(quote_identifier(view))
