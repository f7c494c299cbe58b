"""Export spans to one wide table per configured target."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugeyard.operators.bounded import collect_metadata
from gaugeyard.operators.inference import FIELD, TAG
from gaugeyard.operators.span_routing import ID_TAGS, SpanRules, Target, route_spans
from gaugeyard.store.catalog import ColumnInfo, TableInfo, TableOptions
from gaugeyard.store.group import LoadId
from gaugeyard.store.wide import WideStore

SPAN_DATABASE = "traces"


class SpanStore(WideStore):
    """Wide span tables in a single database, with ``ts`` and a string column per tag and field."""

    value_columns = ("ts",)
    hidden_columns = ()

    def spans(self) -> DataFrame:
        """Return all spans in long format: ``target_table``, ``ts``, ``tags`` and ``fields``."""
        return self.points().select(
            col("metric").alias("target_table"), "ts", "tags", "fields"
        )


def export_spans(
    store: SpanStore,
    spans: DataFrame,
    rules: SpanRules,
    options: TableOptions = TableOptions(),
    load: LoadId | None = None,
) -> dict[str, int]:
    """Append each span to the table selected by the routing rules; return row counts per table.

    Tables are hash-partitioned by trace id, so that a trace can be read from one partition.
    A ``load`` that has already been applied is skipped.
    """
    if store.applied(load):
        return {}
    routed = route_spans(spans, rules)
    row_counts = dict(
        collect_metadata(routed.groupBy("target_table").count(), "span tables")
    )
    points = routed.withColumns(
        {"db": lit(SPAN_DATABASE), "metric": col("target_table")}
    )
    with store.transaction(load):
        for target in (rules.fallback, *(target for _, target in rules.routes)):
            _declare_span_table(store, target, options)
        store.write_points(
            points, {(SPAN_DATABASE, table): n for table, n in row_counts.items()}
        )
    return row_counts


def _declare_span_table(
    store: SpanStore, target: Target, options: TableOptions
) -> None:
    table = store.create_table(
        TableInfo.new(SPAN_DATABASE, target.table, ["trace_id"], options)
    )
    for role, keys in ((TAG, [*ID_TAGS, *target.tag_keys]), (FIELD, target.field_keys)):
        for key in keys:
            table.add_column(key, ColumnInfo(role))
