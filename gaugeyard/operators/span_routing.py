"""Route spans to tables by configured rules, and select each table's tags and fields."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_concat,
    map_contains_key,
    map_from_arrays,
    struct,
    transform,
    when,
)

from gaugeyard.functions.columns import coalesce_empty
from gaugeyard.operators.bounded import collect_metadata, create_lookup_df

# Key scopes that map to a span column. All others must be ATTRIBUTE_SCOPE plus an attribute key.
COLUMN_SCOPES = {
    "name": "name",
    "kind": "kind",
    "parent_span_id": "parent_span_id",
    "status_code": "status_code",
    "context.trace_id": "trace_id",
    "context.span_id": "span_id",
}
ATTRIBUTE_SCOPE = "attributes."

# Tags present in every span table, populated from the span's own columns.
ID_TAGS = ("trace_id", "span_id")


def _require_unique(names: Iterable[str], description: str) -> None:
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"the {description} repeat {duplicates}")


@dataclass(frozen=True)
class Target:
    """A target table for spans and the attribute keys it stores as tags and fields."""

    table: str
    dimensions: tuple[str, ...] = ()
    fields: tuple[str, ...] = ()

    def __post_init__(self):
        _require_unique(self.dimensions, f"dimensions of table {self.table!r}")
        _require_unique(self.fields, f"fields of table {self.table!r}")

    @property
    def tag_keys(self) -> list[str]:
        """Attribute keys stored as tags."""
        return [key for key in self.dimensions if key not in ID_TAGS]

    @property
    def field_keys(self) -> list[str]:
        """Attribute keys stored as fields, excluding any already stored as tags."""
        return [key for key in self.fields if key not in (*ID_TAGS, *self.dimensions)]


@dataclass(frozen=True)
class SpanRules:
    """Routing rules: what to match on (``key_scope``), a target per route key, and a fallback."""

    key_scope: str
    routes: tuple[tuple[str, Target], ...] = ()
    fallback: Target = Target("spans", ("service.name", "trace_id"))

    def __post_init__(self):
        if self.key_scope not in COLUMN_SCOPES and not self.key_scope.startswith(
            ATTRIBUTE_SCOPE
        ):
            valid_scopes = ", ".join([*COLUMN_SCOPES, f"{ATTRIBUTE_SCOPE}<key>"])
            raise ValueError(
                f"unknown key scope {self.key_scope!r}; use one of {valid_scopes}"
            )
        _require_unique(
            (key for key, _ in self.routes), f"keys of scope {self.key_scope!r}"
        )

    @property
    def route_key(self) -> Column:
        """The span's string value to match against the route keys, or '' if missing."""
        if self.key_scope in COLUMN_SCOPES:
            return coalesce_empty(COLUMN_SCOPES[self.key_scope])
        return coalesce_empty(
            col("attributes")[self.key_scope.removeprefix(ATTRIBUTE_SCOPE)]
        )


def read_rules(rules_df: DataFrame) -> dict[str, SpanRules]:
    """Parse a rules table into one validated routing configuration per key scope."""
    routes_by_scope = defaultdict(list)
    for rule in collect_metadata(rules_df, "span rules"):
        attribute_keys = tuple(rule.span_dimensions or ()), tuple(
            rule.span_fields or ()
        )
        routes_by_scope[rule.key_scope].append(
            (rule.route_key, Target(rule.target_table, *attribute_keys))
        )
    return {
        scope: SpanRules(scope, tuple(routes))
        for scope, routes in routes_by_scope.items()
    }


def get_rules_for_scope(rules_df: DataFrame, key_scope: str) -> SpanRules:
    """Return the rules for ``key_scope``. If it has none, all spans route to the fallback table."""
    return read_rules(rules_df).get(key_scope) or SpanRules(key_scope)


def route_spans(spans_df: DataFrame, rules: SpanRules) -> DataFrame:
    """Add each span's ``route_key``, ``target_table`` and that table's ``tags`` and ``fields``.

    Values come from the span attributes, falling back to the resource's only if the key is absent.
    """
    routes_df = create_lookup_df(
        spans_df.sparkSession,
        (
            (key, target.table, target.tag_keys, target.field_keys)
            for key, target in rules.routes
        ),
        "route_key string, target_table string, tag_keys array<string>, field_keys array<string>",
    )

    def get_attribute(key: Column) -> Column:
        span_attrs = col("attributes")
        resource_attrs = col("resource_attrs")
        return coalesce_empty(
            when(map_contains_key(span_attrs, key), span_attrs[key]).otherwise(
                resource_attrs[key]
            )
        )

    def select_attributes(keys_column: str, fallback_keys: list[str]) -> Column:
        selected_keys = coalesce(keys_column, lit(fallback_keys))
        return map_from_arrays(selected_keys, transform(selected_keys, get_attribute))

    id_tags = map_from_arrays(lit(list(ID_TAGS)), array(*ID_TAGS))
    routed_df = spans_df.withColumn("route_key", rules.route_key).join(
        routes_df, "route_key", "left"
    )
    return routed_df.select(
        *spans_df.columns,
        "route_key",
        coalesce("target_table", lit(rules.fallback.table)).alias("target_table"),
        map_concat(
            id_tags, select_attributes("tag_keys", rules.fallback.tag_keys)
        ).alias("tags"),
        select_attributes("field_keys", rules.fallback.field_keys).alias("fields"),
    )


def compare_routings(
    spans_df: DataFrame, configurations: Iterable[SpanRules]
) -> DataFrame:
    """Count the rows and distinct route keys each table would receive under each configuration.

    One pass counts spans per key for all configurations; only the counts are joined to the rules.
    """
    configurations = list(configurations)
    key_structs = (
        struct(lit(c.key_scope), c.route_key, lit(c.fallback.table))
        for c in configurations
    )
    route_keys = array(*key_structs).cast(
        "array<struct<key_scope string, route_key string, fallback string>>"
    )
    routes_df = create_lookup_df(
        spans_df.sparkSession,
        (
            (c.key_scope, key, target.table)
            for c in configurations
            for key, target in c.routes
        ),
        "key_scope string, route_key string, ruled string",
    )
    key_counts_df = (
        spans_df.select(inline(route_keys))
        .groupBy("key_scope", "route_key", "fallback")
        .count()
    )
    return (
        key_counts_df.join(routes_df, ["key_scope", "route_key"], "left")
        .groupBy(
            "key_scope",
            coalesce("ruled", "fallback").alias("target_table"),
            col("ruled").isNotNull().alias("by_rule"),
        )
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_keys"))
    )
