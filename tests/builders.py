"""Helpers for building input rows in tests. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeyard.sources import schemas

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
REQUEST_SCHEMA = schemas.request_schema(schemas.ALL_FIELDS)

_VALUE_TYPE_NAMES = {
    str: "string",
    bool: "bool",
    int: "int",
    float: "double",
    bytes: "bytes",
}


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def nanos(minutes: int) -> int:
    return int(at(minutes).timestamp()) * 10**9


def build_attributes(pairs) -> list[dict]:
    """Build typed attributes from a dict or list of pairs. Values that are dicts pass through."""
    return [
        {
            "key": key,
            "value": (
                {f"{_VALUE_TYPE_NAMES[type(v)]}_value": v}
                if type(v) in _VALUE_TYPE_NAMES
                else v
            ),
        }
        for key, v in (pairs.items() if isinstance(pairs, dict) else pairs)
    ]


def point(value: float | int, tags=(), minute: int | None = None) -> dict:
    value_field = "as_int" if isinstance(value, int) else "as_double"
    time_nanos = None if minute is None else nanos(minute)
    return {
        value_field: value,
        "attributes": build_attributes(tags),
        "time_unix_nano": time_nanos,
    }


def build_gauge(name: str, *points: dict, fields=()) -> dict:
    return {
        "name": name,
        "metadata": build_attributes(fields),
        "gauge": {"data_points": list(points)},
    }


def build_resource_metrics(*metrics: dict, service: str = "shop", **tags: str) -> dict:
    return {
        "resource": {"attributes": build_attributes({"service.name": service, **tags})},
        "scope_metrics": [{"metrics": list(metrics)}],
    }


def build_request(request_id: int, *entries: dict, minute: float = 0) -> dict:
    return {
        "request_id": request_id,
        "received_at": at(minute),
        "resource_metrics": list(entries),
    }


def build_json_payload(
    point_overrides: dict | None = None, value: object = None, **metric: object
) -> str:
    """Build a JSON body for service 'shop' containing one gauge point with the attribute 'k'."""
    data_point = {"asDouble": 1.5, "attributes": [{"key": "k", "value": value}]} | (
        point_overrides or {}
    )
    resource = {
        "attributes": [{"key": "service.name", "value": {"stringValue": "shop"}}]
    }
    metrics = [{"name": "m", "gauge": {"dataPoints": [data_point]}} | metric]
    entry = {"resource": resource, "scopeMetrics": [{"metrics": metrics}]}
    return json.dumps({"resourceMetrics": [entry]})


def stored(
    minute: float, val: float | None, metric: str = "m", db: str = "d", **tags: str
) -> dict:
    return {"db": db, "metric": metric, "ts": at(minute), "val": val, "tags": tags}


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_dataframe(rows: list[dict] | list[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        create_arrow_table(records, schema), schema
    )


def requests(*rows: dict) -> DataFrame:
    return create_dataframe(list(rows), REQUEST_SCHEMA)


def points(*rows: dict) -> DataFrame:
    return create_dataframe(list(rows), schemas.STORED_POINTS).withColumnRenamed(
        "field_values", "fields"
    )


def write_parquet(path: Path, rows: list[dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def list_parquet_files(location: str) -> set[Path]:
    """List all Parquet files under a local path, including those no table references."""
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))
