"""Readers for the Parquet inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeyard.operators.skew import repartition_small_scan
from gaugeyard.sources import schemas
from gaugeyard.sources.schemas import VALUES_ONLY, RequestProjection, request_schema


def read_requests(
    spark: SparkSession, path: str, projection: RequestProjection = VALUES_ONLY
) -> DataFrame:
    """Read decoded metric requests, one row per pushed batch."""
    return repartition_small_scan(
        spark.read.schema(request_schema(projection)).parquet(path)
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read metric requests as raw JSON payloads, one row per pushed batch."""
    return repartition_small_scan(spark.read.schema(schemas.PAYLOADS).parquet(path))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump of metric tables in long format: db, metric, ts, val, tags and fields."""
    points = spark.read.schema(schemas.STORED_POINTS).parquet(path)
    return points.withColumnRenamed("field_values", "fields")


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def requests(self, projection: RequestProjection = VALUES_ONLY) -> DataFrame:
        return read_requests(self.spark, self.path("metric_requests"), projection)

    def payloads(self) -> DataFrame:
        return read_payloads(self.spark, self.path("metric_payloads"))

    def corrections(self) -> DataFrame:
        return repartition_small_scan(
            self.table("payload_corrections", schemas.CORRECTIONS)
        )

    def stored_points(self) -> DataFrame:
        return read_points(self.spark, self.path("stored_points"))

    def store_tables(self) -> DataFrame:
        return self.table("store_tables", schemas.STORE_TABLES)

    def spans(self) -> DataFrame:
        return self.table("trace_spans", schemas.SPANS)

    def span_rules(self) -> DataFrame:
        return self.table("span_rules", schemas.SPAN_RULES)

    def readings(self) -> DataFrame:
        return self.table("sensor_readings", schemas.READINGS)

    def lookups(self) -> DataFrame:
        return self.table("reading_lookups", schemas.LOOKUPS)

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
