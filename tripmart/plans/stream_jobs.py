"""Streaming jobs over the trip tables of a folder, run until the available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import scratch_dir
from tripmart.streaming import trips

REPORT_YEAR = 2024


def streaming_trip_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    base = work or scratch_dir(spark, "stream-counts")
    stream = trips.unified_stream(spark, trips.table_sources(root), trips.table_schemas(spark, root))
    return trips.run_trip_counts(spark, stream, f"{base}/checkpoint", f"{base}/result")


def streaming_revenue_report(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                             work: str | None = None) -> DataFrame:
    base = work or scratch_dir(spark, "stream-report")
    stream = trips.unified_stream(spark, trips.table_sources(root), trips.table_schemas(spark, root))
    return trips.run_revenue_report(spark, stream, year, f"{base}/checkpoint", f"{base}/result")
