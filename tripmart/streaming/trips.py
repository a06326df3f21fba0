"""Streaming trip counts and the streaming monthly revenue report.

Both trip tables are read as append-only file streams.  The aggregates live in
Spark's state store, checkpointed with the query, so a restart resumes from the
last committed batch without counting a row twice.  No watermark is set: the
report keeps pickups from any month, as the batch report does, and its state is
bounded by the number of (zone, month, feed) keys, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.feeds import TRIP_FEEDS, TRIP_TABLES
from tripmart.operators import align, report
from tripmart.streaming.results import read_result, upsert_version

COUNT_KEYS = [align.SERVICE_TYPE, "src_year"]


def trip_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of trip rows: every Parquet file in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def unified_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], schemas: dict[str, StructType],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds' streams aligned into one stream of unified trips.

    ``sources`` maps a feed to (folder, file glob) and ``schemas`` to its row schema.
    """
    frames = {name: trip_stream(spark, folder, glob, schemas[name], max_files_per_trigger)
              for name, (folder, glob) in sources.items()}
    return align.unify(frames, TRIP_FEEDS)


def _start(agg: DataFrame, keys: list[str], checkpoint: str, result_dir: str, name: str,
           every: str | None = None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: upsert_version(df, batch_id, result_dir, keys)))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _run(agg: DataFrame, keys: list[str], checkpoint: str, result_dir: str, name: str) -> None:
    query = _start(agg, keys, checkpoint, result_dir, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_trip_counts(spark: SparkSession, trips: DataFrame, checkpoint: str, result_dir: str) -> DataFrame:
    """Process the trips available now into running counts per feed and file year."""
    agg = trips.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("trip_count"))
    _run(agg, COUNT_KEYS, checkpoint, result_dir, f"trip_counts_{abs(hash(result_dir)) % 10**8}")
    return read_result(spark, result_dir, "service_type string, src_year int, trip_count bigint")


def run_revenue_report(spark: SparkSession, trips: DataFrame, year: int, checkpoint: str,
                       result_dir: str) -> DataFrame:
    """Process the trips of files of ``year`` available now into the monthly revenue report."""
    agg = report.monthly_revenue(trips.where(F.col("src_year") == year))
    _run(agg, report.REPORT_KEYS, checkpoint, result_dir, f"revenue_{abs(hash(result_dir)) % 10**8}")
    return read_result(spark, result_dir)


def start_revenue_report(trips: DataFrame, year: int, checkpoint: str, result_dir: str,
                         every: str = "1 minute") -> StreamingQuery:
    """Keep the revenue report of files of ``year`` current, one micro-batch every ``every``.

    Returns the running query; read the current report with ``read_result(result_dir)``.
    """
    agg = report.monthly_revenue(trips.where(F.col("src_year") == year))
    return _start(agg, report.REPORT_KEYS, checkpoint, result_dir, f"revenue_live_{abs(hash(result_dir)) % 10**8}",
                  every)


def start_trip_counts(trips: DataFrame, checkpoint: str, result_dir: str, every: str = "1 minute") -> StreamingQuery:
    """Keep the per-feed, per-year trip counts current, one micro-batch every ``every``."""
    agg = trips.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("trip_count"))
    return _start(agg, COUNT_KEYS, checkpoint, result_dir, f"counts_live_{abs(hash(result_dir)) % 10**8}", every)


def table_sources(root: str) -> dict[str, tuple[str, str]]:
    """Stream sources for the trip tables of a folder: (table, all its files) per feed.

    A table may be one file or a folder of part files.  The braces make its name a pattern, as Spark streams from a
    plain path only if that is a folder.
    """
    return {name: (f"{root.rstrip('/')}/{{{table}.parquet}}", "*") for name, table in TRIP_TABLES.items()}


def table_schemas(spark: SparkSession, root: str) -> dict[str, StructType]:
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").schema
            for name, table in TRIP_TABLES.items()}
