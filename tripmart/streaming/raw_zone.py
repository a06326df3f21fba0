"""Raw-zone change handling with Structured Streaming.

Raw object versions arrive as rows (object_path, generation, landed_at, content)
in a folder of Parquet files.  ``land_versions`` writes each version to its raw
path unless the path already holds a larger generation, keeps the newest readable
version beside it where that is another one, and records what it landed in the
landing log.  The landing log is itself an append-only table, so
``compact_touched`` reads it as a second stream and recompacts exactly the
months its new rows touch, and ``refresh_report`` keeps the revenue report in
step by recomputing only the report months those periods feed.

Every batch writes under its batch id with overwrite, so a replayed batch
rewrites the same output, and the checkpoints record which files each stream has
seen, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import TRIP_FEEDS
from tripmart.functions.measures import exact_partial_sum, from_partial, sum_of_partials
from tripmart.operators import align, raw, report
from tripmart.operators.broadcast import keep_keys
from tripmart.plans import compaction
from tripmart.sources import curated
from tripmart.plans.ingest import LANDING_LOG, landing_log
from tripmart.sinks.files import BLOB_BATCH_ROWS, arrow_batch_rows, land_once
from tripmart.sources.raw_files import judge_files

RAW_OBJECT_SCHEMA = T.StructType([
    T.StructField("generation", T.LongType()),
    T.StructField("object_path", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

READABLE = "_readable"  # below the raw root: newest readable versions of paths whose newest version is not

STATUS_KEYS = ["feed", "src_year", "src_month"]


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _land_newer(versions: DataFrame, batch_id: int, root: str) -> None:
    """Land the newest of ``versions`` per path that is newer than what earlier batches left below ``root``.

    The batch's own log entries are not looked at, so running it again lands and logs the same versions.
    """
    spark = versions.sparkSession
    newest = versions.groupBy("object_path").agg(F.max("generation").alias("generation"))
    held = landing_log(spark, root, f"batch={batch_id:010d}").select("object_path", F.col("generation").alias("held"))
    fresh = (newest.join(held, "object_path", "left")
             .where(F.col("held").isNull() | (F.col("generation") > F.col("held"))).drop("held").checkpoint())
    chosen = keep_keys(versions, fresh, ["object_path", "generation"]).select("object_path", "generation", "content")
    status = land_once(spark, chosen.select("object_path", "content"), root,
                       f"{root}/_landing_status/batch={batch_id}.{uuid.uuid4().hex[:8]}")
    logged = status.select(F.col("path").alias("object_path"), "bytes", "sha256").join(
        chosen.select("object_path", "generation"), "object_path")
    (logged.select("object_path", "generation", "bytes", "sha256", F.current_timestamp().alias("logged_at"))
     .write.mode("overwrite").parquet(f"{root}/{LANDING_LOG}/batch={batch_id:010d}"))


def _readable_behind_unreadable(batch: DataFrame, batch_id: int, root: str) -> DataFrame | None:
    """Readable versions (object_path, generation, content) of paths whose newest version cannot be read.

    They come from the batch and from the file that the batch is about to replace. Paths with a readable newest
    version, nearly all as a rule, cost one look at that version.
    """
    spark = batch.sparkSession
    held = landing_log(spark, root, f"batch={batch_id:010d}").select("object_path", F.col("generation").alias("held"))
    newest = (batch.groupBy("object_path").agg(F.max("generation").alias("generation")).join(held, "object_path", "left")
              .withColumn("late", F.coalesce(F.col("generation") <= F.col("held"), F.lit(False))).checkpoint())
    on_disk = compaction.list_raw(spark, root).join(newest.select("object_path"), "object_path", "left_semi")
    with arrow_batch_rows(spark, BLOB_BATCH_ROWS):
        landed = judge_files(spark, on_disk, root).select("object_path", "format").checkpoint()
        arriving = raw.classify(keep_keys(batch, newest.where("NOT late"), ["object_path", "generation"]))
        broken = arriving.where("format = 'invalid'").select("object_path").unionByName(
            newest.where("late").join(landed.where("format = 'invalid'"), "object_path").select("object_path")).checkpoint()
        if broken.isEmpty():
            return None
        versions = keep_keys(batch, broken, "object_path").select("object_path", "generation", "content")
        replaced = landed.where("format != 'invalid'").join(broken, "object_path", "left_semi").collect()
        if replaced:
            files = spark.read.format("binaryFile").load([f"{root}/{r.object_path}" for r in replaced]).select(
                F.regexp_extract("path", compaction.RAW_PATH_PATTERN, 1).alias("object_path"), "content")
            generation = F.coalesce("held", F.lit(0)).alias("generation")
            versions = versions.unionByName(files.join(newest.select("object_path", generation), "object_path"))
            # The next landing overwrites these files.
            versions = versions.checkpoint()
        readable = raw.classify(versions).where("format != 'invalid'").select("object_path", "generation").checkpoint()
    return keep_keys(versions, readable, ["object_path", "generation"])


def land_batch(batch: DataFrame, batch_id: int, raw_root: str) -> None:
    """Land the newest version of each path, and the newest readable one where that cannot be read.

    A path so has two heads: the file at the path itself, and, while that is unreadable, the newest readable version
    at the same path below ``_readable``. How versions are spread over batches makes no difference to either.
    """
    root = raw_root.rstrip("/")
    readable = _readable_behind_unreadable(batch, batch_id, root)
    if readable is not None:
        _land_newer(readable, batch_id, f"{root}/{READABLE}")
    _land_newer(batch, batch_id, root)


def land_versions(spark: SparkSession, arrivals: str, raw_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Land every version available in ``arrivals`` (Parquet files of raw object rows)."""
    reader = spark.readStream.schema(RAW_OBJECT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(arrivals)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: land_batch(df, bid, raw_root))
             .trigger(availableNow=True).start())
    _await(query)


def landed_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per object path: the generation now held and the size of the file at the path."""
    log = landing_log(spark, raw_root).select("object_path", "generation")
    files = compaction.list_raw(spark, raw_root).select("object_path", F.col("size").alias("bytes"))
    return log.join(files, "object_path", "left")


LOG_SCHEMA = "object_path string, generation bigint, bytes bigint, sha256 string, logged_at timestamp"


def compact_batch(batch: DataFrame, batch_id: int, raw_root: str, curated_root: str, files_per_month: int,
                  report_year: int | None = None, report_dir: str | None = None) -> None:
    """Recompact every (feed, month) the batch of landing-log rows touched.

    Statuses tell of the newest version; where that is unreadable, the rows are those of the newest readable one.
    """
    spark = batch.sparkSession
    touched = raw.with_period(batch.select("object_path").distinct()).select(*STATUS_KEYS).distinct().collect()
    by_year: dict[int, set[tuple[str, int]]] = {}
    for r in touched:
        by_year.setdefault(r.src_year, set()).add((r.feed, r.src_month))
    root = curated_root.rstrip("/")
    for year, pairs in sorted(by_year.items()):
        statuses = compaction.compact(spark, raw_root, curated_root, year, files_per_month=files_per_month,
                                      only=pairs, status_dir=f"{root}/_compaction_status/tmp-{batch_id}-{year}-"
                                      f"{uuid.uuid4().hex[:8]}")
        statuses.write.mode("overwrite").parquet(f"{root}/_compaction_status/batch={batch_id:010d}/year={year}")
        broken = {(r.feed, r.src_month) for r in statuses.where("status = 'invalid'").collect()}
        older = f"{raw_root.rstrip('/')}/{READABLE}"
        if broken and not compaction.list_raw(spark, older, year).isEmpty():
            statuses = statuses.unionByName(compaction.compact(spark, older, curated_root, year, only=broken,
                                                               files_per_month=files_per_month))
        if report_dir is not None and year == report_year:
            months = refresh_partials(spark, curated_root, year, statuses, batch_id)
            refresh_report(spark, curated_root, year, report_dir, months)


def compact_touched(spark: SparkSession, raw_root: str, curated_root: str, checkpoint: str,
                    files_per_month: int = 4, report_year: int | None = None, report_dir: str | None = None) -> None:
    """Recompact the months touched by landing-log rows that arrived since the last run.

    With ``report_dir`` the revenue report of ``report_year`` is kept in step.
    """
    compaction.check_disjoint(f"{raw_root.rstrip('/')}/raw", f"{curated_root.rstrip('/')}/pq")
    logs = f"{raw_root.rstrip('/')}/{{{LANDING_LOG},{READABLE}/{LANDING_LOG}}}"
    stream = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(logs)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: compact_batch(df, bid, raw_root, curated_root, files_per_month,
                                                         report_year, report_dir))
             .trigger(availableNow=True).start())
    _await(query)


def compaction_statuses(spark: SparkSession, curated_root: str) -> DataFrame:
    """The latest status of every period compacted so far."""
    path = f"{curated_root.rstrip('/')}/_compaction_status"
    try:
        all_rows = spark.read.option("basePath", path).parquet(f"{path}/batch=*")
    except Exception:
        return spark.createDataFrame([], "feed string, src_year int, src_month int, format string, "
                                         "status string, row_count bigint")
    latest = all_rows.groupBy(*STATUS_KEYS).agg(
        F.max_by(F.struct("format", "status", "row_count"), F.col("batch")).alias("s"))
    return latest.select(*STATUS_KEYS, "s.format", "s.status", "s.row_count")


PARTIAL_SUMS = [src for _, src in report.REVENUE_SUMS] + [src for _, src in report.TRIP_MEANS]
# Curated trips hold every summed column as double (passenger_count included), so all
# partial sums are in micro-units.
PARTIAL_TYPES = {c: T.DoubleType() for c in PARTIAL_SUMS}


def partial_report(trips: DataFrame) -> DataFrame:
    """Per file period and report key: exact sums and value counts that re-aggregate exactly."""
    keyed = trips.select("src_year", "src_month", *report.report_keys(), *PARTIAL_SUMS)
    aggs = []
    for c in PARTIAL_SUMS:
        aggs += [exact_partial_sum(c, trips.schema[c].dataType).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    return keyed.groupBy("src_year", "src_month", *report.REPORT_KEYS).agg(*aggs)


def report_from_partials(partials: DataFrame, types: dict) -> DataFrame:
    """Report rows from period partials: sums of sums, means as summed sums over summed counts.

    ``types`` maps each summed trip column to its type, which decides its exact form.
    """
    aggs = [from_partial(sum_of_partials(f"s_{src}"), types[src]).alias(name) for name, src in report.REVENUE_SUMS]
    aggs += [from_partial(F.try_divide(sum_of_partials(f"s_{src}").cast("double"), F.sum(f"n_{src}")), types[src]).alias(name)
             for name, src in report.TRIP_MEANS]
    return partials.groupBy(*report.REPORT_KEYS).agg(*aggs)


PERIOD_KEYS = [align.SERVICE_TYPE, "src_year", "src_month"]


def refresh_partials(spark: SparkSession, curated_root: str, year: int, statuses: DataFrame,
                     batch_id: int = 0) -> DataFrame | None:
    """Replace the report partials of the periods just compacted successfully.

    The partials table is small (one row per period and report key) and kept in
    versions ``v=<batch_id>``.  Returns the report months whose rows may have changed.
    """
    from tripmart.streaming.results import latest_version
    ok = [(r.feed, r.src_month) for r in statuses.where(F.col("status") == "ok").collect()]
    if not ok:
        return None
    root = curated_root.rstrip("/")
    parts_dir = f"{root}/_report_partials"
    touched = spark.createDataFrame([(f, year, m) for f, m in ok], "service_type string, src_year int, src_month int")
    fresh = []
    for feed in TRIP_FEEDS:
        months = sorted(m for f, m in ok if f == feed.name)
        if months:
            rows = curated.read_year(spark, f"{root}/pq/{feed.name}", year).where(F.col("src_month").isin(months))
            fresh.append(partial_report(align.tag_service_type(align.rename_feed_columns(rows, feed), feed.name)))
    new = fresh[0] if len(fresh) == 1 else fresh[0].unionByName(fresh[1])
    prev = latest_version(parts_dir, before=batch_id)
    old = spark.read.parquet(prev) if prev else None
    merged = new if old is None else old.join(touched, PERIOD_KEYS, "left_anti").unionByName(new)
    merged.write.mode("overwrite").parquet(f"{parts_dir}/v={batch_id:010d}")
    months = new.select("revenue_month")
    if old is not None:
        months = months.unionByName(old.join(touched, PERIOD_KEYS, "left_semi").select("revenue_month"))
    return months.distinct()


def month_key(month: Column) -> Column:
    """Folder key of a report month: ``yyyy-MM``, or ``none`` for a NULL month."""
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit("none"))


def refresh_report(spark: SparkSession, curated_root: str, year: int, report_dir: str,
                   months: DataFrame | None) -> None:
    """Rewrite only the report months in ``months``, from the current partials.

    The report is stored in one folder per month (``month_key=yyyy-MM``); dynamic
    overwrite replaces exactly the recomputed months and leaves every other month's
    files alone.  A recomputed month left without rows is replaced by an empty file.
    """
    from tripmart.streaming.results import latest_version
    if months is None:
        return
    current = latest_version(f"{curated_root.rstrip('/')}/_report_partials")
    partials = spark.read.parquet(current).where(F.col("src_year") == year)
    affected = partials.join(months, partials["revenue_month"].eqNullSafe(months["revenue_month"]), "left_semi")
    rows = report_from_partials(affected, PARTIAL_TYPES).select(*report.REPORT_COLUMNS).checkpoint()
    keys = {r[0] for r in months.select(month_key(F.col("revenue_month"))).distinct().collect()}
    kept = {r[0] for r in rows.select(month_key(F.col("revenue_month"))).distinct().collect()}
    (rows.withColumn("month_key", month_key(F.col("revenue_month"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month_key").parquet(report_dir))
    for key in sorted(keys - kept):
        folder = f"{report_dir.rstrip('/')}/month_key={key}"
        spark.createDataFrame([], report_schema()).coalesce(1).write.mode("overwrite").parquet(folder)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The maintained report: every month folder read back with the report's columns."""
    try:
        return spark.read.parquet(report_dir).select(*report.REPORT_COLUMNS)
    except Exception:
        return spark.createDataFrame([], report_schema())


def report_schema() -> str:
    cols = ["revenue_zone int", "revenue_month timestamp_ntz", "service_type string"]
    cols += [f"{c} double" for c in report.REPORT_COLUMNS[3:]]
    return ", ".join(cols)
