"""Jobs over the versioned raw zone (``raw_objects``: generation, object_path,
source_url, landed_at, content) and the curated zone built from it.

Jobs that write files take their folders below the session's checkpoint root, a
folder every executor can reach, and create a new one per run.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_FEEDS, TRIP_TABLES, feed_by_name
from tripmart.operators import align, raw, report
from tripmart.operators.broadcast import keep_keys
from tripmart.operators.quality import expected_periods
from tripmart.plans import compaction, journal
from tripmart.session import checkpoint_root, read_table, scratch_dir
from tripmart.sinks.curated import write_months
from tripmart.sinks.files import BLOB_BATCH_ROWS, arrow_batch_rows, land_once
from tripmart.sinks.tables import fresh_namespace, publish, read_published, replace_by_merge
from tripmart.sources.csv_text import read_csv_objects
from tripmart.sources.parquet_files import read_parquet_groups
from tripmart.sources.raw_files import judge_files

log = logging.getLogger(__name__)

REPORT_YEAR = 2024


def raw_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_objects")


def format_period_names(spark: SparkSession, root: str) -> DataFrame:
    return raw.period_names(raw_objects(spark, root))


def latest_object_versions(spark: SparkSession, root: str) -> DataFrame:
    return raw.latest_versions(raw_objects(spark, root))


def classified_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object version judged by its bytes (content dropped)."""
    objs = raw_objects(spark, root).select("generation", "object_path", "landed_at", "content",
                                           F.length("content").cast("bigint").alias("bytes"))
    return raw.classify(objs, TRIP_FEEDS)


def classify_raw_files(spark: SparkSession, root: str) -> DataFrame:
    return classified_objects(spark, root).select("generation", "object_path", "format", "row_count")


def quarantine_unreadable_objects(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Invalid object versions with their reason, their bytes copied to a quarantine folder.

    Each version is copied to ``<quarantine>/<generation>/<object_path>``; the raw
    zone is not touched.
    """
    bad = classified_objects(spark, root).where(F.col("format") == "invalid").select(
        "generation", "object_path", "reason", "bytes")
    target = quarantine_root or scratch_dir(spark, "quarantine")
    blobs = keep_keys(raw_objects(spark, root), bad.select("generation"), "generation").select(
        F.concat_ws("/", F.col("generation").cast("string"), F.col("object_path")).alias("qpath"), "content")
    land_once(spark, blobs, target, f"{target}/_status", path_col="qpath")
    return bad


def _period_status(spark: SparkSession, classified: DataFrame, start: str, end: str) -> DataFrame:
    grid = expected_periods(spark, [f.name for f in TRIP_FEEDS], start, end).withColumnRenamed(
        align.SERVICE_TYPE, "feed")
    judged = raw.with_period(classified).select("feed", "src_year", "src_month", "format", "row_count", "reason")
    j = grid.join(judged, ["feed", "src_year", "src_month"], "left")
    status = (F.when(F.col("format").isNull(), "missing")
              .when(F.col("format").isin("parquet", "csv"), "ok").otherwise("invalid"))
    return j.select("feed", "src_year", "src_month", status.alias("status"),
                    F.when(status == "ok", F.col("row_count")).alias("row_count"), "reason")


def skip_unreadable_months(spark: SparkSession, root: str, start: str = "2023-01", end: str = "2024-12",
                           on_error: str = "skip") -> DataFrame:
    """Status of every feed-month of the range from its newest raw version.

    Skipped months are logged with their reason; ``on_error='fail'`` raises on the
    first invalid month instead.
    """
    live = raw.live_objects(raw_objects(spark, root)).select("generation", "object_path", "content")
    statuses = _period_status(spark, raw.classify(live, TRIP_FEEDS), start, end).checkpoint()
    for r in statuses.where(F.col("status") != "ok").orderBy("feed", "src_year", "src_month").collect():
        log.warning("skipping %s %04d-%02d: %s (%s)", r.feed, r.src_year, r.src_month, r.status, r.reason or "no file")
        if on_error == "fail" and r.status == "invalid":
            raise compaction.InvalidMonth(f"{r.feed} {r.src_year:04d}-{r.src_month:02d} is invalid")
    return statuses.drop("reason")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return raw.schema_columns(classified_objects(spark, root), ["generation", "object_path"])


def _csv_objects(spark: SparkSession, root: str, feed: str | None) -> DataFrame:
    objs = raw_objects(spark, root)
    csv = classified_objects(spark, root).where(F.col("format") == "csv").select("generation")
    chosen = keep_keys(objs, csv, "generation")
    if feed is not None:
        chosen = chosen.where(raw.path_feed(F.col("object_path")) == feed)
    return chosen


def scan_csv_typed(spark: SparkSession, root: str, feed: str = "yellow") -> DataFrame:
    """Rows of every CSV object of one feed, typed as the feed's curated columns."""
    return read_csv_objects(_csv_objects(spark, root, feed), ["object_path"], feed_by_name(feed).schema)


def convert_csv_to_parquet(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    """Store every CSV object as Parquet, one folder per object version, written once.

    Each feed's CSV rows are written by one job, partitioned by generation, and the
    row counts are read back from the Parquet written.
    """
    target = curated_root or scratch_dir(spark, "curated")
    compaction.check_disjoint(f"{root.rstrip('/')}/raw_objects.parquet", f"{target.rstrip('/')}/converted")
    counts = []
    for feed in TRIP_FEEDS:
        objs = _csv_objects(spark, root, feed.name)
        rows = read_csv_objects(objs, ["generation", "object_path"], feed.schema)
        dest = f"{target.rstrip('/')}/converted/{feed.name}"
        rows.write.mode("errorifexists").partitionBy("generation").parquet(dest)
        back = spark.read.schema(rows.schema).parquet(dest)
        read = back.groupBy("generation").agg(F.count(F.lit(1)).alias("row_count"))
        # Start from the objects, so a CSV with a header and no data lines reports 0.
        counts.append(objs.select("generation", "object_path").join(read, "generation", "left")
                      .select("generation", "object_path", F.coalesce("row_count", F.lit(0)).alias("row_count")))
    return counts[0].unionByName(counts[1]).select(F.col("generation").cast("bigint"), "object_path",
                                                   F.col("row_count").cast("bigint"))


def land_versions(spark: SparkSession, objects: DataFrame, dest_root: str, by_generation: bool = False) -> DataFrame:
    """Land object bytes under ``dest_root`` (below ``<generation>/`` when asked); statuses read back."""
    path = (F.concat_ws("/", F.col("generation").cast("string"), F.col("object_path")) if by_generation
            else F.col("object_path"))
    blobs = objects.select(path.alias("landing_path"), "content")
    return land_once(spark, blobs, dest_root, f"{dest_root.rstrip('/')}/_status/{uuid.uuid4().hex}",
                     path_col="landing_path")


def cast_to_feed_schema(spark: SparkSession, root: str, feed: str = "yellow") -> DataFrame:
    """Rows of every complete Parquet version of one feed under the feed's schema.

    Versions are landed as files, grouped by footer schema, read by one scan per
    group and cast by name ignoring case, so ``airport_fee`` and ``Airport_fee`` are
    one column and a missing column is NULL.
    """
    f = feed_by_name(feed)
    judged = classified_objects(spark, root).where(
        (F.col("format") == "parquet") & (raw.path_feed(F.col("object_path")) == feed))
    chosen = keep_keys(raw_objects(spark, root), judged.select("generation"), "generation")
    dest = scratch_dir(spark, "versions")
    land_versions(spark, chosen, dest, by_generation=True)
    files = [(f"{dest}/{r.generation}/{r.object_path}", tuple((c.name, c.type) for c in r.columns))
             for r in judged.select("generation", "object_path", "columns").collect()]
    rows = read_parquet_groups(spark, files, f.schema)
    return rows.select(F.regexp_extract("source_file", compaction.RAW_PATH_PATTERN, 1).alias("object_path"),
                       *f.schema.names)


def land_raw_files(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land the live version of every object path at ``<raw_root>/<object_path>``.

    Returns object_path, bytes written and the Parquet row count when the bytes form
    a complete Parquet file.  Landing again leaves identical files untouched.
    """
    dest = raw_root or scratch_dir(spark, "raw")
    live = raw.live_objects(raw_objects(spark, root)).select("generation", "object_path", "content")
    statuses = land_versions(spark, live, dest)
    judged = raw.classify(live, TRIP_FEEDS).select(
        "object_path", F.when(F.col("format") == "parquet", F.col("row_count")).alias("row_count"))
    return statuses.select(F.col("path").alias("object_path"), "bytes").join(judged, "object_path", "left")


def land_live(spark: SparkSession, root: str, raw_root: str) -> DataFrame:
    """Land the live version of every object path under ``raw_root``; landing statuses read back."""
    live = raw.live_objects(raw_objects(spark, root)).select("generation", "object_path", "content")
    return land_versions(spark, live, raw_root)


def compact_year_files(spark: SparkSession, root: str, year: int = REPORT_YEAR, work: str | None = None) -> DataFrame:
    """Land the live raw zone, then compact one year of both feeds into curated Parquet."""
    base = work or scratch_dir(spark, "lake")
    land_live(spark, root, f"{base}/lake")
    return compaction.compact(spark, f"{base}/lake", f"{base}/curated", year)


def report_from_curated(spark: SparkSession, curated_root: str, year: int) -> DataFrame:
    """The monthly revenue report of one year of curated files of both feeds."""
    from tripmart.sources import curated
    frames = {}
    for feed in TRIP_FEEDS:
        try:
            frames[feed.name] = curated.read_year(spark, f"{curated_root.rstrip('/')}/pq/{feed.name}", year)
        except FileNotFoundError:
            continue
    if not frames:
        from tripmart.streaming.raw_zone import report_schema
        return spark.createDataFrame([], report_schema())
    return report.monthly_revenue(align.unify(frames, TRIP_FEEDS))


def yearly_report_publish(spark: SparkSession, root: str, year: int = REPORT_YEAR, mode: str = "errorifexists",
                          namespace: str | None = None, table: str | None = None,
                          work: str | None = None) -> DataFrame:
    """Compact a year of the raw zone, report it from the curated files and publish
    it as ``reports_<year>`` (or ``table``); publishing runs only after compaction
    succeeded.  Each month's status is logged."""
    base = work or scratch_dir(spark, "yearly")
    land_live(spark, root, f"{base}/lake")
    statuses = compaction.compact(spark, f"{base}/lake", f"{base}/curated", year)
    for r in statuses.orderBy("feed", "src_month").collect():
        log.info("%s %04d-%02d: %s %s rows=%s", r.feed, r.src_year, r.src_month, r.status, r.format, r.row_count)
    ns = namespace or fresh_namespace(spark, f"{base}/warehouse")
    table = table or f"{ns}.reports_{year:04d}"
    publish(report_from_curated(spark, f"{base}/curated", year), table, mode)
    return spark.table(table)


def publish_lake(spark: SparkSession, lake_root: str, years: list[int] | None = None, mode: str = "ignore",
                 namespace: str | None = None) -> DataFrame:
    """Compact, report and publish every year of the raw files under ``<lake_root>/raw``.

    Curated files go to ``<lake_root>/pq``. Each year becomes the table ``reports_<year>``, published only after its
    compaction; a year without a readable file gets none. A table that exists stays as it is unless ``mode`` is
    'overwrite'. A run on a lake that an earlier one has worked on, to its end or not, compacts only years whose raw
    files have changed since, and replaces only tables of such years. Returns the tables read back, with the year of
    their files as ``report_year``.
    """
    return _lake_reports(spark, lake_root, years, mode, namespace or fresh_namespace(spark, scratch_dir(spark, "warehouse"))).drop("rebuilt")


def refresh_lake(spark: SparkSession, lake_root: str, namespace: str, years: list[int] | None = None) -> DataFrame:
    """Bring the tables that ``publish_lake`` wrote to ``namespace`` up to date after raw files were added or sent again.

    Only years whose raw files changed since their last finished run are compacted and published again. A month whose new
    file cannot be read keeps its earlier rows. A table is replaced only once its new rows are complete. Returns all
    tables read back, with ``report_year`` and whether this run wrote the table (``rebuilt``).
    """
    return _lake_reports(spark, lake_root, years, "overwrite", namespace)


def _lake_reports(spark: SparkSession, lake_root: str, years: list[int] | None, mode: str, ns: str) -> DataFrame:
    from tripmart.streaming.raw_zone import report_schema
    marks = journal.year_fingerprints(compaction.list_raw(spark, lake_root))
    done = journal.finished(spark, lake_root)
    result = spark.createDataFrame([], report_schema()).select(F.lit(0).alias("report_year"), F.lit(False).alias("rebuilt"), "*")
    for year in sorted(marks) if years is None else years:
        mark, table = marks.get(year, ""), f"{ns}.reports_{year:04d}"
        readable = done.get((f"compact {year}", mark))
        if readable is None:
            statuses = compaction.compact(spark, lake_root, lake_root, year).orderBy("feed", "src_month").collect()
            for r in statuses:
                log.info("%s %04d-%02d: %s %s rows=%s", r.feed, r.src_year, r.src_month, r.status, r.format, r.row_count)
            readable = sum(r.status == "ok" for r in statuses)
            journal.finish(spark, lake_root, f"compact {year}", mark, readable)
        else:
            log.info("%04d: unchanged since it was compacted", year)
        exists = spark.catalog.tableExists(table)
        if not readable and not exists:
            log.warning("no report of %04d: it has no readable file", year)
            continue
        due = not exists or (mode != "ignore" and (f"publish {table}", mark) not in done)
        if due:
            fresh = report_from_curated(spark, lake_root, year)
            if exists and mode == "overwrite":
                replace_by_merge(spark, fresh, table)
            else:
                publish(fresh, table, mode)
            journal.finish(spark, lake_root, f"publish {table}", mark, 1)
        result = result.unionByName(spark.table(table).select(F.lit(year).alias("report_year"), F.lit(due).alias("rebuilt"), "*"))
    return result


def restore_readable(spark: SparkSession, history: DataFrame, raw_root: str) -> DataFrame:
    """Put the newest readable version back at every raw path whose file is missing or cannot be read.

    ``history`` holds every version (object_path, generation, content) and stays as it is, so replaced files are kept
    there. Returns one row per such path; those without a readable version have the status 'refetch'. Only the
    versions of these paths are read.
    """
    checkpoint_root(spark)
    with arrow_batch_rows(spark, BLOB_BATCH_ROWS):
        judged = judge_files(spark, compaction.list_raw(spark, raw_root), raw_root)
        intact = judged.where("format != 'invalid'").select("object_path").checkpoint()
        newest = history.groupBy("object_path").agg(F.max("generation").alias("live_generation"))
        broken = newest.join(intact, "object_path", "left_anti").checkpoint()
        versions = keep_keys(history.select("object_path", "generation", "content"), broken.select("object_path"), "object_path")
        readable = raw.classify(versions).where("format != 'invalid'").groupBy("object_path").agg(
            F.max("generation").alias("restored_generation"), F.max_by("row_count", "generation").alias("row_count"))
        status = F.when(F.col("restored_generation").isNull(), "refetch").otherwise("restored")
        outcome = broken.join(readable, "object_path", "left").select(
            "object_path", "live_generation", "restored_generation", status.alias("status"), "row_count").checkpoint()
    chosen = outcome.where("status = 'restored'").select("object_path", F.col("restored_generation").alias("generation"))
    land_versions(spark, keep_keys(history, chosen, ["object_path", "generation"]), raw_root)
    return outcome


def publish_report_table(spark: SparkSession, root: str, year: int = REPORT_YEAR, mode: str = "errorifexists",
                         namespace: str | None = None, format: str | None = None,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Save one year's report as ``reports_<year>`` and return the table read back."""
    from tripmart.plans.trip_jobs import monthly_revenue_report
    ns = namespace or fresh_namespace(spark, f"{scratch_dir(spark, 'warehouse')}")
    table = f"{ns}.reports_{year:04d}"
    publish(monthly_revenue_report(spark, root, year), table, mode, format, options)
    return read_published(spark, table, format, options)


def repartition_even(spark: SparkSession, root: str, year: int = REPORT_YEAR, files_per_month: int = 4) -> DataFrame:
    """Write a year of yellow trips with at most ``files_per_month`` files per month;
    report the files and rows found per month."""
    dest = scratch_dir(spark, "even")
    yellow = read_table(spark, root, TRIP_TABLES["yellow"]).where(F.col("src_year") == year)
    write_months(yellow, dest, files_per_month)
    back = spark.read.parquet(dest).select("src_year", "src_month", F.col("_metadata.file_path").alias("f"))
    return back.groupBy("src_year", "src_month").agg(F.countDistinct("f").alias("file_count"),
                                                     F.count(F.lit(1)).alias("row_count"))
