"""Compact the raw zone into curated Parquet, month by month, reporting every month.

For each feed and month of a year the raw file is judged by its bytes: complete
Parquet, CSV whose header names the feed's required columns, or invalid.  Readable
months are cast to one schema per feed, which later months may widen, and written with one job per feed, at most
``files_per_month`` files each; invalid and missing months are skipped, logged
and reported, and leave any earlier output of that month as it was.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_FEEDS, Feed
from tripmart.functions.periods import raw_object_path
from tripmart.operators import raw
from tripmart.sinks.curated import files_for_bytes, write_empty_month, write_months
from tripmart.sinks.files import BLOB_BATCH_ROWS, arrow_batch_rows
from tripmart.sources import schema_history
from tripmart.sources.csv_text import read_csv_files
from tripmart.sources.raw_files import judge_files
from tripmart.sources.parquet_files import read_parquet_groups, widen_schema
from tripmart.session import scratch_dir

log = logging.getLogger(__name__)

RAW_PATH_PATTERN = r"(raw/[^/]+/[0-9]{4}/[0-9]{2}/[^/]+)$"
STATUS_COLUMNS = ["feed", "src_year", "src_month", "format", "status", "row_count"]

# Header names accepted for a column besides its own (compared ignoring case).
CSV_ALIASES: dict[str, tuple[str, ...]] = {}


class InvalidMonth(RuntimeError):
    """A month could not be read and the job was asked to stop on the first one."""


def _norm_uri(uri: str) -> str:
    u = uri
    for prefix in ("file://", "file:"):
        if u.startswith(prefix):
            u = u[len(prefix):]
            break
    return posixpath.normpath(u)


def check_disjoint(source: str, destination: str) -> None:
    """Refuse a destination that overlaps the source, before anything is written."""
    s, d = _norm_uri(source), _norm_uri(destination)
    if s == d or d.startswith(s + "/") or s.startswith(d + "/"):
        raise ValueError(f"destination {destination} overlaps source {source}")


def list_raw(spark: SparkSession, raw_root: str, year: int | None = None) -> DataFrame:
    """Object path, size and time of change (ns) of every file of the raw zone (or of one year), empty files included.

    Spark's file scans skip zero-byte files, but an empty download is a fact the
    raw zone must report, so the listing comes from the file system itself.
    """
    import pyarrow.fs as pafs

    from tripmart.sinks.files import _resolve
    fs, base = _resolve(f"{raw_root.rstrip('/')}/raw")
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    rows = []
    for i in infos:
        if i.type != pafs.FileType.File or i.base_name.startswith((".", "_")):
            continue
        rel = "raw/" + i.path[len(base):].lstrip("/")
        parts = rel.split("/")
        if len(parts) == 5 and (year is None or parts[2] == f"{year:04d}"):
            rows.append((rel, int(i.size), i.mtime_ns))
    return spark.createDataFrame(rows, "object_path string, size bigint, modified bigint")


def period_grid(spark: SparkSession, feeds: tuple[Feed, ...], year: int, months: list[int]) -> DataFrame:
    """One row per feed and month with the raw path of its file."""
    rows = [(f.name, year, m) for f in feeds for m in months]
    grid = spark.createDataFrame(rows, "feed string, src_year int, src_month int")
    return grid.withColumn("object_path", raw_object_path(F.col("feed"), F.col("src_year"), F.col("src_month")))


def month_statuses(grid: DataFrame, classified: DataFrame) -> DataFrame:
    """Status of every expected month: 'ok', 'invalid' or 'missing'."""
    judged = classified.select("object_path", "format", "row_count", "reason")
    j = grid.join(judged, "object_path", "left")
    status = (F.when(F.col("format").isNull(), "missing")
              .when(F.col("format").isin("parquet", "csv"), "ok").otherwise("invalid"))
    return j.select("feed", "src_year", "src_month",
                    F.when(F.col("format").isin("parquet", "csv"), F.col("format")).alias("format"),
                    status.alias("status"),
                    F.when(F.col("format").isin("parquet", "csv"), F.col("row_count")).alias("row_count"),
                    "reason", "object_path")


def compact(spark: SparkSession, raw_root: str, curated_root: str, year: int, feeds: tuple[Feed, ...] = TRIP_FEEDS,
            months: list[int] | None = None, files_per_month: int | None = 4, on_error: str = "skip",
            status_dir: str | None = None, only: set[tuple[str, int]] | None = None,
            target_file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite the months of ``year`` from the raw zone into ``curated_root/pq/<feed>/``.

    Returns one status row per feed and month (format, status, row_count), written
    once and read back.  ``on_error='fail'`` stops at the first unreadable month
    before anything is written.  ``only`` restricts the work to (feed, month) pairs.
    ``files_per_month=None`` sizes each month's file count from its raw bytes
    (``target_file_bytes`` per file) instead of a fixed cap.

    Files are judged from their first bytes and footers only (range reads on the
    executors); Parquet months are read by Spark's Parquet reader, one scan per
    footer schema, and CSV months in byte ranges, both split across tasks.
    """
    check_disjoint(f"{raw_root.rstrip('/')}/raw", f"{curated_root.rstrip('/')}/pq")
    months = list(months or range(1, 13))
    grid = period_grid(spark, feeds, year, months)
    if only is not None:
        pairs = spark.createDataFrame(sorted(only), "feed string, src_month int")
        grid = grid.join(pairs, ["feed", "src_month"], "left_semi")
    listing = list_raw(spark, raw_root, year).join(grid.select("object_path"), "object_path", "left_semi")
    with arrow_batch_rows(spark, BLOB_BATCH_ROWS):
        classified = judge_files(spark, listing, raw_root, feeds).checkpoint()
    sizes = {r.object_path: r.size for r in listing.collect()}
    facts = month_statuses(grid, classified).select(
        "feed", "src_year", "src_month", "status", "reason", "format", "row_count", "object_path").collect()
    facts = sorted(facts, key=lambda r: (r.feed, r.src_year, r.src_month))
    for r in facts:
        if r.status != "ok":
            log.warning("skipping %s %04d-%02d: %s (%s)", r.feed, r.src_year, r.src_month, r.status,
                        r.reason or "no file")
            if on_error == "fail":
                raise InvalidMonth(f"{r.feed} {r.src_year:04d}-{r.src_month:02d} is {r.status}")
    footers = {}
    for r in classified.where(F.col("format") == "parquet").select("object_path", "columns").collect():
        footers[r.object_path] = [(c.name, c.type) for c in r.columns]
    csv_counts: dict[str, int] = {}
    for feed in feeds:
        feed_root = f"{curated_root.rstrip('/')}/pq/{feed.name}"
        ok = [r for r in facts if r.feed == feed.name and r.status == "ok"]
        if not ok:
            continue
        feed_paths = {p: cols for p, cols in footers.items() if p.split("/")[1] == feed.name}
        kept = schema_history.month_schemas(spark, feed_root)
        target = widen_schema(schema_history.widened([*kept.values(), feed.schema]), list(feed_paths.values()))
        replaced = [(r.src_year, r.src_month) for r in ok]
        widened = schema_history.widen_months(spark, feed_root, target, {m: s for m, s in kept.items() if m not in replaced})
        if widened:
            log.info("%s takes wider types; %d earlier months written again", feed.name, len(widened))
        pq_files = [(f"{raw_root.rstrip('/')}/{p}", tuple(cols)) for p, cols in feed_paths.items()]
        from_pq = read_parquet_groups(spark, pq_files, target).select(
            F.regexp_extract("source_file", RAW_PATH_PATTERN, 1).alias("object_path"), *target.names)
        csv_files = [r.object_path for r in ok if r.format == "csv"]
        from_csv = read_csv_files(spark, raw_root, csv_files, target, CSV_ALIASES)
        if csv_files:
            csv_counts.update({r.object_path: r["count"] for r in from_csv.groupBy("object_path").count().collect()})
        rows = raw.with_period(from_pq.unionByName(from_csv)).drop("feed", "object_path")
        counted = [(r, r.row_count if r.format == "parquet" else csv_counts.get(r.object_path, 0)) for r in ok]
        written = [(r.src_year, r.src_month) for r, n in counted if n]
        by_bytes = None
        if files_per_month is None:
            by_bytes = files_for_bytes({(r.src_year, r.src_month): sizes.get(r.object_path, 0) for r, _ in counted},
                                       target_file_bytes)
        write_months(rows, feed_root, files_per_month or 1, written, by_bytes)
        for r, n in counted:
            if not n:
                write_empty_month(spark, feed_root, target, r.src_year, r.src_month)
        schema_history.record(spark, feed_root, target, replaced)
    counts = spark.createDataFrame(sorted(csv_counts.items()), "object_path string, csv_rows bigint")
    statuses = month_statuses(grid, classified).join(counts, "object_path", "left").withColumn(
        "row_count", F.when(F.col("format") == "csv", F.coalesce("csv_rows", F.lit(0)).cast("bigint"))
        .otherwise(F.col("row_count")))
    out = status_dir or scratch_dir(spark, "compaction-status")
    statuses.select(*STATUS_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
