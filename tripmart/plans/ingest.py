"""Fetch period files from the publisher and land them unchanged in the raw zone.

The manifest of periods is a DataFrame (feed x month, with source URL and raw
path).  Downloads run on executors: the manifest is spread over tasks and each
task streams its files in chunks to a hidden name beside the destination, hashing
as it goes, then moves the file into place.  A failed fetch is retried once.
Statuses are written once and read back, so later actions never fetch again.
A landing log next to the raw zone records what was landed, which is what
backfills and refetches compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import TRIP_FEEDS, Feed
from tripmart.functions.periods import raw_object_path, trip_file_name
from tripmart.session import scratch_dir
from tripmart.sinks.files import _resolve

FETCH_TYPE = T.StructType([
    T.StructField("object_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])

CHUNK_BYTES = 5 << 20
LANDING_LOG = "_landing_log"


def period_manifest(spark: SparkSession, start: str, end: str, url_prefix: str,
                    feeds: tuple[Feed, ...] = TRIP_FEEDS) -> DataFrame:
    """Every feed and month from ``start`` to ``end`` (``YYYY-MM``) with file name, URL and raw path."""
    months = F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")), F.expr("INTERVAL 1 MONTH"))
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(f.name) for f in feeds])).alias("feed"))
            .select("feed", F.explode(months).alias("m")))
    y, m = F.year("m").cast("int"), F.month("m").cast("int")
    base = grid.select("feed", y.alias("src_year"), m.alias("src_month"))
    name = trip_file_name(F.col("feed"), F.col("src_year"), F.col("src_month"))
    return base.select("feed", "src_year", "src_month", name.alias("file_name"),
                       F.concat(F.lit(url_prefix), name).alias("source_url"),
                       raw_object_path(F.col("feed"), F.col("src_year"), F.col("src_month")).alias("object_path"))


def _fetch_partition(root: str, retries: int):
    """The per-partition fetcher, self-contained so executors need only pyarrow."""
    CHUNK = CHUNK_BYTES

    def run(batches):
        import hashlib
        import posixpath
        import http.client
        import urllib.error
        import urllib.request
        import uuid

        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in root or root.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root[len("file:"):])
        else:
            fs, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")
        chunk_bytes = CHUNK

        def fetch_one(url: str, final: str):
            parent = posixpath.dirname(final)
            fs.create_dir(parent, recursive=True)
            tmp = posixpath.join(parent, f".{posixpath.basename(final)}.{uuid.uuid4().hex}.tmp")
            digest, size = hashlib.sha256(), 0
            try:
                with urllib.request.urlopen(url, timeout=300) as src, fs.open_output_stream(tmp) as out:
                    while True:
                        chunk = src.read(chunk_bytes)
                        if not chunk:
                            break
                        digest.update(chunk)
                        size += len(chunk)
                        out.write(chunk)
                    announced = src.headers.get("Content-Length")
                if announced is not None and int(announced) != size:
                    raise OSError(f"{url}: {size} of {announced} bytes arrived")
                fs.move(tmp, final)
            except BaseException:
                if fs.get_file_info(tmp).type == pafs.FileType.File:
                    fs.delete_file(tmp)
                raise
            return size, digest.hexdigest()

        schema = pa.schema([("object_path", pa.string()), ("status", pa.string()), ("bytes", pa.int64()),
                            ("sha256", pa.string()), ("attempts", pa.int32())])
        for batch in batches:
            out = {k: [] for k in schema.names}
            for url, path in zip(batch.column("source_url").to_pylist(), batch.column("object_path").to_pylist()):
                size = sha = None
                attempts = 0
                while attempts <= retries:
                    attempts += 1
                    try:
                        size, sha = fetch_one(url, f"{base}/{path}")
                        break
                    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError):
                        size = sha = None
                out["object_path"].append(path)
                out["status"].append("landed" if size is not None else "missing")
                out["bytes"].append(size)
                out["sha256"].append(sha)
                out["attempts"].append(attempts)
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return run


def fetch_periods(spark: SparkSession, manifest: DataFrame, raw_root: str, retries: int = 1,
                  status_dir: str | None = None, tasks: int | None = None, served: str = "landed") -> DataFrame:
    """Download every manifest row's URL to ``<raw_root>/<object_path>``.

    Returns one row per manifest row with status ``served`` ('landed') or 'missing',
    bytes and sha256, persisted once so repeated actions do not fetch again.  Landed files are
    appended to the landing log with their generation when the manifest has one.
    """
    n = tasks or max(1, min(manifest.count(), spark.sparkContext.defaultParallelism * 4))
    cols = ["source_url", "object_path"]
    fetched = manifest.select(*cols).repartition(n).mapInArrow(_fetch_partition(raw_root, retries), FETCH_TYPE)
    out = status_dir or scratch_dir(spark, "fetch-status")
    fetched.write.mode("errorifexists").parquet(out)
    statuses = spark.read.parquet(out)
    extra = [c for c in manifest.columns if c not in ("object_path",)]
    result = manifest.select("object_path", *extra).join(statuses, "object_path", "left")
    log_landed(spark, result.where(F.col("status") == "landed"), raw_root)
    if served != "landed":
        result = result.withColumn("status", F.when(F.col("status") == "landed", served).otherwise(F.col("status")))
    return result


def log_landed(spark: SparkSession, landed: DataFrame, raw_root: str) -> None:
    """Append landed files (object_path, bytes, sha256, generation if known) to the landing log."""
    gen = F.col("generation").cast("bigint") if "generation" in landed.columns else F.lit(None).cast("bigint")
    rows = landed.select("object_path", gen.alias("generation"), F.col("bytes").cast("bigint"), "sha256",
                         F.current_timestamp().alias("logged_at"))
    rows.write.mode("append").parquet(f"{raw_root.rstrip('/')}/{LANDING_LOG}")


def landing_log(spark: SparkSession, raw_root: str, without: str | None = None) -> DataFrame:
    """The newest logged entry of every object path in the raw zone, or an empty frame.

    Entries of the log's subfolder ``without`` are left out.
    """
    import pyarrow.fs as pafs
    fs, base = _resolve(f"{raw_root.rstrip('/')}/{LANDING_LOG}")
    schema = "object_path string, generation bigint, bytes bigint, sha256 string, logged_at timestamp"
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return spark.createDataFrame([], schema)
    # Fetches log at the folder itself and streams in a subfolder per batch; both count.
    log = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{raw_root.rstrip('/')}/{LANDING_LOG}")
    if without is not None:
        log = log.where(~F.contains(F.col("_metadata.file_path"), F.lit(f"/{without}/")))
    return (log.groupBy("object_path")
            .agg(F.max_by(F.struct("generation", "bytes", "sha256", "logged_at"), F.col("logged_at")).alias("e"))
            .select("object_path", "e.*"))


def held_paths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Object paths the raw zone holds, empty files included (content not read)."""
    from tripmart.plans.compaction import list_raw
    return list_raw(spark, raw_root).select("object_path", F.col("size").alias("length"))


def backfill(spark: SparkSession, manifest: DataFrame, raw_root: str, retries: int = 1,
             listing: DataFrame | None = None) -> DataFrame:
    """Fetch only the manifest periods whose file the raw zone does not hold yet.

    With the publisher's ``listing`` (object_path, generation) the log names the generation that landed, so a
    later ``refetch_updated`` leaves unchanged files alone.
    """
    if listing is not None:
        manifest = manifest.join(listing.select("object_path", "generation"), "object_path", "left")
    todo = manifest.join(held_paths(spark, raw_root), "object_path", "left_anti").checkpoint()
    return fetch_periods(spark, todo, raw_root, retries)


def refetch_updated(spark: SparkSession, listing: DataFrame, raw_root: str, retries: int = 1) -> DataFrame:
    """Re-land only the paths whose published generation differs from the landed one.

    ``listing`` is the publisher's listing: object_path, generation, source_url.
    Returns object_path, old_generation (NULL if never landed) and new_generation.
    """
    held = landing_log(spark, raw_root).select("object_path", F.col("generation").alias("old_generation"))
    stale = (listing.join(held, "object_path", "left")
             .where(~F.col("generation").eqNullSafe(F.col("old_generation"))).checkpoint())
    result = fetch_periods(spark, stale, raw_root, retries)
    return result.select("object_path", "old_generation", F.col("generation").alias("new_generation"), "status")
