"""Journal of finished steps, so that a job over many years goes on where an earlier run ended.

A step counts as finished only for the files it worked on: the journal keeps their fingerprint, made of path, size and
time of change. It lies beside the curated files in the lake, hidden from readers, and disappears with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.raw import path_year
from tripmart.sinks.files import _resolve

JOURNAL = "pq/_journal"
SCHEMA = "step string, fingerprint string, result long, finished_at timestamp"


def year_fingerprints(files: DataFrame) -> dict[int, str]:
    """A fingerprint of each year's raw files (object_path, size, modified), the same in any order."""
    digest = F.sum(F.xxhash64("object_path", "size", "modified").cast("decimal(38,0)"))
    by_year = files.groupBy(path_year(F.col("object_path")).alias("year")).agg(F.count("*").alias("files"), digest.alias("digest"))
    return {r.year: f"{r.files}:{r.digest}" for r in by_year.where("year IS NOT NULL").collect()}


def finished(spark: SparkSession, lake_root: str) -> dict[tuple[str, str], int]:
    """Result of every finished (step, fingerprint) whose step has not been run on other files since."""
    import pyarrow.fs as pafs
    fs, base = _resolve(f"{lake_root.rstrip('/')}/{JOURNAL}")
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return {}
    entries = spark.read.schema(SCHEMA).json(f"{lake_root.rstrip('/')}/{JOURNAL}")
    last = entries.groupBy("step").agg(F.max_by(F.struct("fingerprint", "result"), "finished_at").alias("e"))
    return {(r.step, r.fingerprint): r.result for r in last.select("step", "e.*").collect()}


def finish(spark: SparkSession, lake_root: str, step: str, fingerprint: str, result: int) -> None:
    entry = spark.createDataFrame([(step, fingerprint, result)], "step string, fingerprint string, result long")
    entry.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{lake_root.rstrip('/')}/{JOURNAL}")
