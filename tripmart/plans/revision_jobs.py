"""Jobs that explain restated reports: monthly files that the publisher sent again, compared version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.feeds import TRIP_FEEDS, Feed
from tripmart.operators import raw, revisions
from tripmart.operators.broadcast import keep_keys
from tripmart.plans.raw_jobs import land_versions
from tripmart.session import checkpoint_root, read_table, scratch_dir
from tripmart.sinks.files import BLOB_BATCH_ROWS, arrow_batch_rows
from tripmart.sources.csv_text import read_csv_files
from tripmart.sources.parquet_files import read_parquet_groups, widen_schema


def version_rows(spark: SparkSession, objects: DataFrame, judged: DataFrame, feed: Feed) -> DataFrame:
    """Rows of all readable versions of one feed under one schema that loses no column or value, with ``generation``.

    Columns match by name ignoring case. The versions are landed as files, so that many tasks read a large one.
    """
    versions = judged.where((raw.path_feed(F.col("object_path")) == feed.name) & (F.col("format") != "invalid"))
    root = scratch_dir(spark, "versions")
    land_versions(spark, keep_keys(objects, versions.select("generation"), "generation"), root, by_generation=True)
    listed = versions.select("generation", "object_path", "format", "columns", "header_line").collect()
    footers = {f"{r.generation}/{r.object_path}": tuple((c.name, c.type) for c in r.columns) for r in listed if r.format == "parquet"}
    texts = {f"{r.generation}/{r.object_path}": r.header_line for r in listed if r.format == "csv"}
    schema = widen_schema(feed.schema, list(footers.values()))
    known = {name.lower() for name in schema.names}
    others = {name.strip().strip('"').lower() for line in texts.values() for name in line.split(",")} - known - {""}
    schema = StructType([*schema.fields, *(StructField(name, StringType()) for name in sorted(others))])
    generation = F.regexp_extract("path", r"(\d+)/raw/[^/]+/\d+/\d+/[^/]+$", 1).cast("long").alias("generation")
    tables = read_parquet_groups(spark, [(f"{root}/{path}", columns) for path, columns in footers.items()], schema, "path")
    lines = read_csv_files(spark, root, sorted(texts), schema).withColumnRenamed("object_path", "path")
    return tables.unionByName(lines).select(generation, *(f"`{name}`" for name in schema.names))


def revision_changes(spark: SparkSession, objects: DataFrame, feeds: tuple[Feed, ...] = TRIP_FEEDS) -> DataFrame:
    """One row per readable version (object_path, generation, content) that follows another readable one at its path."""
    checkpoint_root(spark)
    with arrow_batch_rows(spark, BLOB_BATCH_ROWS):
        judged = raw.classify(objects.select("object_path", "generation", "content"), feeds).checkpoint()
    pairs = revisions.successive(judged.where("format != 'invalid'")).checkpoint()
    found = []
    for feed in feeds:
        own = pairs.where(raw.path_feed(F.col("object_path")) == feed.name)
        found.append(revisions.changes(version_rows(spark, objects, judged, feed), own))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def revision_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Trips added and withdrawn, and revenue before and after, for every monthly file that was sent again."""
    return revision_changes(spark, read_table(spark, root, "redelivered_objects"))
