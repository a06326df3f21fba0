"""Which schema each month of a curated feed was last written with.

The history lies in a hidden folder of the feed, one row per month and write, so that readers of the feed don't see
it. It lets a feed take wider types later: only the months that hold narrower ones are written anew, and a column that
later months add reads as NULL in the earlier ones. Months from before there was a history have the one schema of
their folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tripmart.sinks.curated import files_for_bytes, write_empty_month, write_months
from tripmart.sinks.files import _resolve
from tripmart.sources.parquet_files import cast_to_schema, widen_schema

HISTORY = "_schema_history"
PERIOD = ["src_year", "src_month"]


def _month_bytes(feed_root: str) -> dict[tuple[int, int], int]:
    """Bytes of every month folder, by year and month."""
    import re

    import pyarrow.fs as pafs
    fs, base = _resolve(feed_root)
    sizes: dict[tuple[int, int], int] = {}
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)):
        found = re.search(r"/src_year=(\d+)/src_month=(\d+)/[^/_.][^/]*$", info.path)
        if found and info.type == pafs.FileType.File:
            month = int(found[1]), int(found[2])
            sizes[month] = sizes.get(month, 0) + info.size
    return sizes


def record(spark: SparkSession, feed_root: str, schema: StructType, months: list[tuple[int, int]]) -> None:
    """Note that ``months`` were written with ``schema``."""
    rows = spark.createDataFrame(months, "src_year int, src_month int")
    noted = rows.withColumns({"schema": F.lit(schema.json()), "written_at": F.current_timestamp()})
    noted.coalesce(1).write.mode("append").json(f"{feed_root.rstrip('/')}/{HISTORY}")


def _noted(spark: SparkSession, feed_root: str) -> DataFrame | None:
    import pyarrow.fs as pafs
    fs, base = _resolve(f"{feed_root.rstrip('/')}/{HISTORY}")
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return None
    schema = "src_year int, src_month int, schema string, written_at timestamp"
    return spark.read.schema(schema).json(f"{feed_root.rstrip('/')}/{HISTORY}")


def month_schemas(spark: SparkSession, feed_root: str) -> dict[tuple[int, int], StructType]:
    """The schema of every month that the feed holds."""
    import json
    held, noted = _month_bytes(feed_root), _noted(spark, feed_root)
    found = {}
    if noted is not None:
        for row in noted.groupBy(*PERIOD).agg(F.max_by("schema", "written_at").alias("schema")).collect():
            found[row.src_year, row.src_month] = StructType.fromJson(json.loads(row.schema))
    unknown = sorted(held.keys() - found.keys())
    if unknown:
        year, month = unknown[0]
        schema = spark.read.parquet(f"{feed_root.rstrip('/')}/src_year={year}/src_month={month}").schema
        found |= dict.fromkeys(unknown, schema)
    return {month: schema for month, schema in found.items() if month in held}


def with_period(schema: StructType) -> StructType:
    """``schema`` with the columns that stand in the folder names."""
    return StructType([*schema.fields, *(StructField(name, IntegerType()) for name in PERIOD)])


def widened(schemas: list[StructType]) -> StructType:
    """One schema that holds every value of all ``schemas``; column order and names are the first one's."""
    return reduce(lambda wide, other: widen_schema(wide, [[(f.name, f.dataType.simpleString()) for f in other.fields]]), schemas)


def feed_schema(spark: SparkSession, feed_root: str) -> StructType | None:
    """The schema that reads all months in one scan, or None for a feed without a history."""
    if _noted(spark, feed_root) is None:
        return None
    schemas = month_schemas(spark, feed_root)
    return widened([schemas[month] for month in sorted(schemas)]) if schemas else None


def widen_months(spark: SparkSession, feed_root: str, target: StructType, schemas: dict[tuple[int, int], StructType],
                 target_file_bytes: int = 256 << 20) -> list[tuple[int, int]]:
    """Write the months again whose ``schemas`` hold a column in a narrower type than ``target``; the others stay.

    Each month is replaced only when its new files are complete, so a run that ends early goes on with the rest.
    """
    types = {f.name.lower(): f.dataType for f in target.fields}
    narrow: dict[str, list[tuple[int, int]]] = {}
    for month, schema in sorted(schemas.items()):
        if any(types[f.name.lower()] != f.dataType for f in schema.fields):
            narrow.setdefault(schema.json(), []).append(month)
    sizes = _month_bytes(feed_root)
    for months in narrow.values():
        folders = [f"{feed_root.rstrip('/')}/src_year={year}/src_month={month}" for year, month in months]
        schema = with_period(schemas[months[0]])
        rows = cast_to_schema(spark.read.schema(schema).option("basePath", feed_root).parquet(*folders), target, PERIOD)
        filled = {(r.src_year, r.src_month) for r in rows.groupBy(*PERIOD).count().collect()}
        write_months(rows, feed_root, periods=sorted(filled), files_by_period=files_for_bytes({m: sizes[m] for m in filled}, target_file_bytes))
        for year, month in set(months) - filled:
            write_empty_month(spark, feed_root, target, year, month)
        record(spark, feed_root, target, months)
    return sorted(month for months in narrow.values() for month in months)
