"""Read the curated zone: one Parquet folder per feed and month.

Two layouts are understood: ``pq/<feed>/src_year=<Y>/src_month=<M>/`` (written by
this library; only the year's folder is listed, and the period columns come
from the folder names) and the plain
``pq/<feed>/<YYYY>/<MM>/``, where only the requested year's folders are listed and
the period is taken from the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sinks.files import _resolve
from tripmart.sources.schema_history import feed_schema, with_period


def _children(uri: str) -> list[str]:
    import pyarrow.fs as pafs
    fs, base = _resolve(uri)
    info = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return [i.base_name for i in info if i.type == pafs.FileType.Directory]


def read_month(spark: SparkSession, folder: str) -> DataFrame:
    """One month's curated folder, with the schema taken from its files."""
    return spark.read.parquet(folder)


def read_year(spark: SparkSession, feed_root: str, year: int) -> DataFrame:
    """All months of ``year`` of one feed, with ``src_year`` and ``src_month`` as ints."""
    names = _children(feed_root)
    if any(n.startswith("src_year=") for n in names):
        # Listing starts at the year's folder; basePath keeps src_year and src_month as columns.
        year_dir = f"{feed_root.rstrip('/')}/src_year={year}"
        if f"src_year={year}" not in names:
            raise FileNotFoundError(f"no folder for {year} under {feed_root}")
        reader, schema = spark.read.option("basePath", feed_root), feed_schema(spark, feed_root)
        if schema is not None:
            reader = reader.schema(with_period(schema))
        return reader.parquet(year_dir)
    year_dir = f"{feed_root.rstrip('/')}/{year:04d}"
    months = sorted(n for n in _children(year_dir) if n.isdigit())
    if not months:
        raise FileNotFoundError(f"no month folders for {year} under {feed_root}")
    df = spark.read.parquet(*[f"{year_dir}/{m}" for m in months])
    period = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4})/(\d{2})/[^/]+$", 2)
    return df.withColumns({"src_year": F.lit(year).cast("int"), "src_month": period.cast("int")})
