"""Align feeds with different schemas into one table of trips.

The steps follow the report job: rename each feed's timestamps to shared names,
keep the names found in every feed (in the first feed's order), tag each row with
its feed, and stack the feeds as a bag.  All of it is projection, so Catalyst
prunes unused columns down to each Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, NumericType, ShortType, StringType)

from tripmart.feeds import TRIP_FEEDS, Feed

SERVICE_TYPE = "service_type"


def rename_feed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename the feed's pickup and dropoff columns; an absent name is a no-op."""
    return df.withColumnsRenamed(feed.renames)


def common_columns(frames: list[DataFrame], case_sensitive: bool = True) -> list[str]:
    """Names present in every frame, in the first frame's order and spelling."""
    first, rest = frames[0], frames[1:]
    norm = (lambda s: s) if case_sensitive else str.lower
    keep = []
    for name in first.columns:
        if all(any(norm(other) == norm(name) for other in f.columns) for f in rest):
            keep.append(name)
    return keep


def project_columns(df: DataFrame, names: list[str], case_sensitive: bool = True) -> DataFrame:
    """Select ``names`` from ``df``; with ``case_sensitive=False`` a column spelled
    differently in ``df`` is selected and given the spelling of ``names``."""
    if case_sensitive:
        return df.select(*[F.col(f"`{n}`") for n in names])
    lookup = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{lookup[n.lower()]}`").alias(n) for n in names])


def tag_service_type(df: DataFrame, name: str, column: str = SERVICE_TYPE) -> DataFrame:
    """Add the feed's name as a constant column, replacing a column of that name."""
    return df.withColumn(column, F.lit(name))


_NUMERIC_RANK = [ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType]


def wider_type(a: DataType, b: DataType) -> DataType:
    """A type both ``a`` and ``b`` convert to without losing a value."""
    if a == b:
        return a
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        if isinstance(a, DecimalType) or isinstance(b, DecimalType):
            return DoubleType()
        rank = {t: i for i, t in enumerate(_NUMERIC_RANK)}
        return a if rank[type(a)] >= rank[type(b)] else b
    return StringType()


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Bag union by name; a column whose type differs between frames is cast to a
    type that holds every value, so the result does not depend on frame order."""
    names = frames[0].columns
    target = {}
    for n in names:
        types = [f.schema[n].dataType for f in frames]
        target[n] = reduce(wider_type, types)
    aligned = [f.select(*[F.col(f"`{n}`").cast(target[n]).alias(n) if f.schema[n].dataType != target[n]
                          else F.col(f"`{n}`") for n in names]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def unify(frames: dict[str, DataFrame], feeds: tuple[Feed, ...] = TRIP_FEEDS,
          case_sensitive: bool = True) -> DataFrame:
    """Renamed, projected, tagged and stacked trips of every feed in ``frames``.

    ``frames`` maps a feed name to that feed's DataFrame; the result has the
    common columns in the first feed's order, then ``service_type``.
    """
    order = [f for f in feeds if f.name in frames]
    renamed = [rename_feed_columns(frames[f.name], f) for f in order]
    names = common_columns(renamed, case_sensitive)
    names = [n for n in names if n != SERVICE_TYPE]
    tagged = [tag_service_type(project_columns(df, names, case_sensitive), f.name)
              for df, f in zip(renamed, order)]
    return union_feeds(tagged)
