"""Write trips to the curated zone, one folder per feed and month.

One write job covers every month of a feed.  Rows are spread over at most
``files_per_month`` files per month (or a count sized from the month's bytes): a
month's rows go to the partitions ``offset(month) + slot``, where the slot comes
from a hash of the row, so a retried task rebuilds the same files and no key
column decides the split.  Dynamic partition overwrite replaces exactly the
months written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SMALL_MONTH_ROWS = 1000  # below this, rows are dealt out by rank, as hashes can leave a file without rows


def _lookup(periods: list[tuple[int, int]], values: list[int]):
    expr = None
    for (y, m), v in zip(periods, values):
        cond = (F.col("src_year") == y) & (F.col("src_month") == m)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr


def write_months(df: DataFrame, feed_root: str, files_per_month: int = 4,
                 periods: list[tuple[int, int]] | None = None,
                 files_by_period: dict[tuple[int, int], int] | None = None) -> None:
    """Replace the months present in ``df`` under ``feed_root`` (``src_year=/src_month=`` folders).

    Each month gets at most ``files_per_month`` files, or ``files_by_period[(y, m)]``
    when given (see ``files_for_bytes``), so large months can be written by many tasks.
    Without ``periods`` the months are counted first, and one with fewer rows than files gets a file per row.
    """
    small: list[tuple[int, int]] = []
    if periods is None:
        rows = {(r[0], r[1]): r[2] for r in df.groupBy("src_year", "src_month").agg(F.count(F.lit(1))).collect()}
        periods, small = sorted(rows), [p for p, n in rows.items() if n < SMALL_MONTH_ROWS]
    if not periods:
        return
    counts = [max(1, (files_by_period or {}).get(p, files_per_month)) for p in periods]
    offsets = [sum(counts[:i]) for i in range(len(counts))]
    data_cols = [F.col(f"`{c}`") for c in df.columns if c not in ("src_year", "src_month")]

    def spread_by(order: Column) -> Column:
        return (_lookup(periods, offsets) + F.pmod(order, _lookup(periods, counts).cast("bigint"))).cast("int")

    hashed = F.xxhash64(*data_cols)
    placed = df.withColumn("__file", spread_by(hashed))
    if small:
        is_small = F.coalesce(_lookup(small, [True] * len(small)), F.lit(False))
        rank = F.row_number().over(Window.partitionBy("src_year", "src_month").orderBy(hashed))
        placed = placed.where(~is_small).unionByName(df.where(is_small).withColumn("__rank", rank)
                                                     .withColumn("__file", spread_by(F.col("__rank"))).drop("__rank"))
    spread = placed.repartitionById(sum(counts), F.col("__file")).drop("__file")
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("src_year", "src_month").parquet(feed_root))


def files_for_bytes(sizes: dict[tuple[int, int], int], target_file_bytes: int = 256 << 20) -> dict[tuple[int, int], int]:
    """Files per month so that each holds about ``target_file_bytes`` of input."""
    return {p: max(1, -(-b // target_file_bytes)) for p, b in sizes.items()}


def write_empty_month(spark: SparkSession, feed_root: str, schema, year: int, month: int) -> None:
    """Replace one month with an empty file of ``schema``: a readable month with no rows."""
    folder = f"{feed_root.rstrip('/')}/src_year={year}/src_month={month}"
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(folder)


def overwrite_month(df: DataFrame, feed_root: str, year: int, month: int, files_per_month: int = 4) -> None:
    """Replace one month of a feed with the rows of ``df``; other months are not touched.

    Zero rows leave the month empty, not with its old rows.
    """
    rows = df.where((F.col("src_year") == year) & (F.col("src_month") == month))
    if rows.limit(1).count() == 0:
        data = rows.drop("src_year", "src_month")
        write_empty_month(df.sparkSession, feed_root, data.schema, year, month)
        return
    write_months(rows, feed_root, files_per_month, [(year, month)])
