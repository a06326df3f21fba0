"""Data-quality views over trips: period coverage, profiles, repeats and zone references.

None of these removes a trip from the report; they make dirt visible.  Each is a
single grouped aggregate, or one aggregate feeding a second over a far smaller
result, so the trips are shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.periods import file_month_start, month_start
from tripmart.operators.align import SERVICE_TYPE
from tripmart.operators.broadcast import bounded_broadcast
from tripmart.operators.report import ZONE_TABLE_MAX_BROADCAST_ROWS
from tripmart.session import checkpoint_root

PERIOD_KEYS = [SERVICE_TYPE, "src_year", "src_month"]
ROW_HASH = "_row_hash"
HASHES_PER_TASK = 1_000_000  # about 100 MB
REPEATED_MAX_BROADCAST_ROWS = 1_000_000


def file_period_mismatch(trips: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from their file's month, or whose pickup is NULL."""
    pickup_month = month_start("pickup_datetime")
    odd = trips.select(SERVICE_TYPE, "src_year", "src_month", pickup_month.alias("pickup_month")).where(
        F.col("pickup_month").isNull() | (F.col("pickup_month") != file_month_start("src_year", "src_month")))
    return odd.groupBy(SERVICE_TYPE, "src_year", "src_month", "pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"))


def trip_quality_profile(trips: DataFrame, exact_copies: bool = True) -> DataFrame:
    """Per delivered feed-month: rows, missing keys, suspicious values and extra copies.

    Rows and flags are counted in one plain aggregate. Copies can only be among rows whose 64-bit hash occurs more
    than once. So hashes are counted first, in tasks whose number grows with the rows, and only rows with a repeated
    hash are then compared on all columns. That comparison begins inside each scan task, so a record sent a million
    times moves a million hashes but only one whole row per task. With ``exact_copies=False`` rows are compared by a 128-bit
    fingerprint (two independent 64-bit hashes over every column and its NULL marker) instead; two different rows
    would have to collide in both hashes to be counted as copies.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    flags = {
        "null_pickup": pickup.isNull(),
        "null_zone": F.col("PULocationID").isNull(),
        "zero_passengers": F.col("passenger_count") == 0,
        "null_passengers": F.col("passenger_count").isNull(),
        "negative_fare": F.col("fare_amount") < 0,
        "outside_period": pickup.isNotNull() & (month_start(pickup) != file_month_start("src_year", "src_month")),
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
    }
    one = F.lit(1)
    counts = trips.groupBy(*PERIOD_KEYS).agg(
        F.count(one).alias("row_count"), *[F.count(F.when(cond, one)).alias(name) for name, cond in flags.items()],
        F.lit(0).cast("bigint").alias("extra_copies"))
    cols = [F.col(f"`{c}`") for c in trips.columns]
    nulls = [c.isNull() for c in cols]
    first_hash = F.xxhash64(*cols, *nulls)
    if exact_copies:
        checkpoint_root(trips.sparkSession)
        hashes = trips.select(first_hash.alias(ROW_HASH)).repartition(trips.count() // HASHES_PER_TASK + 1, ROW_HASH)
        hashes = hashes.groupBy(ROW_HASH).agg(F.count(one).alias("copies"))
        repeated = bounded_broadcast(hashes.where("copies > 1").select(ROW_HASH).checkpoint(), REPEATED_MAX_BROADCAST_ROWS)
        alike = trips.withColumn(ROW_HASH, first_hash).join(repeated, ROW_HASH, "left_semi").groupBy(*cols)
    else:
        alike = trips.select(*PERIOD_KEYS, first_hash.alias("h1"), F.xxhash64(F.lit(7), *cols, *nulls).alias("h2")).groupBy(*PERIOD_KEYS, "h1", "h2")
    copies = alike.agg((F.count(one) - 1).alias("extra_copies")).where("extra_copies > 0")
    nothing = [F.lit(0).cast("bigint").alias(name) for name in ("row_count", *flags)]
    both = counts.unionByName(copies.select(*PERIOD_KEYS, *nothing, "extra_copies"))
    return both.groupBy(*PERIOD_KEYS).agg(*[F.sum(name).alias(name) for name in ("row_count", *flags, "extra_copies")])


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULL equal to NULL."""
    return trips.dropDuplicates()


def zone_reference_check(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff zone ids that are NULL or absent from the zone table.

    Both roles are counted in one pass: each trip is unpivoted into two
    (role, zone) rows and counted per feed, and only that small count table is
    checked against the zone ids.
    """
    roles = trips.select(SERVICE_TYPE, F.col("PULocationID").alias("pickup"), F.col("DOLocationID").alias("dropoff"))
    unpivoted = roles.unpivot([SERVICE_TYPE], ["pickup", "dropoff"], "role", "zone_id")
    counts = unpivoted.groupBy(SERVICE_TYPE, "role", "zone_id").agg(F.count(F.lit(1)).alias("trip_count"))
    known = bounded_broadcast(zones.select(F.col("LocationID").alias("zone_id")).distinct(),
                              ZONE_TABLE_MAX_BROADCAST_ROWS)
    return counts.join(known, "zone_id", "left_anti").select(SERVICE_TYPE, "role", F.col("zone_id").cast("int"),
                                                             "trip_count")


def expected_periods(spark: SparkSession, feeds: list[str], start: str, end: str) -> DataFrame:
    """Every (service_type, src_year, src_month) from month ``start`` to ``end`` (``YYYY-MM``)."""
    months = F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")), F.expr("INTERVAL 1 MONTH"))
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in feeds])).alias(SERVICE_TYPE))
            .select(SERVICE_TYPE, F.explode(months).alias("m")))
    return grid.select(SERVICE_TYPE, F.year("m").cast("int").alias("src_year"),
                       F.month("m").cast("int").alias("src_month"))


def period_coverage(trips: DataFrame, grid: DataFrame) -> DataFrame:
    """Rows delivered per expected period, 0 where a period has none."""
    counts = trips.groupBy(*PERIOD_KEYS).agg(F.count(F.lit(1)).alias("row_count"))
    return (grid.join(counts, PERIOD_KEYS, "left")
            .select(*PERIOD_KEYS, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def drilldown(trips: DataFrame, zone: int, month: str, pickup: str, zone_column: str = "PULocationID") -> DataFrame:
    """Every trip behind one report cell: pickup zone ``zone`` and pickup month
    ``month`` (``YYYY-MM``).  The bounds are literals, so they reach the Parquet
    scan as pushed filters."""
    lo = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    hi = F.add_months(F.to_date(F.lit(f"{month}-01")), 1).cast("timestamp_ntz")
    return trips.where((F.col(zone_column) == zone) & (F.col(pickup) >= lo) & (F.col(pickup) < hi))


def content_checksums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: row count and two order-free content checksums.

    Each row is hashed over all its columns plus a NULL marker per column (so a NULL
    cannot shift into a neighbour), with two independent 64-bit hashes; the sums of
    the hashes, kept as exact decimals, do not depend on row order and count every
    copy of a repeated row.
    """
    data = [F.col(f"`{c}`") for c in df.columns if c not in keys]
    marks = [F.col(f"`{c}`").isNull() for c in df.columns if c not in keys]
    h1 = F.xxhash64(*data, *marks).cast("decimal(38,0)")
    h2 = F.hash(F.xxhash64(F.lit(7), *data, *marks), *data).cast("decimal(38,0)")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("c1"), F.sum(h2).alias("c2"))


def roundtrip_check(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in and out per ``keys`` and whether the two sides hold the same bag of rows."""
    a = content_checksums(before, keys)
    b = content_checksums(after.select(*before.columns), keys)
    j = a.alias("a").join(b.alias("b"), keys, "left")
    same = (F.coalesce(F.col("b.rows"), F.lit(0)) == F.col("a.rows")) & F.col("a.c1").eqNullSafe(F.col("b.c1")) \
        & F.col("a.c2").eqNullSafe(F.col("b.c2"))
    return j.select(*keys, F.col("a.rows").alias("rows_in"), F.coalesce(F.col("b.rows"), F.lit(0)).alias("rows_out"),
                    same.alias("same_rows"))
