"""The monthly revenue report and the checks and views built around it.

The report groups unified trips by pickup zone, pickup month and feed.  Every
aggregate is algebraic, so Spark computes it in two phases: a partial aggregate in
each scan task and a final one after a single shuffle on the three keys.  A hot
zone therefore sends one partial row per task, not its trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import exact_mean, exact_partial_sum, exact_sum, from_partial, sum_of_partials
from tripmart.functions.periods import month_start
from tripmart.operators.align import SERVICE_TYPE
from tripmart.operators.broadcast import bounded_broadcast

REPORT_KEYS = ["revenue_zone", "revenue_month", SERVICE_TYPE]

# Report column and the trip column it sums, in report order.  The names,
# including the missing "_amount" on the fare, are the published report's.
REVENUE_SUMS = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
]

# Report column and the trip column it averages.  "montly" is the published spelling.
TRIP_MEANS = [
    ("avg_montly_passenger_count", "passenger_count"),
    ("avg_montly_trip_distance", "trip_distance"),
]

REPORT_COLUMNS = REPORT_KEYS + [c for c, _ in REVENUE_SUMS] + [c for c, _ in TRIP_MEANS]


def report_keys(pickup: str = "pickup_datetime", zone: str = "PULocationID") -> list[Column]:
    """The three report keys as expressions over unified trips."""
    return [F.col(zone).alias("revenue_zone"), month_start(pickup).alias("revenue_month"),
            F.col(SERVICE_TYPE)]


def project_report_keys(trips: DataFrame) -> DataFrame:
    """Each trip's pickup zone, pickup month and feed under the report's key names."""
    return trips.select(*report_keys())


def with_report_keys(trips: DataFrame) -> DataFrame:
    """Trips with the three report keys added in front."""
    return trips.select(*report_keys(), *[F.col(f"`{c}`") for c in trips.columns if c != SERVICE_TYPE])


def _measures(trips: DataFrame, sums: bool, means: bool, exact: bool) -> list[Column]:
    out = []
    if sums:
        out += [exact_sum(src, trips.schema[src].dataType, exact).alias(name) for name, src in REVENUE_SUMS]
    if means:
        out += [exact_mean(src, trips.schema[src].dataType, exact).alias(name) for name, src in TRIP_MEANS]
    return out


def monthly_revenue(trips: DataFrame, exact: bool = True) -> DataFrame:
    """Revenue totals and trip means per (revenue_zone, revenue_month, service_type).

    Nothing is filtered: refunds, zeros, repeats and pickups outside the files'
    year all count; NULL keys form their own groups; sums skip NULLs and are NULL
    when a group has no value.
    """
    keyed = with_report_keys(trips)
    return keyed.groupBy(*REPORT_KEYS).agg(*_measures(trips, True, True, exact))


def sum_revenue_components(trips: DataFrame, exact: bool = True) -> DataFrame:
    """The eight revenue sums per report group."""
    return with_report_keys(trips).groupBy(*REPORT_KEYS).agg(*_measures(trips, True, False, exact))


def avg_trip_metrics(trips: DataFrame, exact: bool = True) -> DataFrame:
    """Mean passenger count and trip distance per report group."""
    return with_report_keys(trips).groupBy(*REPORT_KEYS).agg(*_measures(trips, False, True, exact))


def count_by(df: DataFrame, *keys: str, name: str = "trip_count") -> DataFrame:
    """Rows per key, every row counted."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_service(trips: DataFrame) -> DataFrame:
    """Trips per feed, the check printed before the report is aggregated."""
    return count_by(trips, SERVICE_TYPE)


def group_counts(trips: DataFrame) -> DataFrame:
    """Trips per report group."""
    return count_by(with_report_keys(trips), *REPORT_KEYS)


TRIPS_VIEW = "trips_data"

# Per-feed trip count over the trips view.
COUNT_BY_SERVICE_SQL = """
SELECT service_type, count(1) AS trip_count
FROM trips_data
GROUP BY service_type
"""

# Trips per feed and file year over the trips view.
COUNT_BY_SERVICE_YEAR_SQL = """
SELECT service_type, src_year, count(1) AS trip_count
FROM trips_data
GROUP BY 1, 2
"""


def register_trips(trips: DataFrame, name: str = TRIPS_VIEW) -> str:
    """Register unified trips as a temporary view, replacing one of that name."""
    trips.createOrReplaceTempView(name)
    return name


def sql_over_trips(spark: SparkSession, trips: DataFrame, query: str, name: str = TRIPS_VIEW) -> DataFrame:
    """Register ``trips`` under ``name`` and run ``query`` against it."""
    register_trips(trips, name)
    return spark.sql(query)


def preview(df: DataFrame, keys: list[str] = REPORT_KEYS, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending key order, NULLs first.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its ``n`` best rows, so nothing is fully sorted.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def revenue_rollup(trips: DataFrame, exact: bool = True) -> DataFrame:
    """Total revenue and trips at zone-month-feed, month-feed and feed level.

    The finest level is aggregated from the trips once; the coarser levels are
    grouping sets over that small result, so the trips are shuffled only once.
    ``level`` tells a rollup row from a group whose own key is NULL.
    """
    fine = (with_report_keys(trips).groupBy(*REPORT_KEYS)
            .agg(exact_partial_sum("total_amount", trips.schema["total_amount"].dataType, exact).alias("t"),
                 F.count(F.lit(1)).alias("n")))
    rolled = fine.groupingSets(
        [list(REPORT_KEYS), ["revenue_month", SERVICE_TYPE], [SERVICE_TYPE]], *REPORT_KEYS
    ).agg(from_partial(sum_of_partials("t"), trips.schema["total_amount"].dataType, exact).alias("total_amount"),
          F.sum("n").cast("bigint").alias("trip_count"),
          F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 4, "month").otherwise("feed"))
    return rolled.select(level.alias("level"), *REPORT_KEYS, "total_amount", "trip_count")


ZONE_TABLE_MAX_BROADCAST_ROWS = 100_000


def revenue_by_borough(trips: DataFrame, zones: DataFrame, exact: bool = True) -> DataFrame:
    """Revenue and trips per (borough, revenue_month, service_type).

    Trips are first reduced to one row per (zone, month, feed); only that small
    result is joined with the zone table, so the lookup never touches trip rows.
    A trip with no zone, an unknown zone or a zone without borough gets borough NULL.
    """
    total_type = trips.schema["total_amount"].dataType
    per_zone = (trips.select(F.col("PULocationID").alias("zone"), month_start("pickup_datetime").alias("revenue_month"),
                             SERVICE_TYPE, "total_amount")
                .groupBy("zone", "revenue_month", SERVICE_TYPE)
                .agg(exact_partial_sum("total_amount", total_type, exact).alias("t"),
                     F.count(F.lit(1)).alias("n")))
    lookup = zones.select(F.col("LocationID").alias("zone"), F.col("Borough").alias("borough")).dropDuplicates(["zone"])
    joined = per_zone.join(bounded_broadcast(lookup, ZONE_TABLE_MAX_BROADCAST_ROWS), "zone", "left")
    return (joined.groupBy("borough", "revenue_month", SERVICE_TYPE)
            .agg(from_partial(sum_of_partials("t"), total_type, exact).alias("total_amount"),
                 F.sum("n").cast("bigint").alias("trip_count")))


def top_zones_by_revenue(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zones with the highest total revenue per feed and pickup month.

    Ties go to the smaller zone id.  The report is already one row per zone and
    month, and the filter on ``row_number`` lets Spark keep only the top rows per
    window partition before the sort (window group limit).
    """
    ranked = report.where(F.col("revenue_zone").isNotNull() & F.col("revenue_month").isNotNull()
                          & F.col("revenue_monthly_total_amount").isNotNull())
    w = Window.partitionBy(SERVICE_TYPE, "revenue_month").orderBy(
        F.col("revenue_monthly_total_amount").desc(), F.col("revenue_zone").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(SERVICE_TYPE, "revenue_month", F.col("rank").cast("int"), "revenue_zone",
                    "revenue_monthly_total_amount"))


def merge_by_key(old: DataFrame, new: DataFrame, keys: list[str] = REPORT_KEYS) -> DataFrame:
    """Every new row plus each old row whose key has no new row.

    Keys compare with NULL equal to NULL, so a NULL-zone group is replaced and
    never doubled.  The anti join plans as a hash join on the null-safe keys.
    """
    cond = [old[k].eqNullSafe(new[k]) for k in keys]
    kept = old.join(new.select(*keys), cond, "left_anti")
    return new.unionByName(kept.select(*new.columns))


def reconcile(trips: DataFrame, report: DataFrame, exact: bool = True) -> DataFrame:
    """Per feed: input row count and money against the report's groups and totals."""
    fare_t, total_t = trips.schema["fare_amount"].dataType, trips.schema["total_amount"].dataType
    inputs = trips.groupBy(SERVICE_TYPE).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        exact_sum("fare_amount", fare_t, exact).alias("trips_fare"),
        exact_sum("total_amount", total_t, exact).alias("trips_total"))
    outputs = report.groupBy(SERVICE_TYPE).agg(
        F.count(F.lit(1)).alias("report_groups"),
        exact_sum("revenue_monthly_fare", report.schema["revenue_monthly_fare"].dataType, exact).alias("report_fare"),
        exact_sum("revenue_monthly_total_amount", report.schema["revenue_monthly_total_amount"].dataType,
                  exact).alias("report_total"))
    return (inputs.join(outputs, SERVICE_TYPE, "full")
            .select(SERVICE_TYPE, "trip_rows", "report_groups", "trips_fare", "report_fare", "trips_total",
                    "report_total"))
