"""Approximate and statistical views of trips for dashboards and review.

All sketches here (quantile summaries, HyperLogLog++) merge partial states, so
they aggregate in two phases like the report and survive a zone holding a large
share of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import exact_sum
from tripmart.functions.periods import file_month_start, month_start
from tripmart.operators.align import SERVICE_TYPE
from tripmart.operators.broadcast import bounded_broadcast


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per feed and pickup month.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error is at
    most ``n / accuracy``; the exact count of fares comes alongside.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (trips.select(SERVICE_TYPE, month_start("pickup_datetime").alias("revenue_month"), "fare_amount")
           .groupBy(SERVICE_TYPE, "revenue_month")
           .agg(F.count("fare_amount").alias("n_fares"), q.alias("q")))
    return agg.select(SERVICE_TYPE, "revenue_month", "n_fares",
                      F.col("q")[0].cast("double").alias("fare_p50"),
                      F.col("q")[1].cast("double").alias("fare_p90"),
                      F.col("q")[2].cast("double").alias("fare_p99"))


def approx_distinct_dropoffs(trips: DataFrame, method: str = "pairs", rsd: float = 0.01) -> DataFrame:
    """Distinct dropoff zones reached from each pickup zone, per feed, with trip counts.

    Zone ids are a small domain, so the default ``method='pairs'`` counts exactly:
    trips are first reduced to (pickup, dropoff) pairs with their trip counts (a
    partial aggregate, at most zones x zones rows), then the pairs are counted per
    pickup zone.  ``method='hll'`` uses HyperLogLog++ with relative error ``rsd``
    for id domains too large for that; at small counts its error can exceed 5%.
    """
    zone = F.col("PULocationID").alias("revenue_zone")
    if method == "hll":
        return trips.groupBy(SERVICE_TYPE, zone).agg(
            F.approx_count_distinct("DOLocationID", rsd).cast("bigint").alias("distinct_dropoffs"),
            F.count(F.lit(1)).alias("trip_count"))
    pairs = trips.groupBy(SERVICE_TYPE, zone, "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(SERVICE_TYPE, "revenue_zone").agg(
        F.count("DOLocationID").alias("distinct_dropoffs"), F.sum("n").cast("bigint").alias("trip_count"))


def sampled_revenue_estimate(trips: DataFrame, fraction: float = 0.1, seed: int = 20240101) -> DataFrame:
    """Revenue per feed and file month estimated from a Bernoulli sample of trips.

    Each row is kept with probability ``fraction`` by a seeded per-partition random
    draw (the same sampler ``DataFrame.sample`` uses, so a rerun over the same files
    keeps the same rows), and the kept sum is scaled by ``1 / fraction``.  Kept rows
    are flagged rather than filtered, so every feed and month of the input gets a row;
    one with no kept trip is estimated as 0.  The estimate is unbiased; its standard
    deviation is ``sqrt((1 - f) / f * sum(x^2))``.
    """
    total_t = trips.schema["total_amount"].dataType
    kept = F.rand(seed) < fraction
    flagged = trips.select(SERVICE_TYPE, "src_month", F.when(kept, F.col("total_amount")).alias("kept_total"),
                           kept.alias("kept"))
    agg = flagged.groupBy(SERVICE_TYPE, "src_month").agg(
        F.count(F.when(F.col("kept"), 1)).alias("sampled_rows"),
        exact_sum("kept_total", total_t).alias("kept_sum"))
    est = F.when(F.col("sampled_rows") == 0, F.lit(0.0)).otherwise(F.col("kept_sum") / F.lit(fraction))
    return agg.select(SERVICE_TYPE, "src_month", "sampled_rows", est.alias("est_total"))


def year_over_year_revenue(trips: DataFrame, year: int, previous: int | None = None) -> DataFrame:
    """Each zone's monthly revenue in ``year`` against the same month of ``previous``.

    Both years come from one grouped pass with conditional sums; no self-join.
    """
    prev = year - 1 if previous is None else previous
    total_t = trips.schema["total_amount"].dataType
    pick = F.col("pickup_datetime")
    rows = (trips.where(pick.isNotNull() & F.year(pick).isin(prev, year))
            .select(F.col("PULocationID").alias("revenue_zone"), SERVICE_TYPE,
                    F.month(pick).cast("int").alias("month_of_year"), F.year(pick).alias("y"),
                    "total_amount"))
    for y in (prev, year):
        rows = rows.withColumn(f"t{y}", F.when(F.col("y") == y, F.col("total_amount")))
    agg = rows.groupBy("revenue_zone", SERVICE_TYPE, "month_of_year").agg(
        exact_sum(f"t{prev}", total_t).alias(f"total_{prev}"),
        exact_sum(f"t{year}", total_t).alias(f"total_{year}"))
    change = F.when(F.col(f"total_{prev}") != 0, F.col(f"total_{year}") / F.col(f"total_{prev}") - 1)
    return agg.select("revenue_zone", SERVICE_TYPE, "month_of_year", f"total_{prev}", f"total_{year}",
                      change.alias("change"))


def monthly_revenue_forecast(trips: DataFrame, season_weight: float = 0.5) -> DataFrame:
    """Next month's total revenue per pickup zone and feed.

    The history ends with the latest delivered file month ``L``; the forecast is
    for ``L + 1``.  Pickup months outside the delivered range (clock faults) are
    ignored.  Per series three signals are read from monthly totals in one grouped
    pass: the mean of the last three months (missing months count as 0), the same
    month a year before the target, and the year-over-year growth of the last three
    months.  When a year of history exists the forecast blends the trailing mean
    with the seasonal value scaled by that growth; otherwise it is the trailing mean.
    """
    total_t = trips.schema["total_amount"].dataType
    first, last = trips.agg(F.min(file_month_start("src_year", "src_month")),
                            F.max(file_month_start("src_year", "src_month"))).first()
    monthly = (trips.select(F.col("PULocationID").alias("revenue_zone"), SERVICE_TYPE,
                            month_start("pickup_datetime").alias("m"), "total_amount")
               .groupBy("revenue_zone", SERVICE_TYPE, "m")
               .agg(exact_sum("total_amount", total_t).alias("t")))
    lo, hi = (F.lit(str(v)).cast("timestamp_ntz") for v in (first, last))
    dated = monthly.where((F.col("m") >= lo) & (F.col("m") <= hi))
    target = F.add_months(hi.cast("date"), 1)
    age = F.months_between(target, F.col("m").cast("date")).cast("int")
    dated = dated.withColumn("age", age).withColumn("target", target.cast("timestamp_ntz"))

    def window_sum(lo: int, hi: int):
        return F.sum(F.when((F.col("age") >= lo) & (F.col("age") <= hi), F.col("t")))

    agg = dated.groupBy("revenue_zone", SERVICE_TYPE, "target").agg(
        F.max(F.when(F.col("age") == 1, F.col("t"))).alias("last_month_total"),
        (F.coalesce(window_sum(1, 3), F.lit(0.0)) / 3).alias("trailing_mean"),
        F.max(F.when(F.col("age") == 12, F.col("t"))).alias("same_month_last_year"),
        window_sum(1, 3).alias("recent"), window_sum(13, 15).alias("recent_last_year"),
        F.min("age").alias("newest_age"), F.max("age").alias("oldest_age"))
    growth = F.when(F.col("recent_last_year") > 0, F.col("recent") / F.col("recent_last_year"))
    seasonal = F.col("same_month_last_year") * growth
    forecast = F.when(seasonal.isNotNull(),
                      season_weight * seasonal + (1 - season_weight) * F.col("trailing_mean")
                      ).otherwise(F.col("trailing_mean"))
    method = F.when(seasonal.isNotNull(), "seasonal_blend").otherwise("trailing_mean")
    return agg.select("revenue_zone", SERVICE_TYPE, F.col("target").alias("forecast_month"),
                      "last_month_total", "trailing_mean", "same_month_last_year",
                      growth.alias("seasonal_growth"), forecast.alias("forecast_total"), method.alias("method"))


FARE_STATS_MAX_BROADCAST_ROWS = 1_000_000


MIN_ZONE_TRIPS = 20  # ordinary trips a zone needs before its own fences are used


def fare_anomaly_flags(trips: DataFrame, spread: float = 4.0, accuracy: int = 1000) -> DataFrame:
    """Trips whose fare is implausible for their distance, duration and pickup zone.

    Over ordinary trips (positive fare, distance and duration) the quartiles of fare
    per mile and fare per minute are estimated per (feed, pickup zone) and per feed,
    in one grouped pass (grouping sets).  A trip is flagged when its rate falls outside
    ``[Q1 - spread*IQR, Q3 + spread*IQR]`` of its zone, or of its feed when the zone
    has fewer than ``MIN_ZONE_TRIPS`` ordinary trips or no id; or when its fields
    contradict each other: a positive fare for a trip of no distance and no time, a
    duration that is negative or over a day, or a distance of a thousand miles or
    more.  Refunds (negative fares) are reported as such.  ``fence`` tells which
    fences applied.  The statistics are one row per zone or feed; they are broadcast
    once their row count is checked, so the hot zone's trips are never shuffled.
    """
    # A difference of wall-clock times, so the session's time zone has no say in it.
    elapsed = F.col("dropoff_datetime").cast("timestamp_ntz") - F.col("pickup_datetime").cast("timestamp_ntz")
    minutes = elapsed.cast("interval second").cast("decimal(20,6)").cast("double") / 60
    base = trips.withColumn("duration_min", minutes)
    ordinary = (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("duration_min") > 0)
    rates = base.where(ordinary).select(
        SERVICE_TYPE, "PULocationID", (F.col("fare_amount") / F.col("trip_distance")).alias("per_mile"),
        (F.col("fare_amount") / F.col("duration_min")).alias("per_minute"))
    stats = rates.groupingSets([[SERVICE_TYPE, "PULocationID"], [SERVICE_TYPE]], SERVICE_TYPE, "PULocationID").agg(
        F.percentile_approx("per_mile", [0.25, 0.75], accuracy).alias("pm"),
        F.percentile_approx("per_minute", [0.25, 0.75], accuracy).alias("pt"),
        F.count(F.lit(1)).alias("ordinary_trips"), F.grouping_id().alias("gid"))

    def fences(prefix: str) -> list:
        return [F.col("ordinary_trips").alias(f"{prefix}_trips"),
                (F.col("pm")[0] - spread * (F.col("pm")[1] - F.col("pm")[0])).alias(f"{prefix}_mile_lo"),
                (F.col("pm")[1] + spread * (F.col("pm")[1] - F.col("pm")[0])).alias(f"{prefix}_mile_hi"),
                (F.col("pt")[0] - spread * (F.col("pt")[1] - F.col("pt")[0])).alias(f"{prefix}_minute_lo"),
                (F.col("pt")[1] + spread * (F.col("pt")[1] - F.col("pt")[0])).alias(f"{prefix}_minute_hi")]

    stats = stats.checkpoint()
    zone = bounded_broadcast(stats.where("gid = 0").select(SERVICE_TYPE, "PULocationID", *fences("z")),
                             FARE_STATS_MAX_BROADCAST_ROWS)
    feed = bounded_broadcast(stats.where("gid = 1").select(SERVICE_TYPE, *fences("f")), FARE_STATS_MAX_BROADCAST_ROWS)
    j = base.join(zone, [SERVICE_TYPE, "PULocationID"], "left").join(feed, SERVICE_TYPE, "left")
    use_zone = F.coalesce(F.col("z_trips"), F.lit(0)) >= MIN_ZONE_TRIPS
    use_feed = ~use_zone & (F.coalesce(F.col("f_trips"), F.lit(0)) >= MIN_ZONE_TRIPS)

    def fence(name: str):
        return F.when(use_zone, F.col(f"z_{name}")).when(use_feed, F.col(f"f_{name}"))

    per_mile = F.col("fare_amount") / F.col("trip_distance")
    per_minute = F.col("fare_amount") / F.col("duration_min")
    checks = [
        ("refund", F.col("fare_amount") < 0),
        ("fare_without_trip", (F.col("fare_amount") > 0) & (F.col("trip_distance") == 0)
         & (F.col("duration_min") <= 0)),
        ("bad_duration", (F.col("duration_min") < 0) | (F.col("duration_min") > 24 * 60)),
        ("absurd_distance", F.col("trip_distance") >= 1000),
        ("rate_per_mile", ordinary & ((per_mile < fence("mile_lo")) | (per_mile > fence("mile_hi")))),
        ("rate_per_minute", ordinary & ((per_minute < fence("minute_lo")) | (per_minute > fence("minute_hi")))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    scope = F.when(use_zone, "zone").when(use_feed, "feed")
    return (j.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .select(SERVICE_TYPE, "src_year", "src_month", "VendorID", "pickup_datetime", "dropoff_datetime",
                    "PULocationID", "DOLocationID", "trip_distance", "duration_min", "fare_amount",
                    "total_amount", "reasons", scope.alias("fence")))


# Payment type codes and their meaning as the feeds define them.
PAYMENT_TYPES = {0: "not recorded", 1: "card", 2: "cash", 3: "no charge", 4: "dispute"}


def payment_mix(trips: DataFrame, exact: bool = True) -> DataFrame:
    """Trips, revenue and tip share per feed, pickup month and payment type.

    ``tip_share`` is the sum of tips over the sum of fares (NULL when the fares sum
    to zero or are all NULL); codes outside the known list are labelled 'other'.
    """
    codes = F.create_map(*[x for code, name in PAYMENT_TYPES.items() for x in (F.lit(code).cast("bigint"), F.lit(name))])
    label = F.when(F.col("payment_type").isNotNull(),
                   F.coalesce(F.element_at(codes, F.col("payment_type").cast("bigint")), F.lit("other")))
    tip_t, fare_t, total_t = (trips.schema[c].dataType for c in ("tip_amount", "fare_amount", "total_amount"))
    agg = (trips.select(SERVICE_TYPE, month_start("pickup_datetime").alias("revenue_month"), "payment_type",
                        "tip_amount", "fare_amount", "total_amount")
           .groupBy(SERVICE_TYPE, "revenue_month", "payment_type")
           .agg(F.count(F.lit(1)).alias("trip_count"),
                exact_sum("total_amount", total_t, exact).alias("total_amount"),
                exact_sum("tip_amount", tip_t, exact).alias("tips"),
                exact_sum("fare_amount", fare_t, exact).alias("fares")))
    share = F.when(F.col("fares") != 0, F.col("tips") / F.col("fares"))
    return agg.select(SERVICE_TYPE, "revenue_month", "payment_type", label.alias("payment_label"), "trip_count",
                      "total_amount", share.alias("tip_share"))


def airport_trip_revenue(trips: DataFrame, zones: DataFrame, exact: bool = True) -> DataFrame:
    """Trips and revenue to and from airport zones per feed and pickup month.

    A trip picked up in a zone whose service_zone is 'Airports' is 'from_airport';
    otherwise one dropped off in such a zone is 'to_airport'; other trips are not
    counted.  Trips are reduced to (pickup zone, dropoff zone, month, feed) first,
    and only that table meets the airport list, broadcast after its size check.
    """
    from tripmart.functions.measures import exact_partial_sum, from_partial, sum_of_partials
    from tripmart.operators.report import ZONE_TABLE_MAX_BROADCAST_ROWS
    total_t = trips.schema["total_amount"].dataType
    pairs = (trips.select(SERVICE_TYPE, month_start("pickup_datetime").alias("revenue_month"),
                          F.col("PULocationID").alias("pu"), F.col("DOLocationID").alias("do"), "total_amount")
             .groupBy(SERVICE_TYPE, "revenue_month", "pu", "do")
             .agg(F.count(F.lit(1)).alias("n"), exact_partial_sum("total_amount", total_t, exact).alias("t")))
    airports = bounded_broadcast(zones.where(F.col("service_zone") == "Airports")
                                 .select(F.col("LocationID").alias("zone")).distinct(), ZONE_TABLE_MAX_BROADCAST_ROWS)
    flagged = (pairs.join(airports.withColumn("pu_airport", F.lit(True)).withColumnRenamed("zone", "pu"), "pu", "left")
               .join(airports.withColumn("do_airport", F.lit(True)).withColumnRenamed("zone", "do"), "do", "left"))
    direction = (F.when(F.col("pu_airport"), "from_airport").when(F.col("do_airport"), "to_airport"))
    return (flagged.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .groupBy(SERVICE_TYPE, "revenue_month", "direction")
            .agg(F.sum("n").cast("bigint").alias("trip_count"),
                 from_partial(sum_of_partials("t"), total_t, exact).alias("total_amount")))
