"""Trips between zones: counts that single out nobody, and usual travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import MICRO, micro_units
from tripmart.operators.align import SERVICE_TYPE
from tripmart.operators.broadcast import bounded_broadcast

MAX_BROADCAST_ZONES = 100_000
UNKNOWN_ZONES = (264, 265)


def anonymous_trip_flows(trips: DataFrame, zones: DataFrame, fewest: int = 10) -> DataFrame:
    """Trips between places, as finely as possible without a figure that rests on fewer than ``fewest`` trips.

    Copies of a trip count once. Groups are formed per day and pair of zones, then per month and pair of zones, then per
    month and pair of boroughs; only trips of groups that are too small go on to the next level, and those left at the
    end are withheld. A total resting on fewer than ``fewest`` amounts is NULL. NULL, NaN and infinite amounts are none.

    Trips are grouped once, by day; the coarser levels add up those groups.
    """
    amount = F.col("total_amount").cast("double")
    amount = F.when(~F.isnan(amount) & (F.abs(amount) < float("inf")), amount)
    keys = [SERVICE_TYPE, "period", "pickup_zone", "dropoff_zone"]
    days = trips.dropDuplicates().select(SERVICE_TYPE, F.to_date("pickup_datetime").alias("period"), F.col("PULocationID").cast("int").alias("pickup_zone"),
                                         F.col("DOLocationID").cast("int").alias("dropoff_zone"), micro_units(amount).cast("decimal(38,0)").alias("micros"))
    days = days.groupBy(*keys).agg(F.count("*").alias("trips"), F.count("micros").alias("amounts"), F.sum("micros").alias("micros")).checkpoint()

    def merged(groups: DataFrame, by: list[str]) -> DataFrame:
        return groups.groupBy(*by).agg(F.sum("trips").alias("trips"), F.sum("amounts").alias("amounts"), F.sum("micros").alias("micros"))

    small = F.col("trips") < fewest
    months = merged(days.where(small).withColumn("period", F.trunc("period", "month")), keys)
    left = months.where(small)
    names = zones.select(F.col("LocationID").alias("zone"), F.col("Borough").alias("borough"))
    names = bounded_broadcast(names, MAX_BROADCAST_ZONES)
    for end in ("pickup", "dropoff"):
        left = left.join(names.select(F.col("zone").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough")), f"{end}_zone", "left")
    boroughs = merged(left, [SERVICE_TYPE, "period", "pickup_borough", "dropoff_borough"])

    levels = [("zone_day", days), ("zone_month", months), ("borough_month", boroughs)]
    rows = [groups.where(~small).withColumn("level", F.lit(level)) for level, groups in levels]
    every = rows[0].unionByName(rows[1]).unionByName(rows[2], allowMissingColumns=True)
    total = F.when(F.col("amounts") >= fewest, F.col("micros").cast("double") / MICRO)
    return every.select("level", SERVICE_TYPE, "period", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough", "trips", total.alias("total_amount"))


def zone_travel_times(trips: DataFrame, zones: DataFrame, fewest: int = 5, unknown: tuple[int, ...] = UNKNOWN_ZONES) -> DataFrame:
    """Usual minutes from every zone to every other, by way of other zones where too few trips ran directly.

    With ``fewest`` trips or more, the time is their median duration (the lower of two middle ones). For other pairs it is
    the least sum of such medians along any chain of zones. Pairs that no chain connects have no row. Times are added as
    whole microseconds, so the result does not depend on the order of rows.

    Trips are reduced to one row per pair of zones first. The chains then double in length with each join of that small
    table with itself, until no time falls any more; its size depends on the number of zones alone.
    """
    known = zones.where(~F.col("LocationID").isin(*unknown)).select(F.col("LocationID").cast("int").alias("zone"))
    known = bounded_broadcast(known, MAX_BROADCAST_ZONES)
    lasted = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    rides = trips.where("dropoff_datetime > pickup_datetime AND PULocationID != DOLocationID").select(
        F.col("PULocationID").cast("int").alias("from_zone"), F.col("DOLocationID").cast("int").alias("to_zone"), lasted.alias("micros"))
    for end in ("from_zone", "to_zone"):
        rides = rides.join(known.withColumnRenamed("zone", end), end, "left_semi")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY micros)").cast("long")
    direct = rides.groupBy("from_zone", "to_zone").agg(F.count("*").alias("trips"), median.alias("median")).checkpoint()

    times = direct.where(F.col("trips") >= fewest).select("from_zone", "to_zone", F.col("median").alias("micros"))
    state = None
    while True:
        onward = times.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("end"), F.col("micros").alias("more"))
        chains = times.withColumnRenamed("to_zone", "via").join(onward, "via").where("from_zone != end")
        longer = chains.select("from_zone", F.col("end").alias("to_zone"), (F.col("micros") + F.col("more")).alias("micros"))
        times = times.unionByName(longer).groupBy("from_zone", "to_zone").agg(F.min("micros").alias("micros")).checkpoint()
        before, state = state, times.agg(F.count("*"), F.sum(F.col("micros").cast("decimal(38,0)"))).first()
        if state == before:
            break
    every = times.join(direct, ["from_zone", "to_zone"], "left")
    micros = F.when(F.col("trips") >= fewest, F.col("median")).otherwise(F.col("micros"))
    return every.select("from_zone", "to_zone", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), (micros / 60e6).alias("minutes"))
