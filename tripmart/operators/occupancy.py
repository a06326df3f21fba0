"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.align import SERVICE_TYPE


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per feed and day, the most trips under way at one instant and the first instant with that many.

    A trip counts from its pickup until just before its dropoff, on every day it touches. Trips without both times,
    or that end no later than they start, are never under way.

    Trips are reduced to one change of the count per feed and instant before anything is ordered. A day starts with
    the trips still running from the day before, so days are counted apart and no task sees a feed's whole history.
    """
    pickup, dropoff = (F.col(c).cast("timestamp_ntz") for c in ("pickup_datetime", "dropoff_datetime"))
    # A dropoff at midnight closes the day before.
    last_day = (dropoff - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    change = F.explode(F.array(
        F.struct(pickup.cast("date").alias("day"), pickup.alias("instant"), F.lit(1).alias("change")),
        F.struct(last_day.alias("day"), dropoff.alias("instant"), F.lit(-1).alias("change"))))
    changes = (trips.where(dropoff > pickup).select(SERVICE_TYPE, change.alias("c")).select(SERVICE_TYPE, "c.*")
               .groupBy(SERVICE_TYPE, "day", "instant").agg(F.sum("change").alias("change")))

    by_day = Window.partitionBy(SERVICE_TYPE).orderBy("day")
    overnight = (changes.groupBy(SERVICE_TYPE, "day").agg(F.sum("change").alias("change"))
                 .select(SERVICE_TYPE, "day", F.sum("change").over(by_day).alias("running"),
                         F.lead("day").over(by_day).alias("next_day")).where("running > 0"))
    opening = (overnight.select(SERVICE_TYPE, F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("day"), "running")
               .select(SERVICE_TYPE, "day", F.col("day").cast("timestamp_ntz").alias("instant"), F.col("running").alias("change")))

    day = Window.partitionBy(SERVICE_TYPE, "day")
    levels = changes.unionByName(opening).withColumn("level", F.sum("change").over(day.orderBy("instant")))
    peaks = levels.withColumn("peak_trips", F.max("level").over(day)).where("level = peak_trips")
    return peaks.groupBy(SERVICE_TYPE, "day", "peak_trips").agg(F.min("instant").alias("peak_time"))
