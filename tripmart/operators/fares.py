"""What a trip should cost, learnt from past trips.

The model is a tariff per feed (a base fare, a rate per mile and a rate per minute) and, for trips whose distance or
duration is unknown or absurd, median fares. It is saved as Parquet and applied to new files without learning again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.align import SERVICE_TYPE

MAX_MILES = 100
MAX_MINUTES = 300
STEPS = 20  # steps of distance and duration per power of e, for the medians
MEDIANS = {1: [SERVICE_TYPE, "distance"], 2: [SERVICE_TYPE, "duration"], 3: [SERVICE_TYPE], 7: []}  # by grouping id


def _measured(trips: DataFrame) -> DataFrame:
    """``trips`` with miles and minutes, NULL where they are not plausible, and their steps."""
    def plausible(value: Column, limit: int) -> Column:
        return F.when((value > 0) & (value < limit), value)

    elapsed = F.col("dropoff_datetime").cast("timestamp_ntz") - F.col("pickup_datetime").cast("timestamp_ntz")
    minutes = elapsed.cast("interval second").cast("decimal(20,6)").cast("double") / 60
    measured = trips.withColumns({"miles": plausible(F.col("trip_distance").cast("double"), MAX_MILES),
                                  "minutes": plausible(minutes, MAX_MINUTES)})
    return measured.withColumns({"distance": F.floor(F.log1p("miles") * STEPS), "duration": F.floor(F.log1p("minutes") * STEPS)})


def _tariffs(counted: DataFrame, passes: int) -> DataFrame:
    """Base fare and rates per feed with the least absolute error, by reweighted least squares.

    Each pass sums over the counted trips in Spark; the driver solves three equations per feed.
    """
    spark = counted.sparkSession
    schema = f"{SERVICE_TYPE} string, base double, per_mile double, per_minute double"
    terms = {"one": F.lit(1.0), "miles": F.col("miles"), "minutes": F.col("minutes"), "fare": F.col("fare")}
    pairs = [(a, b) for a in list(terms)[:3] for b in terms]
    tariffs, weight = spark.createDataFrame([], schema), F.col("trips").cast("double")
    for _ in range(passes):
        sums = counted.join(F.broadcast(tariffs), SERVICE_TYPE, "left").groupBy(SERVICE_TYPE).agg(
            *[F.sum(weight * terms[a] * terms[b]).alias(f"{a}_{b}") for a, b in pairs])
        rows = []
        for row in sums.collect():
            equations = np.array([row[f"{a}_{b}"] for a, b in pairs]).reshape(3, 4)
            rows.append((row[SERVICE_TYPE], *np.linalg.lstsq(equations[:, :3], equations[:, 3], rcond=None)[0].tolist()))
        tariffs = spark.createDataFrame(rows, schema)
        error = F.abs(F.col("fare") - F.col("base") - F.col("per_mile") * F.col("miles") - F.col("per_minute") * F.col("minutes"))
        weight = F.col("trips") / F.greatest(error, F.lit(0.1))
    return tariffs


def learn(trips: DataFrame, folder: str, min_trips: int = 20, passes: int = 10) -> None:
    """Save the tariffs and median fares of ``trips`` to ``folder``; steps with fewer than ``min_trips`` get no median.

    Trips are first counted by tenths of a mile, minutes and tenths of the fare's unit, so they are read once and no
    group of trips is gathered in one task.
    """
    fare = F.round(F.col("fare_amount").cast("double"), 1)
    keys = [SERVICE_TYPE, "distance", "duration", F.round("miles", 1).alias("miles"), F.round("minutes").alias("minutes")]
    counted = (_measured(trips).where(F.abs("fare_amount") < float("inf"))
               .groupBy(*keys, fare.alias("fare")).agg(F.count(F.lit(1)).alias("trips")).checkpoint())
    tariffs = _tariffs(counted.where("miles IS NOT NULL AND minutes IS NOT NULL AND fare > 0"), passes)
    medians = counted.groupingSets(list(MEDIANS.values()), SERVICE_TYPE, "distance", "duration").agg(
        F.grouping_id().alias("level"), F.sum("trips").alias("trips"),
        F.percentile("fare", F.lit(0.5), F.col("trips")).alias("median"))
    medians = medians.where((F.col("trips") >= min_trips) | (F.col("level") >= 3))
    medians.join(F.broadcast(tariffs), SERVICE_TYPE, "left").coalesce(1).write.parquet(folder)


def expect(trips: DataFrame, folder: str) -> DataFrame:
    """``trips`` with ``expected_fare`` from the model in ``folder``; 0 if the model has seen no trip.

    A feed has at most some 200 steps, so the model can be sent to every executor.
    """
    model = trips.sparkSession.read.parquet(folder)
    result = _measured(trips)
    for level, keys in MEDIANS.items():
        rates = ["base", "per_mile", "per_minute"] if level == 3 else []
        medians = F.broadcast(model.where(F.col("level") == level).select(*keys, *rates, F.col("median").alias(f"median_{level}")))
        result = result.join(medians, keys or F.lit(True), "left")
    by_tariff = F.col("base") + F.col("per_mile") * F.col("miles") + F.col("per_minute") * F.col("minutes")
    expected = F.coalesce(by_tariff, *[f"median_{level}" for level in MEDIANS], F.lit(0.0))
    return result.select(*trips.columns, expected.alias("expected_fare"))
