"""Trips under way against a count at every instant; expected fares against the feed's median."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans import trip_jobs
from tripmart.operators import fares, occupancy
from tests.conftest import data_root


def test_peaks_equal_a_count_at_every_instant(spark):
    start = dt.datetime(2024, 1, 1)
    spans = [(0, 30), (0, 30), (10, 1440), (1430, 1450), (1440, 1441), (1400, 6000), (50, 50), (60, 20), (None, 5), (7, None), (2880, 2890)]
    rows = [("green", *[None if m is None else start + dt.timedelta(minutes=m) for m in span]) for span in spans]
    trips = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    known = [(a, b) for a, b in spans if a is not None and b is not None and b > a]
    expected = set()
    for day in range(5):
        levels = [(sum(a <= m < b for a, b in known), -m) for m in range(day * 1440, (day + 1) * 1440)]
        peak, minute = max(levels)
        if peak:
            expected.add(("green", (start + dt.timedelta(days=day)).date(), peak, start - dt.timedelta(minutes=minute)))
    assert {tuple(row) for row in occupancy.peak_trips_under_way(trips).collect()} == expected


def test_expected_fares_halve_the_error_of_the_median(spark, root):
    new = trip_jobs.expected_fares(spark, root).toPandas()
    trips = trip_jobs.unified_trips(spark, root)
    old = trips.where("src_year < 2024 OR src_month < 10").groupBy("service_type").agg(F.median("fare_amount")).collect()
    assert len(new) == trips.where("src_year = 2024 AND src_month >= 10").count()
    assert new.expected_fare.notna().all()
    for feed, median in old:
        rows = new[(new.service_type == feed) & new.fare_amount.notna()]
        error = (rows.expected_fare - rows.fare_amount).abs().median()
        assert error <= 0.5 * (rows.fare_amount - median).abs().median()


def test_saved_fares_serve_odd_trips(spark, tmp_path):
    schema = "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double"
    noon = dt.datetime(2024, 1, 1, 12)
    past = [("green", noon, noon + dt.timedelta(minutes=10), 2.0, 12.0)] * 20 + [("green", None, None, None, float("nan"))]
    fares.learn(spark.createDataFrame(past, schema), str(tmp_path / "model"))
    odd = [("green", None, None, None, None), ("blue", noon, noon, float("nan"), 1.0), ("green", noon, noon, -3.0, None)]
    assert [row.expected_fare for row in fares.expect(spark.createDataFrame(odd, schema), str(tmp_path / "model")).collect()] == [12.0] * 3
    fares.learn(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert [row.expected_fare for row in fares.expect(spark.createDataFrame(odd, schema), str(tmp_path / "none")).collect()] == [0.0] * 3
