"""Travel times against all shortest chains found by brute force; trip counts that single out nobody."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np

from tests.conftest import data_root
from tripmart.operators import flows
from tripmart.plans import trip_jobs

TRIP = "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, total_amount double"
START = dt.datetime(2024, 1, 1)


def _shortest(trips, zones, fewest):
    """{(from, to): (trips, minutes)} by relaxing every pair over every zone."""
    place = {zone: i for i, zone in enumerate(zones)}
    lasted: dict[tuple[int, int], list[float]] = {}
    for start, end, a, b in trips:
        if start is not None and end is not None and end > start and a in place and b in place and a != b:
            lasted.setdefault((a, b), []).append((end - start) / dt.timedelta(minutes=1))
    times = np.full((len(zones), len(zones)), np.inf)
    for (a, b), minutes in lasted.items():
        if len(minutes) >= fewest:
            times[place[a], place[b]] = statistics.median_low(minutes)
    direct = times.copy()
    for via in range(len(zones)):
        times = np.minimum(times, times[:, via, None] + times[None, via])
    times = np.where(np.isfinite(direct), direct, times)
    return {(a, b): (len(lasted.get((a, b), [])), times[i, j]) for a, i in place.items() for b, j in place.items() if a != b and np.isfinite(times[i, j])}


def _check(got, expected):
    got = {(r.from_zone, r.to_zone): (r.trips, r.minutes) for r in got.collect()}
    assert got.keys() == expected.keys()
    assert all(got[pair][0] == trips and abs(got[pair][1] - minutes) < 1e-6 for pair, (trips, minutes) in expected.items())


def test_travel_times_of_delivered_trips(spark):
    root = data_root("sf0.01")
    rows = trip_jobs.unified_trips(spark, root).select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID").collect()
    expected = _shortest(rows, [zone for zone in range(1, 264)], 5)
    assert any(trips < 5 for trips, _ in expected.values())
    _check(trip_jobs.zone_travel_times(spark, root), expected)


def test_travel_times_along_a_long_chain(spark):
    # Made-up trips: a one-way line of 12 zones, a slow direct ride that stays, and rides that count for nothing.
    legs = [(zone, zone + 1, minutes) for zone in range(1, 12) for minutes in (3, 4)] + [(1, 3, 60)] * 2 + [(5, 1, 9), (264, 1, 5), (264, 1, 5), (2, 2, 5), (2, 2, 5), (2, 1, -5), (2, 1, -4), (None, 1, 5)]
    rows = [("green", START, START + dt.timedelta(minutes=minutes), a, b, 1.0) for a, b, minutes in legs] + [("green", None, START, 2, 1, 1.0)]
    zones = spark.createDataFrame([(zone, "x") for zone in [*range(1, 13), 264]], "LocationID int, Borough string")
    got = flows.zone_travel_times(spark.createDataFrame(rows, TRIP), zones, fewest=2)
    _check(got, _shortest([(r[1], r[2], r[3], r[4]) for r in rows], list(range(1, 13)), 2))
    assert flows.zone_travel_times(spark.createDataFrame([], TRIP), zones).count() == 0


def test_flows_fall_to_the_level_that_is_large_enough(spark):
    def trips(count, day, a, b, amount=1.0):
        return [("green", None if day is None else START + dt.timedelta(days=day, minutes=i), START, a, b, amount) for i in range(count)]

    # Made-up trips: enough in a day; enough in a month; enough between boroughs; too few anywhere; without a date.
    rows = trips(3, 0, 1, 2) + trips(2, 1, 1, 2, float("nan")) + trips(2, 1, 3, 2) + trips(3, 2, 1, 1) + trips(5, 40, 9, 9)
    rows += trips(1, None, None, 9) * 4
    zones = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "LocationID int, Borough string")
    first, later = START.date(), dt.date(2024, 2, 10)
    got = flows.anonymous_trip_flows(spark.createDataFrame(rows, TRIP), zones, fewest=3)
    assert {tuple(r) for r in got.collect()} == {
        ("zone_day", "green", first, 1, 2, None, None, 3, 3.0),
        ("zone_day", "green", dt.date(2024, 1, 3), 1, 1, None, None, 3, 3.0),
        ("zone_day", "green", later, 9, 9, None, None, 5, 5.0),
        ("borough_month", "green", first, None, None, "A", "B", 4, None),
    }
    got = flows.anonymous_trip_flows(spark.createDataFrame(trips(2, 5, 1, 2) + trips(2, 6, 1, 2), TRIP), zones, fewest=3)
    assert [tuple(r) for r in got.collect()] == [("zone_month", "green", first, 1, 2, None, None, 4, 4.0)]
