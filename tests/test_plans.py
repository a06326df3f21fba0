"""Physical plans: shuffles, pruning, pushdown, broadcasts and no Python on trip rows."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

from tripmart.operators import quality
from tripmart.plans import trip_jobs
from tripmart.sinks.curated import write_months
from tripmart.sources.curated import read_year


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_has_one_exchange_pruned_scans_and_no_python(spark, root):
    text = plan(trip_jobs.monthly_revenue_report(spark, root))
    exchanges = re.findall(r"^\(\d+\) (?:Broadcast)?Exchange", text, re.M)
    assert len(exchanges) == 1
    assert text.count("EqualTo(src_year,2024)") == 2
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == 2 and all("VendorID" not in s and "DOLocationID" not in s for s in schemas)
    assert "EvalPython" not in text and "SortMergeJoin" not in text


def test_zone_lookups_are_broadcast_after_aggregation(spark, root):
    for job in (trip_jobs.revenue_by_borough, trip_jobs.zone_reference_check, trip_jobs.airport_trip_revenue,
                trip_jobs.fare_anomaly_flags):
        text = plan(job(spark, root))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, job.__name__


def test_top_zones_limit_runs_before_the_final_sort(spark, root):
    assert "WindowGroupLimit" in plan(trip_jobs.top_zones_by_revenue(spark, root))


def test_year_read_lists_only_that_year(spark, root):
    feed_root = os.path.join(tempfile.mkdtemp(prefix="cur-"), "pq", "green")
    write_months(trip_jobs.read_feeds(spark, root)["green"], feed_root, files_per_month=1)
    text = plan(read_year(spark, feed_root, 2024))
    assert "src_year=2024" in text and "src_year=2023" not in text


def test_quality_profile_compares_only_rows_with_a_repeated_hash(spark):
    # Trips made up for the test: 0.0 and -0.0 are equal, as are two NaN and two NULL; the last two rows are single.
    rows = [(1, 0.0), (1, -0.0), (2, float("nan")), (2, float("nan")), (3, None), (3, None), (3, None), (4, None), (None, 4.0)]
    trips = spark.createDataFrame(rows, "PULocationID int, fare_amount double").selectExpr(
        "'green' AS service_type", "2024 AS src_year", "1 AS src_month", "timestamp_ntz'2024-01-05 10:00:00' AS pickup_datetime",
        "timestamp_ntz'2024-01-05 10:10:00' AS dropoff_datetime", "1.0D AS passenger_count", "*")
    profile = quality.trip_quality_profile(trips)
    assert [(row["row_count"], row["null_zone"], row["extra_copies"]) for row in profile.collect()] == [(9, 1, 4)]
    assert "LeftSemi" in plan(profile)
