"""The report's row semantics on a hand-computed case, and laws it must obey."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag
from tripmart.feeds import GREEN, YELLOW
from tripmart.operators import align, analytics, graph, report
from tripmart.plans import trip_jobs

TS = dt.datetime
GOLDEN_SCHEMA = ("pickup timestamp_ntz, PULocationID int, fare_amount double, congestion_surcharge double, "
                 "passenger_count bigint, trip_distance double")
# Trips invented for the test: duplicates, a refund, month edges, a pickup before the year and NULL keys.
GOLDEN_GREEN = [
    (TS(2024, 1, 1, 0, 0, 0), 7, 10.10, None, 1, 2.0),
    (TS(2024, 1, 31, 23, 59, 59), 7, 20.20, None, None, 4.0),
    (TS(2024, 2, 1, 0, 0, 0), 7, 5.00, 2.75, 0, 1.0),
]
GOLDEN_YELLOW = [
    (TS(2024, 1, 15, 12, 0, 0), 7, 8.00, 2.50, 2, 3.0),
    (TS(2024, 1, 15, 12, 0, 0), 7, 8.00, 2.50, 2, 3.0),
    (TS(2024, 1, 16, 9, 0, 0), 7, -8.00, -2.50, 5, 0.0),
    (TS(2023, 12, 31, 23, 50, 0), 7, 6.00, 0.00, 1, 1.5),
    (None, None, 3.00, None, None, None),
]


def _feed(spark, rows, feed):
    df = spark.createDataFrame(rows, GOLDEN_SCHEMA)
    other = ["extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]
    return df.select(F.col("pickup").alias(feed.pickup), F.col("pickup").alias(feed.dropoff), "PULocationID",
                     "fare_amount", "congestion_surcharge", "passenger_count", "trip_distance",
                     *[F.lit(None).cast("double").alias(c) for c in other],
                     F.lit(2024).alias("src_year"), F.lit(1).alias("src_month"))


@pytest.fixture()
def golden(spark):
    return align.unify({"green": _feed(spark, GOLDEN_GREEN, GREEN), "yellow": _feed(spark, GOLDEN_YELLOW, YELLOW)})


def test_golden_report(golden):
    got = {(r.revenue_zone, r.revenue_month, r.service_type): r for r in report.monthly_revenue(golden).collect()}
    expect = {
        (7, TS(2024, 1, 1), "green"): (30.30, None, 1.0, 3.0),
        (7, TS(2024, 2, 1), "green"): (5.00, 2.75, 0.0, 1.0),
        (7, TS(2024, 1, 1), "yellow"): (8.00, 2.50, 3.0, 2.0),
        (7, TS(2023, 12, 1), "yellow"): (6.00, 0.00, 1.0, 1.5),
        (None, None, "yellow"): (3.00, None, None, None),
    }
    assert set(got) == set(expect)
    for key, (fare, cong, pax, dist) in expect.items():
        r = got[key]
        assert r.revenue_monthly_fare == pytest.approx(fare)
        assert (r.revenue_monthly_congestion_surcharge is None) == (cong is None)
        if cong is not None:
            assert r.revenue_monthly_congestion_surcharge == pytest.approx(cong)
        assert r.revenue_monthly_total_amount is None
        assert (r.avg_montly_passenger_count, r.avg_montly_trip_distance) == (
            pytest.approx(pax) if pax is not None else None, pytest.approx(dist) if dist is not None else None)


def test_golden_counts(golden):
    counts = {r.service_type: r.trip_count for r in report.count_by_service(golden).collect()}
    assert counts == {"green": 3, "yellow": 5}


def test_month_start_has_no_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(TS(2018, 11, 4, 12, 0),)], "t timestamp_ntz")
        from tripmart.functions.periods import month_start
        assert df.select(month_start("t").alias("m")).first().m == TS(2018, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_does_not_depend_on_partitioning_or_feed_order(spark, root):
    frames = trip_jobs.read_feeds(spark, root, 2024)
    a = report.monthly_revenue(align.unify(frames).repartition(1))
    shuffled = {k: v.repartition(7) for k, v in frames.items()}
    b = report.monthly_revenue(align.unify(shuffled, feeds=(YELLOW, GREEN)))
    assert sorted(a.collect(), key=repr) == sorted(b.select(*a.columns).collect(), key=repr)


def test_dataframe_and_sql_counts_agree(spark, root):
    assert sorted(trip_jobs.count_by_service(spark, root).collect()) == sorted(
        trip_jobs.count_by_service_sql(spark, root).collect())


def test_case_insensitive_common_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, Fee double")
    b = spark.createDataFrame([(1, 3.0)], "k int, fee double")
    assert align.common_columns([a, b]) == ["k"]
    assert align.common_columns([a, b], case_sensitive=False) == ["k", "Fee"]


def test_union_widens_types(spark):
    a = spark.createDataFrame([(1,)], "x bigint")
    b = spark.createDataFrame([(1.5,)], "x double")
    out = align.union_feeds([a, b])
    assert out.schema["x"].dataType.simpleString() == "double"
    assert sorted(r.x for r in out.collect()) == [1.0, 1.5]


def test_merge_by_key_replaces_null_keys(spark):
    schema = "revenue_zone int, revenue_month timestamp_ntz, service_type string, v double"
    old = spark.createDataFrame([(None, None, "yellow", 1.0), (1, TS(2024, 1, 1), "green", 2.0)], schema)
    new = spark.createDataFrame([(None, None, "yellow", 5.0)], schema)
    merged = report.merge_by_key(old, new)
    assert sorted(merged.collect(), key=str) == sorted([(None, None, "yellow", 5.0), (1, TS(2024, 1, 1), "green", 2.0)],
                                                        key=str)
    assert sorted(report.merge_by_key(merged, new).collect(), key=str) == sorted(merged.collect(), key=str)


def test_rollup_levels_add_up(spark, root):
    rows = trip_jobs.revenue_rollup(spark, root).collect()
    feeds = {r.service_type: r.trip_count for r in rows if r.level == "feed"}
    for feed, n in feeds.items():
        assert n == sum(r.trip_count for r in rows if r.level == "month" and r.service_type == feed)


def test_upsert_equals_full_report_and_is_idempotent(spark, root):
    import tempfile

    from tripmart.sinks.tables import fresh_namespace, upsert_table
    full = trip_jobs.monthly_revenue_report(spark, root)
    ns = fresh_namespace(spark, tempfile.mkdtemp(prefix="wh-"))
    merged = trip_jobs.upsert_report_months(spark, root, namespace=ns)
    assert_same_bag(merged, full.toPandas())
    upsert_table(spark, f"{ns}.reports_2024", full, report.REPORT_KEYS)
    assert_same_bag(spark.table(f"{ns}.reports_2024"), full.toPandas())


def test_failed_merge_leaves_old_table(spark, root):
    import tempfile

    from tripmart.sinks.tables import fresh_namespace, publish, upsert_table
    ns = fresh_namespace(spark, tempfile.mkdtemp(prefix="wh-"))
    table = f"{ns}.reports_2024"
    full = trip_jobs.monthly_revenue_report(spark, root)
    publish(full, table)
    broken = full.withColumn("revenue_monthly_fare", F.raise_error(F.lit("merge input failed")).cast("double"))
    with pytest.raises(Exception):
        upsert_table(spark, table, broken, report.REPORT_KEYS)
    assert spark.table(table).count() == full.count()


def test_zone_flow_rank_matches_power_iteration(spark):
    # A small graph invented for the test: a self-loop, repeats, and a node without out-edges.
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5)]
    trips = spark.createDataFrame(edges, "PULocationID int, DOLocationID int")
    got = {r.zone_id: r for r in graph.zone_flow_rank(trips).collect()}
    nodes = sorted({u for e in edges for u in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in edges:
        w[idx[u], idx[v]] += 1
    r = np.full(n, 1 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n)
        for i in range(n):
            out = w[i].sum()
            if out == 0:
                nxt += 0.85 * r[i] / n
            else:
                nxt += 0.85 * r[i] * w[i] / out
        r = nxt
    for node in nodes:
        assert got[node].rank == pytest.approx(r[idx[node]], rel=1e-4)
        assert got[node].out_trips == int(w[idx[node]].sum())
    assert sum(g.rank for g in got.values()) == pytest.approx(1.0)


def test_fare_quantiles_within_rank_error(spark, root):
    trips = trip_jobs.unified_trips(spark, root, 2024)
    q = {(r.service_type, r.revenue_month): r for r in analytics.approx_fare_quantiles(trips).collect()}
    pdf = trips.select("service_type", "pickup_datetime", "fare_amount").toPandas()
    pdf["m"] = pdf["pickup_datetime"].dt.to_period("M").dt.to_timestamp()
    for (feed, month), grp in pdf.dropna(subset=["fare_amount", "m"]).groupby(["service_type", "m"]):
        vals = np.sort(grp["fare_amount"].to_numpy())
        r = q[(feed, month.to_pydatetime())]
        assert r.n_fares == len(vals)
        for qq, got in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            exact_rank = int(np.ceil(qq * len(vals)))
            lo = np.searchsorted(vals, got, "left") + 1
            hi = np.searchsorted(vals, got, "right")
            assert lo - 0.01 * len(vals) - 1 <= exact_rank <= hi + 0.01 * len(vals) + 1


def test_distinct_dropoffs_within_five_percent(spark, root):
    trips = trip_jobs.unified_trips(spark, root, 2024)
    approx = {(r.service_type, r.revenue_zone): r.distinct_dropoffs
              for r in analytics.approx_distinct_dropoffs(trips).collect()}
    exact = trips.groupBy("service_type", F.col("PULocationID").alias("z")).agg(
        F.countDistinct("DOLocationID").alias("n")).collect()
    for r in exact:
        assert abs(approx[(r.service_type, r.z)] - r.n) <= 0.05 * r.n


def test_sampled_estimate_within_bound(spark, root):
    trips = trip_jobs.unified_trips(spark, root, 2024)
    est = {(r.service_type, r.src_month): r.est_total for r in analytics.sampled_revenue_estimate(trips).collect()}
    exact = trips.groupBy("service_type", "src_month").agg(F.sum("total_amount").alias("s"),
                                                           F.sum(F.col("total_amount") ** 2).alias("q")).collect()
    for r in exact:
        assert abs(est[(r.service_type, r.src_month)] - r.s) <= 18 * np.sqrt(r.q)
    again = {(r.service_type, r.src_month): r.est_total for r in analytics.sampled_revenue_estimate(trips).collect()}
    assert again == est


def test_quality_profile_fingerprint_mode_agrees(spark, root):
    from tripmart.operators import quality
    trips = trip_jobs.unified_trips(spark, root)
    exact = sorted(quality.trip_quality_profile(trips).collect())
    assert sorted(quality.trip_quality_profile(trips, exact_copies=False).collect()) == exact
