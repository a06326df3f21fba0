"""Queries without SQL checked against brute-force computations in pandas, pyarrow and numpy."""

from __future__ import annotations

import datetime as dt
import io
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, judge_bytes
from tripmart.operators import analytics, graph
from tripmart.plans import raw_jobs, trip_jobs

ROOT01 = "sf0.1"


def _raw_rows(root):
    return pd.read_parquet(os.path.join(root, "raw_objects.parquet"))


def test_classification_matches_pyarrow(spark):
    root = data_root(ROOT01)
    expect = {r.generation: judge_bytes(r.object_path, bytes(r.content)) for r in _raw_rows(root).itertuples()}
    got = {r.generation: (r.format, r.row_count) for r in raw_jobs.classify_raw_files(spark, root).collect()}
    assert got == expect


def test_schema_drift_matches_footers(spark):
    root = data_root(ROOT01)
    got = {}
    for r in raw_jobs.schema_drift_report(spark, root).collect():
        got.setdefault(r.generation, []).append((r.position, r.column_name))
    for r in _raw_rows(root).itertuples():
        if judge_bytes(r.object_path, bytes(r.content))[0] == "parquet":
            names = pq.ParquetFile(io.BytesIO(bytes(r.content))).schema_arrow.names
            assert sorted(got[r.generation]) == list(enumerate(names, start=1))


def test_csv_scan_matches_pandas(spark):
    root = data_root(ROOT01)
    got = raw_jobs.scan_csv_typed(spark, root).toPandas()
    frames = []
    for r in _raw_rows(root).itertuples():
        if r.object_path.startswith("raw/yellow/") and judge_bytes(r.object_path, bytes(r.content))[0] == "csv":
            df = pd.read_csv(io.BytesIO(bytes(r.content)))
            df.columns = [c if c.lower() != "airport_fee" else "Airport_fee" for c in df.columns]
            df["object_path"] = r.object_path
            frames.append(df)
    expect = pd.concat(frames, ignore_index=True)
    assert len(got) == len(expect)
    for col in ("fare_amount", "total_amount", "PULocationID", "passenger_count", "Airport_fee"):
        a = got.groupby("object_path")[col].sum().sort_index()
        b = expect.groupby("object_path")[col].sum().sort_index()
        assert np.allclose(a.to_numpy(dtype=float), b.to_numpy(dtype=float))
    a = pd.to_datetime(got["tpep_pickup_datetime"]).sort_values().reset_index(drop=True)
    b = pd.to_datetime(expect["tpep_pickup_datetime"]).sort_values().reset_index(drop=True)
    assert (a == b).all()


def test_zone_rank_on_trip_graph_matches_numpy(spark, root):
    trips = trip_jobs.unified_trips(spark, root, 2024)
    got = {r.zone_id: r.rank for r in graph.zone_flow_rank(trips).collect()}
    pdf = trips.select("PULocationID", "DOLocationID").toPandas().dropna()
    nodes = sorted(set(pdf.PULocationID) | set(pdf.DOLocationID))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    np.add.at(w, (pdf.PULocationID.map(idx).to_numpy(), pdf.DOLocationID.map(idx).to_numpy()), 1)
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(500):
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ share) + 0.85 * r[out == 0].sum() / n
    for node, i in idx.items():
        assert got[int(node)] == pytest.approx(r[i], rel=1e-4)


def test_fare_flags_on_planted_trips(spark):
    base = dt.datetime(2024, 3, 1, 8, 0)
    # Trips invented for the test: forty ordinary trips in zone 5, then one of each fault.
    rows = [(base, base + dt.timedelta(minutes=10 + i % 5), 5, 2.0 + (i % 3) * 0.1, 12.0 + i % 4) for i in range(40)]
    rows += [(base, base + dt.timedelta(minutes=12), 5, 2.0, 400.0),    # far too dear per mile and minute
             (base, base + dt.timedelta(minutes=10), 5, 2.0, -12.0),    # refund
             (base, base, 5, 0.0, 30.0),                                # fare without distance or time
             (base, base - dt.timedelta(minutes=5), 5, 1.0, 8.0),       # dropoff before pickup
             (base, base + dt.timedelta(minutes=30), 5, 1500.0, 50.0)]  # absurd distance
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                     "PULocationID int, trip_distance double, fare_amount double")
    trips = df.select("*", F.lit("yellow").alias("service_type"), F.lit(2024).alias("src_year"),
                      F.lit(3).alias("src_month"), F.lit(1).alias("VendorID"), F.lit(7).alias("DOLocationID"),
                      F.col("fare_amount").alias("total_amount"))
    flagged = {r.fare_amount: set(r.reasons) for r in analytics.fare_anomaly_flags(trips).collect()}
    assert "rate_per_mile" in flagged[400.0]
    assert "refund" in flagged[-12.0]
    assert "fare_without_trip" in flagged[30.0]
    assert "bad_duration" in flagged[8.0]
    assert "absurd_distance" in flagged[50.0]
    assert not any(v for k, v in flagged.items() if 12.0 <= k <= 15.0)


def test_forecast_error_on_held_out_month_is_under_half(spark, root):
    trips = trip_jobs.unified_trips(spark, root)
    history = trips.where((F.col("src_year") < 2024) | (F.col("src_month") < 12))
    fc = analytics.monthly_revenue_forecast(history).where(F.col("revenue_zone").isNotNull()).toPandas()
    assert (fc["forecast_month"] == pd.Timestamp(2024, 12, 1)).all()
    actual = (trip_jobs.report_all_years(spark, root).where(F.col("revenue_month") == F.lit("2024-12-01").cast(
        "timestamp_ntz")).select("revenue_zone", "service_type", "revenue_monthly_total_amount").toPandas())
    j = fc.merge(actual, on=["revenue_zone", "service_type"], how="inner")
    big = j[j["revenue_monthly_total_amount"] > j["revenue_monthly_total_amount"].quantile(0.5)]
    err = (big["forecast_total"] - big["revenue_monthly_total_amount"]).abs().sum()
    zero = big["revenue_monthly_total_amount"].abs().sum()
    assert err < 0.5 * zero


def test_fare_flags_fall_back_to_feed_fences(spark):
    base = dt.datetime(2024, 3, 1, 8, 0)
    # Trips invented for the test: zone 5 is busy, zone 9 has two trips, one of them far too dear.
    rows = [(base, base + dt.timedelta(minutes=10 + i % 5), 5, 2.0 + (i % 3) * 0.1, 12.0 + i % 4) for i in range(40)]
    rows += [(base, base + dt.timedelta(minutes=10), 9, 2.0, 13.0), (base, base + dt.timedelta(minutes=10), 9, 2.0, 500.0)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                     "PULocationID int, trip_distance double, fare_amount double")
    trips = df.select("*", F.lit("yellow").alias("service_type"), F.lit(2024).alias("src_year"),
                      F.lit(3).alias("src_month"), F.lit(1).alias("VendorID"), F.lit(7).alias("DOLocationID"),
                      F.col("fare_amount").alias("total_amount"))
    flagged = {r.fare_amount: (set(r.reasons), r.fence) for r in analytics.fare_anomaly_flags(trips).collect()}
    assert flagged[500.0] == ({"rate_per_mile", "rate_per_minute"}, "feed")
    assert 13.0 not in flagged
