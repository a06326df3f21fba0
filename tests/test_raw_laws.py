"""Laws of the raw-object jobs over the real raw_objects table, checked with pandas and pyarrow."""

from __future__ import annotations

import io
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from tests.conftest import data_root, judge_bytes
from tripmart.plans import raw_jobs, trip_jobs

ROOT = data_root("sf0.1")


def _objects():
    return pd.read_parquet(os.path.join(ROOT, "raw_objects.parquet"))


def _newest():
    objs = _objects()
    return objs.loc[objs.groupby("object_path")["generation"].idxmax()]


def test_month_statuses_follow_newest_versions(spark):
    expect = {}
    for r in _newest().itertuples():
        feed, y, m = r.object_path.split("/")[1:4]
        fmt, n = judge_bytes(r.object_path, bytes(r.content))
        expect[(feed, int(y), int(m))] = ("ok", n) if fmt != "invalid" else ("invalid", None)
    got = {(r.feed, r.src_year, r.src_month): (r.status, r.row_count)
           for r in raw_jobs.skip_unreadable_months(spark, ROOT).collect()}
    assert len(got) == 48
    for key, value in got.items():
        assert value == expect.get(key, ("missing", None))


def test_converted_csv_keeps_every_row(spark):
    expect = {r.generation: len(pd.read_csv(io.BytesIO(bytes(r.content))))
              for r in _objects().itertuples() if judge_bytes(r.object_path, bytes(r.content))[0] == "csv"}
    got = {r.generation: r.row_count for r in raw_jobs.convert_csv_to_parquet(spark, ROOT).collect()}
    assert got == expect


def test_cast_to_feed_schema_keeps_rows_and_values(spark):
    files = [r for r in _objects().itertuples()
             if r.object_path.startswith("raw/yellow/") and judge_bytes(r.object_path, bytes(r.content))[0] == "parquet"]
    tables = [pq.read_table(io.BytesIO(bytes(r.content))).to_pandas() for r in files]
    got = raw_jobs.cast_to_feed_schema(spark, ROOT)
    assert got.count() == sum(len(t) for t in tables)
    sums = got.groupBy().sum("passenger_count", "fare_amount").first()
    assert sums[0] == sum(t["passenger_count"].astype(float).sum() for t in tables)
    assert abs(sums[1] - sum(t["fare_amount"].sum() for t in tables)) < 1e-6
    fees = sum(t[[c for c in t.columns if c.lower() == "airport_fee"][0]].notna().sum() for t in tables)
    assert got.where("Airport_fee IS NOT NULL").count() == fees


def test_landed_bytes_equal_live_content(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    got = {r.object_path: r.bytes for r in raw_jobs.land_raw_files(spark, ROOT, lake).collect()}
    newest = _newest()
    assert set(got) == set(newest.object_path)
    for r in newest.itertuples():
        with open(os.path.join(lake, r.object_path), "rb") as f:
            assert f.read() == bytes(r.content)
        assert got[r.object_path] == len(r.content)


def test_repartition_even_keeps_rows_in_at_most_four_files(spark):
    got = raw_jobs.repartition_even(spark, ROOT).collect()
    counts = {(r.src_year, r.src_month): r.n for r in trip_jobs.read_feeds(spark, ROOT, 2024)["yellow"]
              .groupBy("src_year", "src_month").count().withColumnRenamed("count", "n").collect()}
    assert {(r.src_year, r.src_month): r.row_count for r in got} == counts
    assert all(r.file_count == min(4, r.row_count) for r in got)


def test_fail_mode_stops_at_first_invalid_month(spark):
    import pytest

    from tripmart.plans.compaction import InvalidMonth
    with pytest.raises(InvalidMonth, match="yellow 2023-04"):
        raw_jobs.skip_unreadable_months(spark, ROOT, on_error="fail")
