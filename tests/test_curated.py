"""Curated-zone reads and writes: layouts, year selection, month overwrite, files per month."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tripmart.sinks.curated import overwrite_month, write_months
from tripmart.sources.curated import read_month, read_year

SCHEMA = "trip int, pickup timestamp_ntz, src_year int, src_month int"
# Rows invented for the test: a 2023 file holding a 2024 pickup, and repeated rows.
ROWS = [(1, dt.datetime(2024, 1, 1, 0, 5), 2023, 12), (2, dt.datetime(2024, 1, 3), 2024, 1),
        (2, dt.datetime(2024, 1, 3), 2024, 1), (3, dt.datetime(2024, 2, 9), 2024, 2),
        (4, dt.datetime(2024, 5, 1), 2024, 5), (5, dt.datetime(2024, 5, 2), 2024, 5)]


def test_year_from_partitioned_layout_excludes_other_years(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cur-"), "pq", "green")
    write_months(spark.createDataFrame(ROWS, SCHEMA), root)
    got = read_year(spark, root, 2024)
    assert sorted((r.trip, r.src_month) for r in got.collect()) == [(2, 1), (2, 1), (3, 2), (4, 5), (5, 5)]
    assert got.schema["src_year"].dataType.simpleString() == "int"


def test_year_from_plain_layout(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cur-"), "pq", "green")
    df = spark.createDataFrame(ROWS, SCHEMA)
    for (y, m) in {(r[2], r[3]) for r in ROWS}:
        df.where((F.col("src_year") == y) & (F.col("src_month") == m)).drop("src_year", "src_month").write.parquet(
            os.path.join(root, f"{y:04d}", f"{m:02d}"))
    got = read_year(spark, root, 2024)
    assert sorted((r.trip, r.src_year, r.src_month) for r in got.collect()) == [
        (2, 2024, 1), (2, 2024, 1), (3, 2024, 2), (4, 2024, 5), (5, 2024, 5)]
    assert sorted(r.trip for r in read_month(spark, os.path.join(root, "2024", "05")).collect()) == [4, 5]


def test_overwrite_one_month_and_empty_month(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cur-"), "pq", "yellow")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_months(df, root)
    jan = os.path.join(root, "src_year=2024", "src_month=1")
    before = sorted(os.listdir(jan))
    overwrite_month(df.where("trip = 4"), root, 2024, 5)
    assert sorted(r.trip for r in read_year(spark, root, 2024).collect()) == [2, 2, 3, 4]
    assert sorted(os.listdir(jan)) == before
    overwrite_month(df.where("trip = 99"), root, 2024, 2)
    assert sorted(r.trip for r in read_year(spark, root, 2024).collect()) == [2, 2, 4]


def test_at_most_n_files_per_month(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cur-"), "pq", "yellow")
    many = spark.range(1000).select(F.col("id").cast("int").alias("trip"), F.lit(None).cast("timestamp_ntz").alias(
        "pickup"), F.lit(2024).alias("src_year"), (F.col("id") % 3 + 1).cast("int").alias("src_month"))
    write_months(many.unionByName(spark.createDataFrame([(7, None, 2024, 4)], SCHEMA)), root, files_per_month=4)
    for m, expect in ((1, 4), (2, 4), (3, 4), (4, 1)):
        files = [f for f in os.listdir(os.path.join(root, "src_year=2024", f"src_month={m}")) if f.endswith(".parquet")]
        assert len(files) == expect
    assert read_year(spark, root, 2024).count() == 1001


def test_files_sized_from_bytes(spark):
    from tripmart.sinks.curated import files_for_bytes
    assert files_for_bytes({(2024, 1): 10, (2024, 2): 1000}, target_file_bytes=100) == {(2024, 1): 1, (2024, 2): 10}
    root = os.path.join(tempfile.mkdtemp(prefix="cur-"), "pq", "yellow")
    many = spark.range(2000).select(F.col("id").cast("int").alias("trip"), F.lit(None).cast("timestamp_ntz").alias(
        "pickup"), F.lit(2024).alias("src_year"), (F.col("id") % 2 + 1).cast("int").alias("src_month"))
    write_months(many, root, periods=[(2024, 1), (2024, 2)], files_by_period={(2024, 1): 2, (2024, 2): 7})
    for m, expect in ((1, 2), (2, 7)):
        files = [f for f in os.listdir(os.path.join(root, "src_year=2024", f"src_month={m}")) if f.endswith(".parquet")]
        assert len(files) == expect
    assert read_year(spark, root, 2024).count() == 2000


def test_roundtrip_check_detects_changes(spark):
    from tripmart.operators.quality import roundtrip_check
    df = spark.createDataFrame(ROWS + [(None, None, 2024, 1), (6, None, 2024, 2)], SCHEMA)
    same = {(r.src_year, r.src_month): r.same_rows for r in roundtrip_check(df, df.repartition(3), [
        "src_year", "src_month"]).collect()}
    assert all(same.values())
    # Changed bags invented for the test: one copy of a repeated row dropped, NULL moved to another column.
    changed = df.where("trip IS NULL OR trip <> 2").unionByName(spark.createDataFrame([(2, dt.datetime(2024, 1, 3), 2024, 1)],
                                                                            SCHEMA))
    moved = df.where("trip IS NULL OR trip <> 6").unionByName(spark.createDataFrame([(None, dt.datetime(2024, 2, 9), 2024, 2)],
                                                                          SCHEMA))
    r1 = {(r.src_month): (r.rows_in, r.rows_out, r.same_rows) for r in roundtrip_check(df, changed, [
        "src_year", "src_month"]).collect() if r.src_year == 2024}
    assert r1[1] == (3, 2, False) and r1[2][2] is True
    r2 = {r.src_month: r.same_rows for r in roundtrip_check(df, moved, ["src_year", "src_month"]).collect()
          if r.src_year == 2024}
    assert r2[2] is False and r2[1] is True
