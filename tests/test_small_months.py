"""A month with few rows gets one file per row, up to the files asked for."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.sinks.curated import write_months


def test_small_months_fill_their_files(spark, tmp_path):
    rows = [(2024, month, value) for month in range(1, 13) for value in range(month)]
    write_months(spark.createDataFrame(rows, "src_year int, src_month int, value int"), str(tmp_path / "months"))
    back = spark.read.parquet(str(tmp_path / "months")).withColumn("file", F.col("_metadata.file_path"))
    assert {tuple(r) for r in back.select("src_year", "src_month", "value").collect()} == set(rows)
    found = back.groupBy("src_month").agg(F.countDistinct("file"), F.count("*")).collect()
    assert {tuple(r) for r in found} == {(month, min(4, month), month) for month in range(1, 13)}
