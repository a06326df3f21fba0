"""The command-line entry points for the report and compaction."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import assert_same_bag
from tripmart.plans import cli, raw_jobs, trip_jobs
from tripmart.sinks.tables import fresh_namespace


def test_report_command_publishes_and_counts(spark, root, capsys):
    ns = fresh_namespace(spark, tempfile.mkdtemp(prefix="wh-"))
    args = ["report", "--input_green", os.path.join(root, "green_tripdata.parquet"),
            "--input_yellow", os.path.join(root, "yellow_tripdata.parquet"), "--output", f"{ns}.reports_2024",
            "--year", "2024"]
    cli.main(args)
    printed = capsys.readouterr().out
    counts = {r.service_type: r.trip_count for r in trip_jobs.count_by_service(spark, root).collect()}
    assert f"green: {counts['green']} trips" in printed and f"yellow: {counts['yellow']} trips" in printed
    assert_same_bag(spark.table(f"{ns}.reports_2024"), trip_jobs.monthly_revenue_report(spark, root).toPandas())
    with pytest.raises(AnalysisException):
        cli.main(args)


def test_compact_command(spark, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lake = tempfile.mkdtemp(prefix="lake-")
    raw_jobs.land_live(spark, root, lake)
    curated = tempfile.mkdtemp(prefix="curated-")
    cli.main(["compact", "--input_green", lake, "--input_yellow", lake, "--output_green", curated,
              "--output_yellow", curated, "--year", "2024", "--files_per_month", "0"])
    out = capsys.readouterr().out
    assert "| ok" in out or "|ok" in out.replace(" ", "")
    assert spark.read.parquet(os.path.join(curated, "pq", "yellow")).count() > 0
