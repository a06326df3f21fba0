"""Repairing a raw zone from its version history, then publishing every year of the lake."""

from __future__ import annotations

import pytest

from tripmart.plans import raw_jobs

HEADER = b"lpep_pickup_datetime,lpep_dropoff_datetime,PULocationID,total_amount\n"


def test_repair_then_publish_every_year(spark, tmp_path):
    root = str(tmp_path / "lake")
    paths = [f"raw/green/{year}/01/green_tripdata_{year}-01.parquet" for year in (2022, 2023, 2024)]
    whole = HEADER + b"2023-01-05 10:00:00,2023-01-05 10:09:00,7,12.5\n2023-01-06 10:00:00,2023-01-06 10:09:00,7,2.5\n"
    # Made-up versions: damaged files follow a readable one (2023) or stand alone (2022).
    rows = [(1, paths[1], HEADER), (2, paths[1], whole), (3, paths[1], b"PAR1 cut off"), (4, paths[0], b"<html>"), (5, paths[2], whole)]
    history = spark.createDataFrame(rows, "generation long, object_path string, content binary")
    live = history.where("generation >= 3")
    raw_jobs.land_versions(spark, live, root)

    refetch = (paths[0], 4, None, "refetch", None)
    assert {tuple(r) for r in raw_jobs.restore_readable(spark, history, root).collect()} == {refetch, (paths[1], 3, 2, "restored", 2)}
    assert (tmp_path / "lake" / paths[1]).read_bytes() == whole
    assert {tuple(r) for r in raw_jobs.restore_readable(spark, history, root).collect()} == {refetch}

    reports = raw_jobs.publish_lake(spark, root).select("report_year", "revenue_zone", "revenue_monthly_total_amount")
    assert {tuple(r) for r in reports.collect()} == {(2023, 7, 15.0), (2024, 7, 15.0)}
    assert (tmp_path / "lake" / paths[1]).read_bytes() == whole


def test_second_run_compacts_only_changed_years(spark, tmp_path, monkeypatch):
    root, compacted, compact = str(tmp_path / "lake"), [], raw_jobs.compaction.compact
    paths = [f"raw/green/{year}/01/green_tripdata_{year}-01.parquet" for year in (2022, 2023, 2024)]
    trip = b"2023-01-05 10:00:00,2023-01-05 10:09:00,7,12.5\n"  # made up for the test

    def land(*files):
        raw_jobs.land_versions(spark, spark.createDataFrame([(1, *file) for file in files], "generation long, object_path string, content binary"), root)

    def run(mode="overwrite"):
        compacted.clear()
        reports = raw_jobs.publish_lake(spark, root, mode=mode, namespace=namespace)
        return list(compacted), {(r.report_year, r.revenue_monthly_total_amount) for r in reports.collect()}

    def watched(spark, source, target, year, **more):
        if year == stop_at:
            raise OSError("made-up failure between two years")
        compacted.append(year)
        return compact(spark, source, target, year, **more)

    monkeypatch.setattr(raw_jobs.compaction, "compact", watched)
    namespace, stop_at = raw_jobs.fresh_namespace(spark, str(tmp_path / "warehouse")), 2024
    land((paths[0], b"<html>"), (paths[1], HEADER + trip), (paths[2], HEADER + trip))
    with pytest.raises(OSError):
        run()
    stop_at = None
    assert run() == ([2024], {(2023, 12.5), (2024, 12.5)})
    assert run() == ([], {(2023, 12.5), (2024, 12.5)})
    land((paths[1], HEADER + trip + trip))
    assert run("ignore") == ([2023], {(2023, 12.5), (2024, 12.5)})
    assert run() == ([], {(2023, 25.0), (2024, 12.5)})
