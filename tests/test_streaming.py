"""Streaming jobs over trip files arriving in waves, stopped and restarted between them."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_bag
from tripmart.feeds import TRIP_TABLES
from tripmart.operators import align, report
from tripmart.plans import stream_jobs, trip_jobs
from tripmart.session import read_table
from tripmart.streaming import trips


def _waves(spark, root, folder, waves=3):
    """Write each trip table to ``folder`` in ``waves`` parts, yielding after each part lands."""
    tables = {name: read_table(spark, root, table) for name, table in TRIP_TABLES.items()}
    for w in range(waves):
        for name, df in tables.items():
            part = df.where(F.pmod(F.col("src_month") + F.col("src_year"), F.lit(waves)) == w)
            part.write.parquet(os.path.join(folder, f"{name}_wave{w}"))
        yield w


def test_counts_and_report_equal_batch_across_restarts(spark, root):
    base = tempfile.mkdtemp(prefix="stream-")
    arrivals = os.path.join(base, "arrivals")
    schemas = trips.table_schemas(spark, root)
    for _ in _waves(spark, root, arrivals):
        # A fresh stream per wave: each run resumes from the checkpoint of the previous one.
        frames = {n: trips.trip_stream(spark, os.path.join(arrivals, f"{n}_wave*"), "*.parquet", schemas[n])
                  for n in TRIP_TABLES}
        stream = align.unify(frames)
        counts = trips.run_trip_counts(spark, stream, os.path.join(base, "ck-counts"), os.path.join(base, "counts"))
        rep = trips.run_revenue_report(spark, stream, 2024, os.path.join(base, "ck-report"), os.path.join(base, "rep"))
    assert sorted(counts.collect()) == sorted(trip_jobs.sql_over_trips_view(spark, root).collect())
    assert_same_bag(rep.select(*report.REPORT_COLUMNS), trip_jobs.monthly_revenue_report(spark, root).toPandas())
    # A run with no new files changes nothing.
    again = trips.run_trip_counts(spark, stream, os.path.join(base, "ck-counts"), os.path.join(base, "counts"))
    assert sorted(again.collect()) == sorted(counts.collect())


def test_tables_of_several_part_files(spark, root):
    folder = tempfile.mkdtemp(prefix="parts-")
    for table, parts in zip(TRIP_TABLES.values(), (1, 3), strict=True):
        read_table(spark, root, table).repartition(parts).write.parquet(os.path.join(folder, f"{table}.parquet"))
    for tables in (root, folder):
        counts = stream_jobs.streaming_trip_counts(spark, tables)
        assert sorted(counts.collect()) == sorted(trip_jobs.sql_over_trips_view(spark, root).collect())
        rep = stream_jobs.streaming_revenue_report(spark, tables)
        assert_same_bag(rep.select(*report.REPORT_COLUMNS), trip_jobs.monthly_revenue_report(spark, root).toPandas())


def test_incremental_report_replaces_vanished_month(spark):
    import datetime as dt

    from tripmart.streaming import raw_zone
    base = tempfile.mkdtemp(prefix="incr-")
    curated = os.path.join(base, "curated")
    report_dir = os.path.join(base, "report")
    schema = "pickup timestamp_ntz, PULocationID int, total_amount double, src_year int, src_month int"
    cols = [c for _, c in report.REVENUE_SUMS if c != "total_amount"] + [c for _, c in report.TRIP_MEANS]

    def write_month(rows, batch_id):
        # Trips invented for the test: the file of 2024-03 first holds a February pickup, then only March ones.
        df = spark.createDataFrame(rows, schema)
        df = df.select(F.col("pickup").alias("tpep_pickup_datetime"), "*", *[F.lit(1.0).alias(c) for c in cols])
        df.drop("pickup").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "src_year", "src_month").parquet(os.path.join(curated, "pq", "yellow"))
        statuses = spark.createDataFrame([("yellow", 2024, 3, "parquet", "ok", len(rows))],
                                         "feed string, src_year int, src_month int, format string, status string, "
                                         "row_count bigint")
        months = raw_zone.refresh_partials(spark, curated, 2024, statuses, batch_id)
        raw_zone.refresh_report(spark, curated, 2024, report_dir, months)
        return {(r.revenue_month, r.revenue_zone) for r in raw_zone.read_report(spark, report_dir).collect()}

    first = write_month([(dt.datetime(2024, 2, 28), 1, 5.0, 2024, 3), (dt.datetime(2024, 3, 2), 2, 7.0, 2024, 3)], 0)
    assert first == {(dt.datetime(2024, 2, 1), 1), (dt.datetime(2024, 3, 1), 2)}
    second = write_month([(dt.datetime(2024, 3, 5), 2, 9.0, 2024, 3)], 1)
    assert second == {(dt.datetime(2024, 3, 1), 2)}


def test_version_landing_keeps_newest_and_resumes(spark):
    import datetime as dt

    from tripmart.streaming import raw_zone
    base = tempfile.mkdtemp(prefix="land-stream-")
    arrivals, lake, ck = (os.path.join(base, d) for d in ("arrivals", "lake", "ck"))
    path = "raw/yellow/2024/01/yellow_tripdata_2024-01.parquet"
    schema = raw_zone.RAW_OBJECT_SCHEMA

    def arrive(name, rows):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(arrivals, name))

    # Versions invented for the test: generation 2 lands first, then an older generation 1 arrives late.
    arrive("w1", [(2, path, "u", dt.datetime(2024, 3, 1), bytearray(b"second"))])
    raw_zone.land_versions(spark, os.path.join(arrivals, "*"), lake, ck)
    target = os.path.join(lake, path)
    stamp = os.stat(target).st_mtime_ns
    arrive("w2", [(1, path, "u", dt.datetime(2024, 2, 1), bytearray(b"first"))])
    raw_zone.land_versions(spark, os.path.join(arrivals, "*"), lake, ck)
    raw_zone.land_versions(spark, os.path.join(arrivals, "*"), lake, ck)
    with open(target, "rb") as f:
        assert f.read() == b"second"
    assert os.stat(target).st_mtime_ns == stamp
    state = raw_zone.landed_state(spark, lake).collect()
    assert [(r.object_path, r.generation, r.bytes) for r in state] == [(path, 2, 6)]


def test_live_counts_pick_up_new_files(spark, root):
    base = tempfile.mkdtemp(prefix="live-")
    arrivals = os.path.join(base, "arrivals")
    schemas = trips.table_schemas(spark, root)
    waves = _waves(spark, root, arrivals, waves=2)
    next(waves)
    frames = {n: trips.trip_stream(spark, os.path.join(arrivals, f"{n}_wave*"), "*.parquet", schemas[n])
              for n in TRIP_TABLES}
    query = trips.start_trip_counts(align.unify(frames), os.path.join(base, "ck"), os.path.join(base, "res"),
                                    every="1 second")
    try:
        query.processAllAvailable()
        next(waves)
        query.processAllAvailable()
    finally:
        query.stop()
    got = trips.read_result(spark, os.path.join(base, "res")).collect()
    assert sorted(got) == sorted(trip_jobs.sql_over_trips_view(spark, root).collect())


def test_incremental_report_keeps_newest_accepted_version(spark):
    import datetime as dt
    import io

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripmart.streaming import raw_zone
    base = tempfile.mkdtemp(prefix="accepted-")
    arrivals, lake, curated = (os.path.join(base, d) for d in ("arrivals", "lake", "curated"))
    path = "raw/yellow/2024/02/yellow_tripdata_2024-02.parquet"
    # A file invented for the test: two February trips in zone 161, later replaced by an error page.
    table = pa.table({"tpep_pickup_datetime": pa.array([1706781600_000000, 1706868000_000000], pa.timestamp("us")),
                      "tpep_dropoff_datetime": pa.array([1706782200_000000, 1706868600_000000], pa.timestamp("us")),
                      "PULocationID": pa.array([161, 161], pa.int32()),
                      "fare_amount": pa.array([10.0, 20.0], pa.float64()),
                      "total_amount": pa.array([12.5, 23.5], pa.float64())})
    buf = io.BytesIO()
    pq.write_table(table, buf)
    error_page = b'<?xml version="1.0"?><Error><Code>AccessDenied</Code></Error>'

    def arrive(name, gen, when, content):
        spark.createDataFrame([(gen, path, "u", when, bytearray(content))], raw_zone.RAW_OBJECT_SCHEMA).write.parquet(
            os.path.join(arrivals, name))
        raw_zone.land_versions(spark, os.path.join(arrivals, "*"), lake, os.path.join(base, "ck-land"))
        raw_zone.compact_touched(spark, lake, curated, os.path.join(base, "ck-compact"), report_year=2024,
                                 report_dir=os.path.join(base, "report"))

    arrive("w1", 1, dt.datetime(2024, 3, 10), buf.getvalue())
    arrive("w2", 2, dt.datetime(2024, 4, 10), error_page)
    rows = raw_zone.read_report(spark, os.path.join(base, "report")).collect()
    assert [(r.revenue_zone, r.revenue_month, r.revenue_monthly_fare, r.revenue_monthly_total_amount) for r in rows] == [
        (161, dt.datetime(2024, 2, 1), 30.0, 36.0)]
    status = raw_zone.compaction_statuses(spark, curated).collect()
    assert [(r.src_month, r.status) for r in status] == [(2, "invalid")]


def _raw_zone_after(spark, waves):
    """Land and compact made-up versions of one path, wave by wave; the file at the path, report and statuses."""
    import datetime as dt

    from tests.test_raw_zone import PATH
    from tripmart.streaming import raw_zone
    base = tempfile.mkdtemp(prefix="heads-")
    arrivals, lake = os.path.join(base, "arrivals"), os.path.join(base, "lake")
    for i, wave in enumerate(waves):
        rows = [(generation, PATH.format(1, 1), "u", dt.datetime(2024, 3, 1), bytearray(content)) for generation, content in wave]
        spark.createDataFrame(rows, raw_zone.RAW_OBJECT_SCHEMA).write.parquet(os.path.join(arrivals, str(i)))
        raw_zone.land_versions(spark, os.path.join(arrivals, "*"), lake, os.path.join(base, "ck-land"))
        if i % 2 == (len(waves) - 1) % 2:  # some waves land before the next compaction
            raw_zone.compact_touched(spark, lake, os.path.join(base, "curated"), os.path.join(base, "ck-compact"),
                                     report_year=2024, report_dir=os.path.join(base, "report"))
    with open(os.path.join(lake, PATH.format(1, 1)), "rb") as f:
        newest = f.read()
    rows = [(r.revenue_zone, r.revenue_monthly_fare) for r in raw_zone.read_report(spark, os.path.join(base, "report")).collect()]
    return newest, rows, [r.status for r in raw_zone.compaction_statuses(spark, os.path.join(base, "curated")).collect()]


def test_newest_readable_version_counts_however_versions_arrive(spark):
    from tests.test_raw_zone import ERROR_PAGE, parquet_bytes, sample_yellow
    old, new = parquet_bytes(sample_yellow(1)), parquet_bytes(sample_yellow(2))
    expected = (ERROR_PAGE, [(161, 22.0)], ["invalid"])
    assert _raw_zone_after(spark, [[(1, old), (2, new), (3, ERROR_PAGE)]]) == expected
    assert _raw_zone_after(spark, [[(1, old)], [(2, new)], [(3, ERROR_PAGE)]]) == expected
    assert _raw_zone_after(spark, [[(1, old), (3, ERROR_PAGE)], [(2, new)]]) == expected
