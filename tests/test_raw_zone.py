"""Raw objects judged by their bytes, landed, fetched and compacted, with planted faults."""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tripmart.feeds import YELLOW
from tripmart.operators import raw
from tripmart.plans import compaction, ingest, trip_jobs
from tripmart.sinks import files
from tripmart.sinks.files import land_once
from tripmart.sinks.tables import fresh_namespace, publish
from tripmart.sources.csv_text import read_csv_objects
from tripmart.sources.curated import read_year

PATH = "raw/yellow/2024/{:02d}/yellow_tripdata_2024-{:02d}.parquet"


def parquet_bytes(table: pa.Table) -> bytes:
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


def sample_yellow(n: int = 3, passenger_type=pa.int64(), fee_name: str = "Airport_fee") -> pa.Table:
    return pa.table({
        "VendorID": pa.array([1] * n, pa.int32()),
        "tpep_pickup_datetime": pa.array([1704067200_000000 + i for i in range(n)], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([1704067800_000000 + i for i in range(n)], pa.timestamp("us")),
        "passenger_count": pa.array([1] * n, passenger_type),
        "PULocationID": pa.array([161] * n, pa.int32()),
        "fare_amount": pa.array([10.5 + i for i in range(n)], pa.float64()),
        fee_name: pa.array([1.75] * n, pa.float64()),
    })


# Bytes invented for the test: a good file, an empty file, a truncated file, an error page, CSV with the
# required header in shuffled order, CSV lacking the dropoff column, and a header with a stray space.
GOOD = parquet_bytes(sample_yellow())
EMPTY_PARQUET = parquet_bytes(sample_yellow(0))
CSV_OK = (b'"PULocationID","fare_amount","tpep_dropoff_datetime","tpep_pickup_datetime","store_and_fwd_flag",'
          b'"airport_fee"\n161,12.5,2024-03-01 00:10:00.000000,2024-03-01 00:00:00.000000,"N",1.75\n'
          b'162,,2024-03-02 00:10:00,2024-03-02 00:00:00,"Y",\n\n')
CSV_BAD = b'PULocationID,fare_amount,tpep_pickup_datetime\n1,2.0,2024-03-01 00:00:00\n'
CSV_SPACED = b'PULocationID, tpep_pickup_datetime,tpep_dropoff_datetime\n1,2024-03-01 00:00:00,2024-03-01 00:10:00\n'
ERROR_PAGE = b'<?xml version="1.0"?><Error><Code>NoSuchKey</Code></Error>'
CASES = [
    (1, PATH.format(1, 1), GOOD, "parquet", 3, None),
    (2, PATH.format(2, 2), EMPTY_PARQUET, "parquet", 0, None),
    (3, PATH.format(3, 3), GOOD[: len(GOOD) // 2], "invalid", None, "truncated_parquet"),
    (4, PATH.format(4, 4), b"", "invalid", None, "empty"),
    (5, PATH.format(5, 5), ERROR_PAGE, "invalid", None, "unrecognized"),
    (6, PATH.format(6, 6), CSV_OK, "csv", 2, None),
    (7, PATH.format(7, 7), CSV_BAD, "invalid", None, "unrecognized"),
    (8, PATH.format(8, 8), CSV_SPACED, "invalid", None, "unrecognized"),
]


@pytest.fixture()
def objects(spark):
    rows = [(g, p, bytearray(c)) for g, p, c, *_ in CASES]
    return spark.createDataFrame(rows, "generation bigint, object_path string, content binary")


def test_classify_by_bytes(objects):
    got = {r.generation: (r.format, r.row_count, r.reason) for r in raw.classify(objects).collect()}
    assert got == {g: (f, n, why) for g, _, _, f, n, why in CASES}


def test_footer_columns_are_spark_types(objects):
    cols = raw.schema_columns(raw.classify(objects), ["generation"]).where("generation = 1").collect()
    assert [(c.column_name, c.data_type) for c in cols][:4] == [
        ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "bigint")]


def test_csv_matched_by_header_name(objects):
    csv = objects.where("generation = 6")
    rows = read_csv_objects(csv, ["object_path"], YELLOW.schema).orderBy("PULocationID").collect()
    assert len(rows) == 2
    assert rows[0].PULocationID == 161 and rows[0].fare_amount == 12.5 and rows[0].Airport_fee == 1.75
    assert rows[0].store_and_fwd_flag == "N" and rows[0].tpep_pickup_datetime.hour == 0
    assert rows[1].fare_amount is None and rows[1].Airport_fee is None and rows[1].store_and_fwd_flag == "Y"
    assert rows[0].cbd_congestion_fee is None


def _lake(spark, cases):
    root = tempfile.mkdtemp(prefix="lake-")
    objs = spark.createDataFrame([(p, bytearray(c)) for p, c in cases], "object_path string, content binary")
    land_once(spark, objs, root, os.path.join(root, "_status"))
    return root


def test_landing_is_byte_exact_and_idempotent(spark):
    root = tempfile.mkdtemp(prefix="land-")
    objs = spark.createDataFrame([(PATH.format(1, 1), bytearray(GOOD)), (PATH.format(4, 4), bytearray(b""))],
                                 "object_path string, content binary")
    first = {r.path: r.action for r in land_once(spark, objs, root, os.path.join(root, "_s1")).collect()}
    second = {r.path: r.action for r in land_once(spark, objs, root, os.path.join(root, "_s2")).collect()}
    assert set(first.values()) == {"written"} and set(second.values()) == {"unchanged"}
    with open(os.path.join(root, PATH.format(1, 1)), "rb") as f:
        assert f.read() == GOOD
    assert not [n for _, _, files in os.walk(root) for n in files if n.endswith(".tmp")]


def test_compaction_statuses_rows_and_schema(spark):
    drift = parquet_bytes(sample_yellow(2, pa.float64(), "airport_fee"))
    lake = _lake(spark, [(PATH.format(1, 1), GOOD), (PATH.format(2, 2), drift), (PATH.format(3, 3), GOOD[:50]),
                         (PATH.format(6, 6), CSV_OK), (PATH.format(8, 8), EMPTY_PARQUET)])
    curated = tempfile.mkdtemp(prefix="curated-")
    st = {r.src_month: (r.format, r.status, r.row_count)
          for r in compaction.compact(spark, lake, curated, 2024, feeds=(YELLOW,)).collect()}
    assert st[1] == ("parquet", "ok", 3) and st[2] == ("parquet", "ok", 2) and st[6] == ("csv", "ok", 2)
    assert st[3] == (None, "invalid", None) and st[4] == (None, "missing", None) and st[8] == ("parquet", "ok", 0)
    out = spark.read.parquet(os.path.join(curated, "pq", "yellow"))
    counts = {r.src_month: r["count"] for r in out.groupBy("src_month").count().collect()}
    assert counts == {1: 3, 2: 2, 6: 2}
    assert out.schema["passenger_count"].dataType.simpleString() == "double"
    assert out.where("src_month = 2").select("Airport_fee").first()[0] == 1.75
    for m in (1, 2, 6):
        folder = os.path.join(curated, "pq", "yellow", "src_year=2024", f"src_month={m}")
        assert 1 <= len([f for f in os.listdir(folder) if f.endswith(".parquet")]) <= 4


def test_wider_types_in_later_months(spark):
    def month(value, kind, **more):
        table = sample_yellow(2).append_column("meter_id", pa.array([value, None], kind))
        for name, values in more.items():
            table = table.append_column(name, pa.array(values))
        return parquet_bytes(table)

    curated = tempfile.mkdtemp(prefix="curated-")
    feed_root = os.path.join(curated, "pq", "yellow")
    first = _lake(spark, [(PATH.format(1, 1), month(7, pa.int32())), (PATH.format(2, 2), EMPTY_PARQUET), (PATH.format(3, 3), month(8, pa.int32()))])
    compaction.compact(spark, first, curated, 2024, feeds=(YELLOW,)).collect()
    large = 2**53 + 1
    second = _lake(spark, [(PATH.format(3, 3), month(large, pa.int64(), note=["x", None]))])
    statuses = compaction.compact(spark, second, curated, 2024, feeds=(YELLOW,), only={("yellow", 3)}).collect()
    assert [r.status for r in statuses] == ["ok"]
    year = read_year(spark, feed_root, 2024)
    assert sorted((r.src_month, r.meter_id or 0, r.note) for r in year.collect()) == [(1, 0, None), (1, 7, None), (3, 0, None), (3, large, "x")]
    assert {spark.read.parquet(f"{feed_root}/src_year=2024/src_month={m}").schema["meter_id"].dataType.simpleString() for m in (1, 2, 3)} == {"bigint"}
    january = os.listdir(f"{feed_root}/src_year=2024/src_month=1")
    third = _lake(spark, [(PATH.format(4, 4), month(9, pa.int32()))])
    compaction.compact(spark, third, curated, 2024, feeds=(YELLOW,), only={("yellow", 4)}).collect()
    assert os.listdir(f"{feed_root}/src_year=2024/src_month=1") == january
    assert read_year(spark, feed_root, 2024).where("src_month = 4").count() == 2


def test_failed_month_keeps_earlier_output_and_fail_mode(spark):
    lake = _lake(spark, [(PATH.format(1, 1), GOOD)])
    curated = tempfile.mkdtemp(prefix="curated-")
    compaction.compact(spark, lake, curated, 2024, feeds=(YELLOW,)).collect()
    bad = _lake(spark, [(PATH.format(1, 1), ERROR_PAGE)])
    compaction.compact(spark, bad, curated, 2024, feeds=(YELLOW,)).collect()
    assert spark.read.parquet(os.path.join(curated, "pq", "yellow")).count() == 3
    with pytest.raises(compaction.InvalidMonth):
        compaction.compact(spark, bad, curated, 2024, feeds=(YELLOW,), on_error="fail")


def test_overlapping_destination_rejected(spark):
    lake = _lake(spark, [(PATH.format(1, 1), GOOD)])
    with pytest.raises(ValueError):
        compaction.compact(spark, lake, os.path.join(lake, "raw"), 2024, feeds=(YELLOW,))
    assert os.path.exists(os.path.join(lake, PATH.format(1, 1)))


def test_fetch_lands_bytes_and_reports_missing(spark):
    publisher = _lake(spark, [("yellow_tripdata_2024-01.parquet", GOOD)])
    manifest = ingest.period_manifest(spark, "2024-01", "2024-02", f"file://{publisher}/", feeds=(YELLOW,))
    lake = tempfile.mkdtemp(prefix="fetch-")
    got = {r.src_month: (r.status, r.bytes) for r in ingest.fetch_periods(spark, manifest, lake).collect()}
    assert got == {1: ("landed", len(GOOD)), 2: ("missing", None)}
    with open(os.path.join(lake, PATH.format(1, 1)), "rb") as f:
        assert f.read() == GOOD
    again = ingest.backfill(spark, manifest, lake).collect()
    assert [(r.src_month, r.status) for r in again] == [(2, "missing")]


def test_publish_refuses_existing_table(spark, root):
    ns = fresh_namespace(spark, tempfile.mkdtemp(prefix="wh-"))
    report = trip_jobs.monthly_revenue_report(spark, root)
    table = f"{ns}.reports_2024"
    publish(report, table)
    before = spark.table(table).count()
    with pytest.raises(AnalysisException):
        publish(report.limit(1), table)
    assert spark.table(table).count() == before == report.count()
    publish(report, table, mode="overwrite")
    assert spark.table(table).count() == before


def test_empty_raw_file_is_invalid_not_missing(spark):
    lake = _lake(spark, [(PATH.format(4, 4), b""), (PATH.format(1, 1), GOOD)])
    st = {r.src_month: (r.status, r.row_count)
          for r in compaction.compact(spark, lake, tempfile.mkdtemp(prefix="c-"), 2024, feeds=(YELLOW,)).collect()}
    assert st[4] == ("invalid", None) and st[1] == ("ok", 3) and st[2] == ("missing", None)


def test_landing_makes_no_copy_of_a_file(tmp_path):
    # Bytes made up for the test: one file of 32 MB, landed and then found unchanged.
    content = b"trip" * (8 << 20)
    batch = pa.RecordBatch.from_pydict({"object_path": ["raw/file"], "content": pa.array([content], pa.binary())})
    land = files._writer(str(tmp_path), "object_path", "content")
    for action in ("written", "unchanged"):
        tracemalloc.start()
        statuses = [row for found in land(iter([batch])) for row in found.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [(row["bytes"], row["action"]) for row in statuses] == [(len(content), action)] and peak < 8 << 20
    assert (tmp_path / "raw" / "file").read_bytes() == content
