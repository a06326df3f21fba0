"""Damaged files, cut-off downloads, replayed batches and other inputs that must not lose or spoil rows."""

from __future__ import annotations

import http.client
import io
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.functions.measures import exact_partial_sum, from_partial, sum_of_partials
from tripmart.operators import raw
from tripmart.operators.graph import zone_flow_rank
from tripmart.plans import ingest, raw_jobs
from tripmart.sources import csv_text, raw_files
from tripmart.streaming.raw_zone import RAW_OBJECT_SCHEMA, land_batch

PATH = "raw/green/2024/03/green_tripdata_2024-03.parquet"


def damaged_parquet() -> bytes:
    """Made-up file with an intact footer whose pages are overwritten."""
    out = io.BytesIO()
    pq.write_table(pa.table({"PULocationID": list(range(5_000))}), out, compression="snappy", use_dictionary=False)
    data = bytearray(out.getvalue())
    data[60:2_000] = b"\xff" * 1_940
    return bytes(data)


def test_damaged_pages_make_a_file_invalid(spark, tmp_path):
    data = damaged_parquet()
    objects = spark.createDataFrame([(PATH, bytearray(data))], "object_path string, content binary")
    assert [(row["format"], row["row_count"]) for row in raw.classify(objects).collect()] == [("invalid", None)]
    (tmp_path / PATH).parent.mkdir(parents=True)
    (tmp_path / PATH).write_bytes(data)
    listing = spark.createDataFrame([(PATH, len(data))], "object_path string, size long")
    assert raw_files.judge_files(spark, listing, str(tmp_path)).first()["format"] == "invalid"


def test_totals_beyond_bigint(spark):
    trips = spark.range(4).select(F.col("id").alias("zone"), F.lit(5e12).alias("amount"))
    parts = trips.groupBy("zone").agg(exact_partial_sum("amount").alias("t"))
    assert parts.agg(from_partial(sum_of_partials("t"))).first()[0] == 2e13


def test_ranks_that_do_not_settle_are_an_error(spark):
    trips = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "PULocationID int, DOLocationID int")
    with pytest.raises(RuntimeError):
        zone_flow_rank(trips, tol=1e-300, max_iter=10)


def test_quoted_empty_number_is_null(spark):
    files = spark.createDataFrame([(1, bytearray(b'a,b\n"",x\n"7",""\n'))], "k int, content binary")
    rows = csv_text.read_csv_objects(files, ["k"], spark.createDataFrame([], "a int, b string").schema).collect()
    assert sorted((row["a"] or 0, row["b"]) for row in rows) == [(0, "x"), (7, None)]


def test_replayed_batch_and_fetch_keep_the_log(spark, tmp_path):
    row = lambda path, generation: (generation, path, "http://x", datetime(2024, 1, 1), bytearray(f"v{generation}".encode()))
    batch = spark.createDataFrame([row(PATH, 1), row(PATH, 2)], RAW_OBJECT_SCHEMA)
    fetched = spark.createDataFrame([("raw/green/2024/02/x.parquet", 3, "aa", 9)], "object_path string, bytes long, sha256 string, generation long")
    ingest.log_landed(spark, fetched, str(tmp_path))
    for _ in range(2):
        land_batch(batch, 0, str(tmp_path))
        assert {row["object_path"]: row["generation"] for row in ingest.landing_log(spark, str(tmp_path)).collect()} == {PATH: 2, "raw/green/2024/02/x.parquet": 9}
    assert (tmp_path / PATH).read_bytes() == b"v2"


def test_cut_off_download_is_missing(tmp_path, monkeypatch):
    class Short(io.BytesIO):
        headers = {"Content-Length": "1000"}

    answers = iter([Short(b"x" * 400), http.client.IncompleteRead(b"x")])

    def answer(*_, **__):
        found = next(answers)
        if isinstance(found, Exception):
            raise found
        return found

    monkeypatch.setattr("urllib.request.urlopen", answer)
    batch = pa.RecordBatch.from_pydict({"source_url": ["http://x/y"], "object_path": [PATH]})
    found = next(iter(ingest._fetch_partition(str(tmp_path), 1)([batch]))).to_pylist()
    assert (found[0]["status"], found[0]["attempts"]) == ("missing", 2)
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == []


def test_publish_through_a_format(spark, root, tmp_path):
    options = {"path": f"{tmp_path}/report"}
    assert raw_jobs.publish_report_table(spark, root, format="parquet", options=options).count() > 0
