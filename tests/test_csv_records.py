"""CSV records with line breaks in quotes, long headers, and large files split over tasks, against pandas."""

from __future__ import annotations

import io
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.test_faulty_inputs import damaged_parquet
from tripmart.operators import raw
from tripmart.sources import csv_text, raw_files

PATH = "raw/green/2024/03/green_tripdata_2024-03.parquet"
SCHEMA = "note string, trip int, other string"


def made_up_csv(rows: int, columns: int = 0) -> bytes:
    """Rows invented for the test, with line breaks, commas and doubled quotes in quoted fields, and blank lines."""
    chosen, extra = random.Random(4), [f"unused_{i}" for i in range(columns)]
    notes = ["plain", '"two\nlines"', '"a, ""b""\r\n\n"', '""', "", '"\n"', "é", '"x"']
    lines = [",".join(["trip", "note", *extra])]
    for i in range(rows):
        lines += [f"{i},{chosen.choice(notes)}" + "," * columns] + [""] * (i % 7 == 0)
    return "\n".join(lines).encode()


def expected(data: bytes):
    frame = pd.read_csv(io.BytesIO(data), dtype=str, usecols=["trip", "note"])
    return sorted((int(trip), None if pd.isna(note) or not note.strip(" ") else note, None) for trip, note in zip(frame["trip"], frame["note"]))


@pytest.mark.parametrize("range_bytes", [7, 64, 1 << 20])
def test_files_split_anywhere_give_the_same_records(spark, tmp_path, range_bytes):
    data = made_up_csv(60)
    (tmp_path / "a.csv").write_bytes(data)
    (tmp_path / "b.csv").write_bytes(b'other,trip\n"1\n2",7')
    schema = spark.createDataFrame([], SCHEMA).schema
    found = csv_text.read_csv_files(spark, str(tmp_path), ["a.csv", "b.csv"], schema, range_bytes=range_bytes).collect()
    assert sorted((row["trip"], row["note"], row["other"]) for row in found if row["object_path"] == "a.csv") == expected(data)
    assert [tuple(row) for row in found if row["object_path"] == "b.csv"] == [("b.csv", None, 7, "1\n2")]


def test_objects_with_long_headers(spark, tmp_path):
    data = made_up_csv(30, columns=9_000).replace(b"unused_8999", b"PULocationID").replace(b"unused_8998", b"lpep_pickup_datetime").replace(b"unused_8997", b"lpep_dropoff_datetime")
    objects = spark.createDataFrame([(PATH, bytearray(data))], "object_path string, content binary")
    assert [(row["format"], row["row_count"]) for row in raw.classify(objects).collect()] == [("csv", 30)]
    rows = csv_text.read_csv_objects(objects, ["object_path"], spark.createDataFrame([], SCHEMA).schema)
    assert sorted((row["trip"], row["note"], row["other"]) for row in rows.collect()) == expected(data)
    (tmp_path / PATH).parent.mkdir(parents=True)
    (tmp_path / PATH).write_bytes(data)
    listing = spark.createDataFrame([(PATH, len(data))], "object_path string, size long")
    assert raw_files.judge_files(spark, listing, str(tmp_path)).first()["format"] == "csv"


def test_one_damaged_row_group_makes_a_file_invalid(spark, tmp_path):
    good = io.BytesIO()
    pq.write_table(pa.table({"PULocationID": list(range(40_000))}), good, row_group_size=1_000, use_dictionary=False)
    bad = bytearray(good.getvalue())
    place = pq.ParquetFile(good).metadata.row_group(31).column(0).data_page_offset
    bad[place : place + 400] = b"\xff" * 400  # made-up damage in one of 40 row groups
    files = {"good": good.getvalue(), "bad": bytes(bad), "torn": damaged_parquet(), "short": b"PAR1"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    listing = spark.createDataFrame([(name, len(data)) for name, data in files.items()], "object_path string, size long")
    found = {row["object_path"]: row["footer"]["num_rows"] for row in raw_files.probe_files(spark, listing, str(tmp_path)).collect()}
    assert found == {"good": 40_000, "bad": None, "torn": None, "short": None}
