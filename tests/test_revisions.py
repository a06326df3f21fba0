"""The revision ledger against Python's Counter, on made-up versions and on the redelivered files."""

from __future__ import annotations

import io
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import judge_bytes
from tests.test_raw_zone import CSV_BAD, ERROR_PAGE, PATH, parquet_bytes, sample_yellow
from tripmart.feeds import feed_by_name
from tripmart.plans import revision_jobs


def frame_of(content: bytes, kind: str) -> pd.DataFrame:
    frame = pq.read_table(io.BytesIO(content)).to_pandas() if kind == "parquet" else pd.read_csv(io.BytesIO(content))
    return frame.rename(columns=str.lower)


def bag(frame: pd.DataFrame, names: list[str]) -> Counter:
    def plain(value):
        if pd.isna(value):
            return None
        if isinstance(value, (int, float)) or hasattr(value, "item"):
            return float(value)
        return str(value)

    frame = frame.reindex(columns=names)
    for name in names:
        if name.endswith("datetime"):
            frame[name] = [None if pd.isna(time) else time.isoformat() for time in pd.to_datetime(frame[name], format="mixed")]
    return Counter(tuple(map(plain, row)) for row in frame.itertuples(index=False, name=None))


def plain_ledger(versions):
    """``versions``: (generation, path, content)."""
    readable, expected = {}, {}
    for generation, path, content in sorted(versions):
        kind, _ = judge_bytes(path, content)
        if kind != "invalid":
            readable.setdefault(path, []).append((generation, frame_of(content, kind)))
    for path, frames in readable.items():
        names = sorted({name for _, frame in frames for name in frame.columns})
        for (old_generation, old), (generation, new) in zip(frames, frames[1:]):
            before, after = bag(old, names), bag(new, names)
            totals = [round(frame["total_amount"].sum(), 4) if "total_amount" in frame and frame["total_amount"].notna().any() else None for frame in (old, new)]
            expected[generation] = (path, old_generation, (after - before).total(), (before - after).total(), *totals)
    return expected


def found_ledger(rows):
    return {r.generation: (r.object_path, r.previous_generation, r.rows_added, r.rows_removed, *(None if t is None else round(t, 4) for t in (r.total_before, r.total_after))) for r in rows}


def test_made_up_versions(spark):
    table = sample_yellow(4).append_column("total_amount", pa.array([1.5, -0.0, None, 4.0]))
    renamed = pa.concat_tables([table, table.slice(0, 2)]).rename_columns([*table.column_names[:6], "airport_fee", "total_amount"]).select(list(reversed(range(8))))
    csv = b'total_amount,PULocationID,tpep_pickup_datetime,tpep_dropoff_datetime,VendorID,passenger_count,fare_amount,Airport_fee\n' \
          b'1.50,161,2024-01-01 00:00:00,2024-01-01 00:10:00,1,1.0,10.5,1.75\n,161,"2024-01-02 00:00:00",2024-01-02 00:10:00,1,,10.5,""\n'
    first, second = PATH.format(1, 1), PATH.format(2, 2)
    versions = [(1, first, parquet_bytes(table)), (2, first, ERROR_PAGE), (3, first, parquet_bytes(renamed)), (4, first, CSV_BAD), (5, first, csv),
                (6, first, parquet_bytes(table.slice(0, 0))), (7, first, parquet_bytes(table)), (8, second, ERROR_PAGE), (9, second, parquet_bytes(table))]
    objects = spark.createDataFrame([(g, p, bytearray(c)) for g, p, c in versions], "generation long, object_path string, content binary")
    found = found_ledger(revision_jobs.revision_changes(spark, objects, (feed_by_name("yellow"),)).collect())
    assert found == plain_ledger(versions)
    assert found[3][2:4] == (2, 0) and found[6][2:4] == (0, 2) and found[7][2:4] == (4, 0) and sorted(found) == [3, 5, 6, 7]


def test_redelivered_files(spark, root):
    table = pq.read_table(f"{root}/redelivered_objects.parquet").select(["generation", "object_path", "content"])
    assert found_ledger(revision_jobs.revision_ledger(spark, root).collect()) == plain_ledger([tuple(row.values()) for row in table.to_pylist()])
