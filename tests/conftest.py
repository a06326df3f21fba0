"""Shared fixtures: one local Spark session, the test tables, and result comparison."""

from __future__ import annotations

import io
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

TABLES = ("green_tripdata", "yellow_tripdata", "taxi_zones", "raw_objects")


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripmart-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck(sql: str, root: str):
    """Run ``sql`` in DuckDB over the test tables of ``root`` and return a pandas frame."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NaT or v is pd.NA:
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime().replace(tzinfo=None)
    except ImportError:
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    return v


def _rows(pdf):
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_bag(sdf, expected_pdf, rel=1e-9, abs_=1e-6):
    """Spark result ``sdf`` equals ``expected_pdf`` as a bag of rows, floats within tolerance."""
    got_pdf = sdf.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns), (list(got_pdf.columns), list(expected_pdf.columns))
    got, exp = sorted(_rows(got_pdf), key=_key), sorted(_rows(expected_pdf), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"{g} != {e}"


def judge_bytes(path: str, content: bytes):
    """Format and data-row count of a raw object, judged with pyarrow and plain text handling."""
    feed = path.split("/")[1]
    prefix = "tpep" if feed == "yellow" else "lpep"
    if content[:4] == b"PAR1":
        try:
            f = pq.ParquetFile(io.BytesIO(content))
            f.read()
            return "parquet", f.metadata.num_rows
        except Exception:
            return "invalid", None
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid", None
    lines = text.split("\n")
    header = [h[1:] if h.startswith('"') else h for h in lines[0].rstrip("\r").split(",")]
    header = [h[:-1] if h.endswith('"') else h for h in header]
    need = {f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime", "PULocationID"}
    if content and need <= set(header):
        return "csv", sum(1 for x in lines[1:] if x.strip())
    return "invalid", None
