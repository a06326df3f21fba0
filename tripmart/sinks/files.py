"""Place bytes at paths from executors, atomically and idempotently.

Each task writes its rows' bytes to a hidden name next to the destination and
then moves it into place, so a reader never sees a partial file under a final
name.  A destination that already holds the same bytes is left untouched.  The
file system is resolved from the root URI with ``pyarrow.fs``, so the same code
writes to a local folder, HDFS or an object store.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_TYPE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("action", T.StringType()),
])

BLOB_BATCH_ROWS = 1  # rows per Arrow batch when rows carry whole files, so that a task holds one file at a time


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int):
    """Run actions with at most ``rows`` rows per Arrow batch, then restore the setting."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _resolve(root: str):
    """The ``pyarrow`` file system and base path of a root URI."""
    import pyarrow.fs as pafs
    if "://" in root or root.startswith("file:"):
        uri = root if "://" in root else "file://" + root[len("file:"):]
        fs, base = pafs.FileSystem.from_uri(uri)
        return fs, base.rstrip("/")
    return pafs.LocalFileSystem(), root.rstrip("/")


def _writer(root: str, path_col: str, content_col: str):
    """The per-partition writer, self-contained so executors need only pyarrow."""

    def write_batches(batches):
        import hashlib
        import posixpath
        import uuid

        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in root or root.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root[len("file:"):])
        else:
            fs, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")

        def put(final: str, data: pa.Buffer, sha256: str) -> str:
            info = fs.get_file_info(final)
            if info.type == pafs.FileType.File and info.size == data.size:
                held = hashlib.sha256()
                with fs.open_input_stream(final) as f:
                    while part := f.read(1 << 20):
                        held.update(part)
                if held.hexdigest() == sha256:
                    return "unchanged"
            parent = posixpath.dirname(final)
            fs.create_dir(parent, recursive=True)
            tmp = posixpath.join(parent, f".{posixpath.basename(final)}.{uuid.uuid4().hex}.tmp")
            with fs.open_output_stream(tmp) as out:
                out.write(data)
            fs.move(tmp, final)
            return "written"

        schema = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("sha256", pa.string()),
                            ("action", pa.string())])
        for batch in batches:
            out = {"path": [], "bytes": [], "sha256": [], "action": []}
            for p, content in zip(batch.column(path_col).to_pylist(), batch.column(content_col)):
                data = content.as_buffer() or pa.py_buffer(b"")
                sha256 = hashlib.sha256(data).hexdigest()
                out["action"].append(put(f"{base}/{p}", data, sha256))
                out["path"].append(p)
                out["bytes"].append(data.size)
                out["sha256"].append(sha256)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return write_batches


def land_bytes(df: DataFrame, root: str, path_col: str = "object_path", content_col: str = "content") -> DataFrame:
    """Write each row's ``content_col`` to ``<root>/<path_col>``; one status row per input row.

    The result is lazy: each action writes again, idempotently.  Callers persist
    the statuses once (see ``land_once``).
    """
    return df.select(path_col, content_col).mapInArrow(_writer(root, path_col, content_col), LANDED_TYPE)


def land_once(spark: SparkSession, df: DataFrame, root: str, status_dir: str, path_col: str = "object_path",
              content_col: str = "content") -> DataFrame:
    """Land the bytes once, write the statuses to ``status_dir`` and return a read of them."""
    with arrow_batch_rows(spark, BLOB_BATCH_ROWS):
        land_bytes(df, root, path_col, content_col).write.mode("errorifexists").parquet(status_dir)
    return spark.read.parquet(status_dir)
