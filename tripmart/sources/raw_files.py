"""Raw files on disk, judged by range reads that split large files over many tasks.

A first look takes a file's first bytes (magic, CSV header) and its Parquet footer. As an intact footer says nothing
about damaged pages, every row group of every complete file is then decoded, each as a piece of work of its own, and
one that fails makes its whole file invalid.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import TRIP_FEEDS, Feed
from tripmart.operators.raw import FOOTER_TYPE, decodes, footer_facts_function, judge
from tripmart.session import checkpoint_root
from tripmart.sinks.files import _resolve

HEAD_BYTES = 64 << 10
PROBE_TYPE = T.StructType([
    T.StructField("object_path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("head", T.BinaryType()),
    T.StructField("footer", FOOTER_TYPE),
    T.StructField("row_groups", T.IntegerType()),
])
UNREADABLE = {"complete": False, "num_rows": None, "columns": None}


def _head(file, size: int) -> bytes:
    """The first bytes of a file, for text up to its first line end at least."""
    head = file.read_at(min(size, HEAD_BYTES), 0) if size else b""
    while b"\n" not in head and b"\0" not in head and len(head) < size:
        head += file.read_at(min(size - len(head), len(head)), len(head))
    return head


def _prober(root: str):
    facts = footer_facts_function()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve(root)
        footer_type = pa.struct([("complete", pa.bool_()), ("num_rows", pa.int64()),
                                 ("columns", pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())])))])
        schema = pa.schema([("object_path", pa.string()), ("size", pa.int64()), ("head", pa.binary()),
                            ("footer", footer_type), ("row_groups", pa.int32())])
        for batch in batches:
            for path, size in zip(batch.column("object_path").to_pylist(), batch.column("size").to_pylist()):
                footer = None
                with fs.open_input_file(f"{base}/{path}") as f:
                    head = _head(f, size)
                    if head[:4] == b"PAR1":
                        footer, end = UNREADABLE, f.read_at(8, size - 8) if size >= 12 else b""
                        if end[4:] == b"PAR1":
                            take = min(size, struct.unpack("<I", end[:4])[0] + 8)
                            footer = facts(f.read_at(take, size - take), size)
                # One row per batch keeps a task's memory to one file's head and footer.
                yield pa.RecordBatch.from_pydict({"object_path": [path], "size": [size], "head": [head], "footer": [footer],
                                                  "row_groups": [(footer or {}).get("row_groups", 0)]}, schema=schema)

    return probe


def _decoder(root: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve(root)
        for batch in batches:
            for path, group in zip(batch.column("object_path").to_pylist(), batch.column("row_group").to_pylist()):
                with fs.open_input_file(f"{base}/{path}") as file:
                    if not decodes(file, [group]):
                        yield pa.RecordBatch.from_pydict({"object_path": [path]})

    return decode


def probe_files(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Size, first bytes and Parquet footer facts of every listed file (object_path, size), all row groups checked."""
    checkpoint_root(spark)
    tasks = 4 * max(1, spark.sparkContext.defaultParallelism)
    probes = listing.select("object_path", "size").repartition(tasks).mapInArrow(_prober(root), PROBE_TYPE).checkpoint()
    groups = probes.where("row_groups > 0").select("object_path", F.explode(F.expr("sequence(0, row_groups - 1)")).alias("row_group"))
    damaged = groups.repartition(tasks).mapInArrow(_decoder(root), "object_path string").distinct().withColumn("damaged", F.lit(True))
    unreadable = F.struct(F.lit(False).alias("complete"), F.lit(None).cast("long").alias("num_rows"), F.lit(None).cast(FOOTER_TYPE["columns"].dataType).alias("columns"))
    footer = F.when(F.col("damaged"), unreadable).otherwise(F.col("footer")).alias("footer")
    return probes.join(damaged, "object_path", "left").select("object_path", "size", "head", footer)


def judge_files(spark: SparkSession, listing: DataFrame, root: str, feeds: tuple[Feed, ...] = TRIP_FEEDS) -> DataFrame:
    """Every listed file judged by its bytes; CSV row counts are left to the reader."""
    return judge(probe_files(spark, listing, root), feeds)
