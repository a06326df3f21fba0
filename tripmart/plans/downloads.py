"""Resume downloads that broke off, fetching only the missing parts of each file.

A file is fetched in parts of equal size. Parts are tasks of their own, so a large file is fetched by many executors at
once, and a part that has arrived is kept whatever happens to the others. Parts lie outside the raw files, under the
version and the part size they belong to, so versions never mix. Once all parts of a file are there, they are joined
under a hidden name and moved to the raw path, which holds either the whole file or what it held before.

Parts stay where they are after the file has landed; the landing log tells later runs which files need no work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.ingest import held_paths, landing_log, log_landed
from tripmart.session import scratch_dir
from tripmart.sinks.files import _resolve

PART_BYTES = 5 << 20
PARTS = "_parts"


def part_folder(path: Column, generation: Column, part_bytes: int) -> Column:
    """Folder of a version's parts below the raw root; each part is named by its number, from 0."""
    return F.concat_ws("/", F.lit(PARTS), path, generation.cast("string"), F.lit(str(part_bytes)))


def read_range(url: str, start: int, length: int) -> bytes:
    """``length`` bytes of ``url`` from ``start``; an error if the server sends anything else."""
    import urllib.request

    if url.startswith(("http:", "https:")):
        request = urllib.request.Request(url, headers={"Range": f"bytes={start}-{start + length - 1}"})
        with urllib.request.urlopen(request, timeout=300) as answer:
            if answer.status != 206:
                raise OSError(f"{url} does not serve byte ranges")
            data = answer.read()
    else:
        fs, path = _resolve(url)
        with fs.open_input_file(path) as file:
            data = file.read_at(length, start)
    if len(data) != length:
        raise OSError(f"{url}: {len(data)} of {length} bytes arrived")
    return data


def _place(fs, final: str, chunks: Iterator[bytes]) -> None:
    """Write ``chunks`` under a hidden name beside ``final``, then move the whole file there."""
    import posixpath
    import uuid

    import pyarrow.fs as pafs

    folder, name = posixpath.split(final)
    fs.create_dir(folder, recursive=True)
    hidden = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
    try:
        with fs.open_output_stream(hidden) as out:
            for chunk in chunks:
                out.write(chunk)
        fs.move(hidden, final)
    except BaseException:
        if fs.get_file_info(hidden).type == pafs.FileType.File:
            fs.delete_file(hidden)
        raise


def _fetch_parts(raw_root: str, retries: int):
    """Outcome of each part: 'reused' if it is there in full, 'fetched', or 'failed' after the last retry."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import http.client

        fs, base = _resolve(raw_root)
        for batch in batches:
            outcomes = []
            for row in batch.to_pylist():
                final = f"{base}/{row['folder']}/{row['part']}"
                outcome = "reused" if fs.get_file_info(final).size == row["length"] else "failed"
                for _ in range(retries + 1):
                    if outcome != "failed":
                        break
                    try:
                        _place(fs, final, iter([read_range(row["source_url"], row["start"], row["length"])]))
                        outcome = "fetched"
                    except (http.client.HTTPException, OSError, ValueError):
                        continue
                outcomes.append(outcome)
            yield pa.RecordBatch.from_arrays([batch["object_path"], batch["length"], pa.array(outcomes, pa.string())], ["object_path", "length", "outcome"])

    return fetch


def _join_parts(raw_root: str):
    """Move each file whose parts are all there to its raw path; its digest comes from the same pass."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        fs, base = _resolve(raw_root)
        for batch in batches:
            digests = []
            for row in batch.to_pylist():
                digest = hashlib.sha256()

                def chunks() -> Iterator[bytes]:
                    for part in range(row["n_parts"]):
                        with fs.open_input_stream(f"{base}/{row['folder']}/{part}") as file:
                            data = file.read()
                        digest.update(data)
                        yield data

                _place(fs, f"{base}/{row['object_path']}", chunks())
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([batch["object_path"], pa.array(digests, pa.string())], ["object_path", "sha256"])

    return join


def resume(spark: SparkSession, listing: DataFrame, raw_root: str, part_bytes: int = PART_BYTES, retries: int = 1) -> DataFrame:
    """Bring every file of the publisher's ``listing`` to its raw path, reusing parts that earlier runs left.

    ``listing`` has one row per file: object_path, generation, bytes and source_url, which must serve that generation.
    Returns object_path, generation, bytes and sha256 of the finished file, reused_parts, fetched_parts and
    fetched_bytes. A file with a part that failed after its retries has no bytes and sha256; its raw path is left
    alone, and the next run fetches what is missing. A file that landed before, and is still there, is not touched.
    """
    raw_root = raw_root.rstrip("/")
    wide = spark.sparkContext.defaultParallelism * 4
    files = listing.select("object_path", F.col("generation").cast("long").alias("generation"), F.col("bytes").cast("long").alias("bytes"), "source_url",
                           F.ceil(F.col("bytes") / part_bytes).cast("long").alias("n_parts"), part_folder(F.col("object_path"), F.col("generation"), part_bytes).alias("folder"))
    held = held_paths(spark, raw_root).withColumnRenamed("length", "bytes")
    landed = landing_log(spark, raw_root).join(held, ["object_path", "bytes"], "left_semi").select("object_path", "generation", "bytes", "sha256")
    files = files.join(landed, ["object_path", "generation", "bytes"], "left").checkpoint()
    open_files = files.where("sha256 IS NULL").drop("sha256")

    numbered = open_files.where("n_parts > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
    start = F.col("part") * part_bytes
    parts = numbered.select("object_path", "folder", "source_url", "part", start.alias("start"), F.least(F.lit(part_bytes), F.col("bytes") - start).cast("long").alias("length"))
    outcomes = scratch_dir(spark, "part-outcomes")
    parts.repartition(wide, "object_path", "part").mapInArrow(_fetch_parts(raw_root, retries), "object_path string, length long, outcome string").write.parquet(outcomes)
    fetched = F.col("outcome") == "fetched"
    counts = spark.read.parquet(outcomes).groupBy("object_path").agg(
        F.count_if(F.col("outcome") == "reused").alias("reused_parts"), F.count_if(fetched).alias("fetched_parts"),
        F.coalesce(F.sum(F.when(fetched, F.col("length"))), F.lit(0)).alias("fetched_bytes"))
    worked = open_files.join(counts, "object_path", "left").fillna(0, ["reused_parts", "fetched_parts", "fetched_bytes"])

    digests = scratch_dir(spark, "joined-files")
    whole = worked.where("reused_parts + fetched_parts = n_parts").select("object_path", "folder", "n_parts")
    whole.repartition(wide, "object_path").mapInArrow(_join_parts(raw_root), "object_path string, sha256 string").write.parquet(digests)
    done = worked.join(spark.read.parquet(digests), "object_path", "left").withColumn("bytes", F.when(F.col("sha256").isNotNull(), F.col("bytes")))
    log_landed(spark, done.where("sha256 IS NOT NULL"), raw_root)
    before = files.where("sha256 IS NOT NULL").select("*", F.col("n_parts").alias("reused_parts"), F.lit(0).cast("long").alias("fetched_parts"), F.lit(0).cast("long").alias("fetched_bytes"))
    columns = ["object_path", "generation", "bytes", "sha256", "reused_parts", "fetched_parts", "fetched_bytes"]
    return done.select(columns).unionByName(before.select(columns))
