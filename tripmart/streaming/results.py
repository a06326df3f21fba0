"""Keyed result tables maintained from streaming micro-batches.

Each micro-batch of an aggregation in update mode carries the new values of the
keys it changed.  ``upsert_version`` merges them into the previous version of
the result (rows with a matching key replaced, NULL keys equal) and writes the
merge as version ``v=<batch_id>``.  A replayed batch rewrites the same version
from the same inputs, so it changes nothing; readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.report import merge_by_key


def _versions(result_dir: str) -> list[int]:
    import pyarrow.fs as pafs

    from tripmart.sinks.files import _resolve
    fs, base = _resolve(result_dir)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    out = []
    for i in infos:
        if i.type == pafs.FileType.Directory and i.base_name.startswith("v="):
            if fs.get_file_info(f"{i.path}/_SUCCESS").type == pafs.FileType.File:
                out.append(int(i.base_name[2:]))
    return sorted(out)


def latest_version(result_dir: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version (below ``before`` when given)."""
    vs = [v for v in _versions(result_dir) if before is None or v < before]
    return f"{result_dir.rstrip('/')}/v={vs[-1]:010d}" if vs else None


def upsert_version(batch: DataFrame, batch_id: int, result_dir: str, keys: list[str]) -> None:
    """Merge one micro-batch of updated keys into the result as version ``batch_id``."""
    spark = batch.sparkSession
    prev = latest_version(result_dir, before=batch_id)
    merged = merge_by_key(spark.read.parquet(prev), batch, keys) if prev else batch
    merged.write.mode("overwrite").parquet(f"{result_dir.rstrip('/')}/v={batch_id:010d}")


def read_result(spark: SparkSession, result_dir: str, schema: str | None = None) -> DataFrame:
    """The current result table (newest version)."""
    latest = latest_version(result_dir)
    if latest is None:
        if schema is None:
            raise FileNotFoundError(f"no result written under {result_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest)
