"""Broadcast a join side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key lists of raw objects (one row per path or version) joined to tables that carry file bytes.
OBJECT_KEYS_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when its row count is at most ``max_rows``.

    The count is taken first, so a side that grows past the bound is joined with
    a shuffle instead of exhausting executor memory.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def keep_keys(big: DataFrame, keys: DataFrame, on: list[str] | str) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys``, without moving ``big`` when ``keys`` is small.

    Used where ``big`` carries whole files: a broadcast semi join filters the rows
    where they are read, so no file bytes travel through a shuffle.
    """
    return big.join(bounded_broadcast(keys, OBJECT_KEYS_MAX_BROADCAST_ROWS), on, "left_semi")
