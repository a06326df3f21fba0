"""What changed between successive versions of a file, compared as bags of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tripmart.functions.measures import exact_sum
from tripmart.operators.broadcast import bounded_broadcast

VERSIONS_TO_BROADCAST = 1_000_000


def successive(versions: DataFrame) -> DataFrame:
    """Each version (object_path, generation) with the one before it at its path; first versions are left out."""
    before = F.lag("generation").over(Window.partitionBy("object_path").orderBy("generation"))
    return versions.select("object_path", "generation", before.alias("previous_generation")).where("previous_generation IS NOT NULL")


def fingerprint(rows: DataFrame, names: list[str]) -> list[Column]:
    """Two independent 64-bit hashes over all columns; NULL equals NULL only, and -0.0 equals 0.0."""
    columns = [F.col(f"`{name}`") + F.lit(0.0) if isinstance(rows.schema[name].dataType, FractionalType) else F.col(f"`{name}`") for name in names]
    nulls = [column.isNull() for column in columns]
    return [F.xxhash64(F.lit(seed), *columns, *nulls).alias(f"hash_{seed}") for seed in (1, 2)]


def changes(rows: DataFrame, pairs: DataFrame, total: str = "total_amount") -> DataFrame:
    """Rows added and removed, and the total before and after, for every pair of successive versions.

    ``rows`` holds the rows of all versions under one schema, each with its ``generation``. A row counts for the pair
    that it is the new side of and against the pair that it is the old side of, so one shuffle of fingerprints
    compares all pairs, and equal rows are added up before it. A version without rows is still compared.
    """
    sides = pairs.select("generation", F.explode(F.array(
        F.struct(F.col("generation").alias("version"), F.lit(1).alias("side")),
        F.struct(F.col("previous_generation").alias("version"), F.lit(-1).alias("side")))).alias("s")).select(F.col("generation").alias("pair"), "s.*")
    names = [name for name in rows.columns if name != "generation"]
    marked = rows.select(F.col("generation").alias("version"), *fingerprint(rows, names), F.col(total).alias("total"))
    counted = marked.join(bounded_broadcast(sides, VERSIONS_TO_BROADCAST), "version").groupBy("pair", "hash_1", "hash_2").agg(F.sum("side").alias("more"))
    differing = counted.groupBy("pair").agg(F.sum(F.greatest("more", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"))
    totals = marked.groupBy("version").agg(exact_sum("total", rows.schema[total].dataType).alias("total"))
    before = totals.select(F.col("version").alias("previous_generation"), F.col("total").alias("total_before"))
    after = totals.select(F.col("version").alias("generation"), F.col("total").alias("total_after"))
    compared = pairs.join(differing.withColumnRenamed("pair", "generation"), "generation", "left")
    return compared.join(before, "previous_generation", "left").join(after, "generation", "left").select(
        "object_path", "generation", "previous_generation", F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
        F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), "total_before", "total_after")
