"""Publish DataFrames as warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, table: str, mode: str = "errorifexists", format: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Save ``df`` as ``table``.

    The default mode refuses to replace an existing table, which then keeps its
    rows; ``mode='overwrite'`` replaces it whole.  With ``format`` the write goes
    through that data source (a warehouse connector, JDBC, ...) with ``options``
    and the table name passed as option ``table`` unless given; otherwise it is a
    catalog table.
    """
    writer = df.write.mode(mode)
    if format is None:
        writer.saveAsTable(table)
        return
    opts = dict(options or {})
    opts.setdefault("table", table)
    writer.format(format).options(**opts).save()


def read_published(spark: SparkSession, table: str, format: str | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read back what ``publish`` wrote with the same arguments."""
    if format is None:
        return spark.table(table)
    return spark.read.format(format).options(**{"table": table, **(options or {})}).load()


def replace_by_merge(spark: SparkSession, merged: DataFrame, table: str) -> str:
    """Make ``table`` hold ``merged``, computed from the table's own rows.

    The new rows are written to a staging table first; only when that succeeded
    is the old table renamed aside and the staging table renamed into place, so a
    failed merge leaves the old table as it was.  The replaced version stays
    available under the returned name for inspection or rollback.
    """
    import uuid
    tag = uuid.uuid4().hex[:8]
    staging, previous = f"{table}__merge_{tag}", f"{table}__before_{tag}"
    merged.write.mode("errorifexists").saveAsTable(staging)
    spark.sql(f"ALTER TABLE {table} RENAME TO {previous}")
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {previous} RENAME TO {table}")
        raise
    return previous


def fresh_namespace(spark: SparkSession, location: str, prefix: str = "tripmart") -> str:
    """Create a database at ``location`` and return its name."""
    import uuid
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def upsert_table(spark: SparkSession, table: str, new: DataFrame, keys: list[str]) -> str:
    """Merge ``new`` into ``table`` by ``keys`` (NULL equal to NULL): matching rows are
    replaced, other old rows kept.  Returns the name the replaced version is kept under."""
    from tripmart.operators.report import merge_by_key
    merged = merge_by_key(spark.table(table), new, keys)
    return replace_by_merge(spark, merged, table)
