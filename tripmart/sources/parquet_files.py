"""Read Parquet files whose schemas drift, as one table under one schema.

Spark's reader takes one schema per scan, and ``mergeSchema`` rejects a column
that is bigint in one file and double in another.  So files are grouped by their
footer schema (a short list per feed), each group is read by one scan, cast by
name (ignoring case) to the target schema, and the groups are stacked.  Only the
file list with its footer schemas reaches the driver, as for any Spark file scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, _parse_datatype_string

from tripmart.operators.align import wider_type


def _type(name: str) -> DataType:
    return _parse_datatype_string(name)


def widen_schema(base: StructType, observed: list[list[tuple[str, str]]]) -> StructType:
    """``base`` widened so every observed column fits, names compared ignoring case.

    Columns the base lacks are appended in first-seen spelling.
    """
    fields = {f.name.lower(): StructField(f.name, f.dataType, True) for f in base.fields}
    order = [f.name.lower() for f in base.fields]
    for cols in observed:
        for name, tname in cols:
            key = name.lower()
            t = _type(tname)
            if key in fields:
                cur = fields[key]
                fields[key] = StructField(cur.name, wider_type(cur.dataType, t), True)
            else:
                fields[key] = StructField(name, t, True)
                order.append(key)
    return StructType([fields[k] for k in order])


def cast_to_schema(df: DataFrame, target: StructType, keep: list[str] = ()) -> DataFrame:
    """Select ``target``'s columns from ``df`` by name ignoring case, cast; absent ones NULL."""
    lookup = {c.lower(): c for c in df.columns}
    cols = [F.col(k) for k in keep]
    for f in target.fields:
        src = lookup.get(f.name.lower())
        cols.append((F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_parquet_groups(spark: SparkSession, files: list[tuple[str, tuple]], target: StructType,
                        file_column: str = "source_file") -> DataFrame:
    """Rows of every file in ``files`` ((uri, footer columns) pairs) under ``target``.

    ``file_column`` holds each row's source file URI.
    """
    groups: dict[tuple, list[str]] = {}
    for uri, cols in files:
        groups.setdefault(tuple(cols), []).append(uri)
    frames = []
    for cols, uris in groups.items():
        # The footer schema is known, so the scan is given it and skips schema inference.
        schema = StructType([StructField(name, _type(tname), True) for name, tname in cols])
        df = spark.read.schema(schema).parquet(*uris).withColumn(file_column, F.col("_metadata.file_path"))
        frames.append(cast_to_schema(df, target, keep=[file_column]))
    if not frames:
        empty = StructType([StructField(file_column, _type("string"))] + list(target.fields))
        return spark.createDataFrame([], empty)
    return reduce(lambda a, b: a.unionByName(b), frames)
