"""Typed rows from CSV files, matched to columns by header name.

Files of one feed may order their columns differently, so every record is read against its own file's header. Quoted
fields may hold commas, doubled quotes and line breaks. A large file is read in byte ranges: a first pass counts the
quotes of each range, and from their running sum every range knows whether it starts inside a quoted field, so it
finds its first record by itself. A record belongs to the range in which it starts.

Records are split in Python and typed by Spark. An empty field is NULL, quoted or not; a record that ends early has
NULLs, fields beyond the header are left out, and blank lines are no records. A quote may only stand in a quoted field.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.sinks.files import _resolve

RANGE_BYTES = 64 << 20
ROWS_AT_ONCE = 20_000


def _lines(stream, start: int, end: int, inside: bool) -> Iterator[str]:
    """Lines of the records that start between two bytes of a file; ``inside`` tells if ``start`` is within quotes."""
    place = start
    if start:
        stream.seek(start - 1)
        skipping = stream.read(1) != b"\n" or inside
    else:
        skipping = False
    for line in stream:
        if place >= end and not inside and not skipping:
            return
        place += len(line)
        inside ^= line.count(b'"') % 2 == 1
        if not skipping:
            yield line.decode("utf-8", errors="replace")
        elif not inside:
            skipping = False


def records(stream, start: int, end: int, inside: bool = False) -> Iterator[list[str]]:
    """Fields of the records that start in a byte range, without blank lines."""
    csv.field_size_limit(2**31 - 1)
    for fields in csv.reader(_lines(stream, start, end, inside)):
        if len(fields) > 1 or (fields and fields[0].strip()):
            yield fields


def _batches(rows: Iterator[list[str]], header: list[str], names: list[tuple[str, ...]]) -> Iterator[list[pa.Array]]:
    """The columns called ``names`` (each by any of several names, in lower case), some thousand rows at a time."""
    header = [name.strip().lower() for name in header]
    places = [next((header.index(name) for name in several if name in header), None) for several in names]
    part: list[list[str]] = []

    def columns() -> list[pa.Array]:
        return [pa.array([row[place] if place is not None and place < len(row) else None for row in part], pa.string()) for place in places]

    for row in rows:
        part.append(row)
        if len(part) == ROWS_AT_ONCE:
            yield columns()
            part = []
    if part:
        yield columns()


def _names(schema: StructType, aliases: dict[str, tuple[str, ...]] | None) -> list[tuple[str, ...]]:
    return [tuple(name.lower() for name in (field.name, *(aliases or {}).get(field.name, ()))) for field in schema.fields]


def _typed(field: StructField) -> Column:
    value = F.when(F.trim(field.name) != "", F.col(f"`{field.name}`"))
    if field.dataType.simpleString() in ("int", "bigint", "smallint", "tinyint"):
        value = F.regexp_replace(value, r"^(-?\d+)\.0*$", "$1")
    return value.cast(field.dataType).alias(field.name)


def _as_text(schema: StructType) -> list[StructField]:
    return [StructField(field.name, StringType()) for field in schema.fields]


def read_csv_objects(files: DataFrame, keys: list[str], schema: StructType,
                     aliases: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Typed rows of CSV objects (rows with ``content``) under ``schema``, with ``keys``.

    Names match ignoring case; ``aliases`` lists further header names for a column. A column absent from a file's
    header is NULL for that file's rows.
    """
    names = _names(schema, aliases)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, content in enumerate(batch["content"]):
                data = content.as_py() or b""
                rows = records(io.BytesIO(data), 0, len(data))
                for columns in _batches(rows, next(rows, []), names):
                    own = [batch[key].take(pa.array([place] * len(columns[0]))) for key in keys]
                    yield pa.RecordBatch.from_arrays([*own, *columns], [*keys, *schema.names])

    text = StructType([*(files.schema[key] for key in keys), *_as_text(schema)])
    return files.select(*keys, "content").mapInArrow(parse, text).select(*keys, *map(_typed, schema.fields))


def _count_quotes(root: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve(root)
        for batch in batches:
            quotes = []
            for path, start, end in zip(*(batch[name].to_pylist() for name in ("object_path", "start", "end")), strict=True):
                with fs.open_input_file(f"{base}/{path}") as file:
                    quotes.append(sum(file.read_at(min(1 << 20, end - at), at).count(b'"') for at in range(start, end, 1 << 20)))
            yield pa.RecordBatch.from_arrays([batch["object_path"], batch["start"], batch["end"], pa.array(quotes, pa.int64())], ["object_path", "start", "end", "quotes"])

    return count


def file_ranges(spark: SparkSession, root: str, paths: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(object_path, start, end, inside): byte ranges of files, and whether each starts within quotes."""
    fs, base = _resolve(root)
    sizes = [(path, info.size) for path, info in zip(paths, fs.get_file_info([f"{base}/{path}" for path in paths]), strict=True)]
    files = spark.createDataFrame(sizes, "object_path string, size long").where("size > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("object_path", "size", starts.alias("start")).select("object_path", "start", F.least("size", F.col("start") + range_bytes).alias("end"))
    parts = sum(-(-size // range_bytes) for _, size in sizes)
    ranges = ranges.repartition(max(1, min(parts, 100_000)), "object_path", "start")
    if all(size <= range_bytes for _, size in sizes):
        return ranges.withColumn("inside", F.lit(False))
    counted = ranges.mapInArrow(_count_quotes(root), "object_path string, start long, end long, quotes long")
    before = F.sum("quotes").over(Window.partitionBy("object_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    return counted.select("object_path", "start", "end", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside")).checkpoint().repartition(max(1, min(parts, 100_000)), "object_path", "start")


def read_csv_files(spark: SparkSession, root: str, paths: list[str], schema: StructType,
                   aliases: dict[str, tuple[str, ...]] | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed rows (with ``object_path``) of the CSV files at ``paths`` below ``root``; see ``read_csv_objects``."""
    text = StructType([StructField("object_path", StringType()), *_as_text(schema)])
    names = _names(schema, aliases)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve(root)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{base}/{row['object_path']}") as file, io.BufferedReader(file, 1 << 20) as stream:
                    header = next(records(stream, 0, 1), [])
                    stream.seek(0)
                    rows = records(stream, row["start"], row["end"], row["inside"])
                    if row["start"] == 0:
                        next(rows, None)
                    for columns in _batches(rows, header, names):
                        yield pa.RecordBatch.from_arrays([pa.array([row["object_path"]] * len(columns[0])), *columns], text.names)

    if not paths:
        return spark.createDataFrame([], StructType([text.fields[0], *schema.fields]))
    return file_ranges(spark, root, paths, range_bytes).mapInArrow(parse, text).select("object_path", *map(_typed, schema.fields))


def read_csv_inferred(spark, paths: list[str] | str) -> DataFrame:
    """CSV files with a header, types inferred by Spark (an extra pass over the data).

    For ad-hoc reads only: inference types an empty column as string and timestamps
    as zoned, and a header is bound by position across files; the pipeline reads
    strings and casts by header name instead (``read_csv_objects``).
    """
    return spark.read.options(header=True, inferSchema=True, multiLine=True).csv(paths)
