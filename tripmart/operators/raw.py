"""Operators over raw objects: rows of (object_path, content, ...) as fetched.

A raw object is one file of the raw zone, ``raw/<feed>/<YYYY>/<MM>/<file>``.  Its
bytes may hold a Parquet file, CSV with a header, an error page, a truncated
download or nothing, whatever its name says.  Classification runs where the
bytes are: the size, magic numbers and CSV header are Spark expressions, and only
Parquet files are handed to a small Arrow-batched Python helper that reads them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tripmart.feeds import TRIP_FEEDS, Feed
from tripmart.operators.broadcast import keep_keys
from tripmart.functions.periods import curated_dir, four_digit_year, padded_month, report_table_name

PARQUET_MAGIC_HEX = "50415231"  # the four bytes "PAR1" that open and close a Parquet file

DECODED_ROWS = 1 << 14  # rows held at once while a Parquet file is checked

FOOTER_TYPE = T.StructType([
    T.StructField("complete", T.BooleanType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("type", T.StringType())]))),
])


def path_feed(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), 2)


def path_year(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), 3).cast("int")


def path_month(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), 4).cast("int")


def path_file(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def with_period(df: DataFrame, path_col: str = "object_path") -> DataFrame:
    """Add feed, src_year and src_month read from a raw object path."""
    p = F.col(path_col)
    return df.withColumns({"feed": path_feed(p), "src_year": path_year(p), "src_month": path_month(p)})


def period_names(objects: DataFrame) -> DataFrame:
    """Per distinct object path: its period, file name, curated folder and report table."""
    p = F.col("object_path")
    paths = objects.select("object_path").distinct()
    feed, year, month = path_feed(p), path_year(p), path_month(p)
    return paths.select(
        "object_path", feed.alias("feed"), year.alias("src_year"), month.alias("src_month"),
        path_file(p).alias("file_name"), curated_dir(feed, year, month).alias("curated_dir"),
        report_table_name(year).alias("report_table"))


def latest_versions(objects: DataFrame) -> DataFrame:
    """The live (largest-generation) version of every object path.

    Only the path, generation, landing time and content length travel through the
    shuffle; the content itself is not carried.
    """
    live = F.struct("generation", "landed_at", F.length("content").cast("bigint").alias("bytes"))
    return (objects.groupBy("object_path")
            .agg(F.max_by(live, F.col("generation")).alias("v"), F.count(F.lit(1)).alias("versions"))
            .select("object_path", "v.generation", "v.landed_at", "versions", "v.bytes"))


def live_objects(objects: DataFrame) -> DataFrame:
    """Rows of ``objects`` that are the newest generation of their path, content included.

    The newest generation per path is found without the content, then matched back
    with a semi join, so the blobs are read where they are and never shuffled twice.
    """
    newest = objects.groupBy("object_path").agg(F.max("generation").alias("generation"))
    return keep_keys(objects, newest, ["object_path", "generation"])


def footer_facts_function():
    """A function ``facts(data, size)`` judging a Parquet footer from a file's last bytes.

    ``data`` is the end of a file of ``size`` bytes.  The result says whether the
    file is complete (magic at both ends, a footer that parses, every column chunk
    inside the file), its row count, its row groups and its columns as (name, Spark type); it is
    ``complete=None`` when ``data`` does not reach back to the footer's start.
    The function is built in a closure so executors need only pyarrow to run it.
    """

    def facts(data: bytes, size: int):
        import io
        import struct

        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_type

        def type_name(arrow_type) -> str:
            try:
                return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
            except Exception:
                return str(arrow_type)

        bad = {"complete": False, "num_rows": None, "columns": None}
        if size < 12 or data[-4:] != b"PAR1":
            return bad
        footer_len = struct.unpack("<I", data[-8:-4])[0]
        if footer_len + 12 > size:
            return bad
        if footer_len + 8 > len(data):
            return {"complete": None, "num_rows": None, "columns": None}
        try:
            meta = pq.read_metadata(io.BytesIO(data[-(footer_len + 8):]))
            data_end = size - footer_len - 8
            for i in range(meta.num_row_groups):
                rg = meta.row_group(i)
                for j in range(rg.num_columns):
                    cc = rg.column(j)
                    first = cc.dictionary_page_offset if cc.has_dictionary_page else cc.data_page_offset
                    if first is None or first < 4 or first + cc.total_compressed_size > data_end:
                        return bad
            schema = meta.schema.to_arrow_schema()
            return {"complete": True, "num_rows": meta.num_rows, "row_groups": meta.num_row_groups,
                    "columns": [{"name": f.name, "type": type_name(f.type)} for f in schema]}
        except Exception:
            return bad

    return facts


def decodes(file, row_groups: list[int] | None = None) -> bool:
    """Whether every row of an open Parquet file, or of some row groups, can be read; holds one batch of rows at a time."""
    import pyarrow.parquet as pq

    try:
        for _ in pq.ParquetFile(file, buffer_size=1 << 18).iter_batches(DECODED_ROWS, row_groups=row_groups):
            pass
    except Exception:
        return False
    return True


def _file_judge():
    """Footer facts of whole Parquet files as a column function; files with damaged pages are incomplete.

    Files are read where Arrow holds them, without a copy.
    """
    facts = footer_facts_function()
    unreadable = {"complete": False, "num_rows": None, "columns": None}

    def judge_file(content: pa.Array) -> pa.Array:
        rows = []
        for value in content:
            data = value.as_buffer()
            found = facts(memoryview(data), data.size) if data is not None else unreadable
            rows.append(found if found["complete"] and decodes(pa.BufferReader(data)) else unreadable)
        return pa.array([{name: row[name] for name in unreadable} for row in rows], to_arrow_type(FOOTER_TYPE))

    return F.arrow_udf(judge_file, FOOTER_TYPE)


parquet_facts = _file_judge()


def _required_for(feed: Column, feeds: tuple[Feed, ...]) -> Column:
    expr = None
    for f in feeds:
        arr = F.array(*[F.lit(c) for c in f.required])
        expr = F.when(feed == f.name, arr) if expr is None else expr.when(feed == f.name, arr)
    return expr.otherwise(F.lit(None).cast("array<string>"))


def header_line(head: Column) -> Column:
    """The first line of ``head`` (a file's bytes, at least to its first line end) as text, without its line end."""
    return F.regexp_replace(F.substring_index(head.cast("string"), "\n", 1), "\r$", "")


def header_fields(head: Column) -> Column:
    """Fields of the first line of ``head`` with CSV quotes removed, otherwise as written."""
    return F.transform(F.split(header_line(head), ","), lambda x: F.regexp_replace(x, '^"|"$', ""))


def csv_data_rows(content: Column) -> Column:
    """Number of records after the header; blank lines are none, and a line break within quotes ends none."""
    lines = F.split(F.regexp_replace(content.cast("string"), '"[^"]*"', '"'), "\n")
    return (F.size(F.filter(lines, lambda x: F.trim(F.regexp_replace(x, "\r", "")) != "")) - 1).cast("bigint")


def judge(probes: DataFrame, feeds: tuple[Feed, ...] = TRIP_FEEDS, path_col: str = "object_path",
          csv_rows: Column | None = None) -> DataFrame:
    """Format, row count, reason and Parquet columns of probed files.

    ``probes`` holds per file its ``size``, its first bytes ``head``, to the first line end at least, and the parsed
    ``footer`` (NULL unless the file opens with the Parquet magic).  ``csv_rows``
    counts a CSV file's data lines when the whole content is at hand; otherwise the
    CSV row count is left NULL for the reader to fill in.
    """
    size, head, footer = F.col("size"), F.col("head"), F.col("footer")
    starts_parquet = (size >= 4) & (F.hex(F.substring(head, 1, 4)) == PARQUET_MAGIC_HEX)
    is_pq = starts_parquet & F.coalesce(footer["complete"], F.lit(False))
    required = _required_for(path_feed(F.col(path_col)), feeds)
    is_csv = (~starts_parquet & (size > 0) & required.isNotNull()
              & (F.size(F.array_except(required, header_fields(head))) == 0))
    rows = csv_rows if csv_rows is not None else F.lit(None).cast("bigint")
    others = [c for c in probes.columns if c not in ("size", "head", "footer", "content")]
    return probes.select(
        *others,
        F.when(is_pq, "parquet").when(is_csv, "csv").otherwise("invalid").alias("format"),
        F.when(is_pq, footer["num_rows"]).when(is_csv, rows).alias("row_count"),
        F.when(size == 0, "empty").when(starts_parquet & ~is_pq, "truncated_parquet")
        .when(~is_pq & ~is_csv, "unrecognized").alias("reason"),
        F.when(is_pq, footer["columns"]).alias("columns"),
        F.when(is_csv, header_line(head)).alias("header_line"))


def classify(objects: DataFrame, feeds: tuple[Feed, ...] = TRIP_FEEDS, path_col: str = "object_path") -> DataFrame:
    """Judge every object (rows with ``content``) by its bytes, ignoring its file name.

    Adds ``format`` ('parquet', 'csv' or 'invalid'), ``row_count`` (data rows of a
    readable file), ``reason`` for an invalid one ('empty', 'truncated_parquet',
    'unrecognized'), ``columns``, the Parquet schema as (name, Spark type) pairs, and
    ``header_line`` of a CSV file.  A file that opens with the Parquet magic but has
    no complete footer is invalid, never CSV.  CSV must carry the feed's required
    columns in its header.  A Parquet file is decoded to its last row in one Python call, as
    damaged pages do not show in the footer; other files never reach Python.
    """
    content = F.col("content")
    size = F.length(content).cast("bigint")
    starts_parquet = (size >= 4) & (F.hex(F.substring(content, 1, 4)) == PARQUET_MAGIC_HEX)
    probes = objects.withColumns({"size": size, "head": content,
                                  "footer": F.when(starts_parquet, parquet_facts(F.when(starts_parquet, content)))})
    return judge(probes, feeds, path_col, csv_data_rows(content))


def schema_columns(classified: DataFrame, keys: list[str]) -> DataFrame:
    """One row per column of every readable Parquet object: name, 1-based position, type."""
    pq = classified.where(F.col("format") == "parquet")
    return pq.select(*keys, F.posexplode("columns").alias("pos", "col")).select(
        *keys, F.col("col.name").alias("column_name"), (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.type").alias("data_type"))
