"""Calendar months and the names derived from a period (feed, year, month)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """Midnight on day 1 of the wall-clock month of ``ts``, as ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp and shift by the session zone
    where daylight saving skips midnight; going through ``date`` keeps wall-clock
    time, so every result has time 00:00:00.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def file_month_start(year: Column | str, month: Column | str) -> Column:
    """First instant of the month a file period names, as ``timestamp_ntz``."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1)).cast("timestamp_ntz")


def padded_month(month: Column) -> Column:
    """Month number as two digits, ``01`` to ``12``."""
    return F.format_string("%02d", month)


def four_digit_year(year: Column) -> Column:
    """Year as four digits."""
    return F.format_string("%04d", year)


def trip_file_name(feed: Column, year: Column, month: Column) -> Column:
    """``<feed>_tripdata_<YYYY>-<MM>.parquet``, the publisher's file name of a period."""
    return F.concat(feed, F.lit("_tripdata_"), four_digit_year(year), F.lit("-"), padded_month(month),
                    F.lit(".parquet"))


def raw_object_path(feed: Column, year: Column, month: Column) -> Column:
    """``raw/<feed>/<YYYY>/<MM>/<file name>``, where a period's file lands in the raw zone."""
    return F.concat_ws("/", F.lit("raw"), feed, four_digit_year(year), padded_month(month),
                       trip_file_name(feed, year, month))


def curated_dir(feed: Column, year: Column, month: Column) -> Column:
    """``pq/<feed>/<YYYY>/<MM>``, the curated folder of a period."""
    return F.concat_ws("/", F.lit("pq"), feed, four_digit_year(year), padded_month(month))


def report_table_name(year: Column) -> Column:
    """``reports_<YYYY>``, the warehouse table of a year's report."""
    return F.concat(F.lit("reports_"), four_digit_year(year))
