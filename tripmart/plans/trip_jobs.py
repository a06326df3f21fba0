"""Jobs over the delivered trip tables.

Each job takes a SparkSession and the folder holding the tables
(``green_tripdata``, ``yellow_tripdata``, ``taxi_zones`` as Parquet) and returns
a DataFrame.  A year argument selects files by their period (``src_year``), not
trips by pickup date; the filter reaches the Parquet scan as a pushed predicate,
or prunes partitions when the folder is partitioned by period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import GREEN, TRIP_FEEDS, TRIP_TABLES, YELLOW
from tripmart.functions.periods import month_start
from tripmart.operators import align, analytics, fares, flows, graph, occupancy, quality, report
from tripmart.session import checkpoint_root, read_table

REPORT_YEAR = 2024


def read_feeds(spark: SparkSession, root: str, year: int | None = None) -> dict[str, DataFrame]:
    """The trip table of every feed, restricted to files of ``year`` when given."""
    frames = {}
    for feed in TRIP_FEEDS:
        df = read_table(spark, root, TRIP_TABLES[feed.name])
        if year is not None:
            df = df.where(F.col("src_year") == year)
        frames[feed.name] = df
    return frames


def unified_trips(spark: SparkSession, root: str, year: int | None = None, case_sensitive: bool = True) -> DataFrame:
    """Both feeds aligned into one table of trips with a ``service_type`` tag."""
    return align.unify(read_feeds(spark, root, year), TRIP_FEEDS, case_sensitive)


def monthly_revenue_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """The monthly revenue report of one year of files."""
    return report.monthly_revenue(unified_trips(spark, root, year))


def report_with_counts(trips: DataFrame) -> tuple[DataFrame, Observation]:
    """The report, plus per-feed trip counts observed while the same scan runs.

    The counts arrive with the action that materialises the report, so the trips
    are read once for both.
    """
    obs = Observation("trip_counts")
    feeds = [f.name for f in TRIP_FEEDS]
    observed = trips.observe(obs, *[F.count(F.when(F.col(align.SERVICE_TYPE) == f, 1)).alias(f) for f in feeds])
    return report.monthly_revenue(observed), obs


def report_all_years(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue report over every delivered file of every year at once."""
    return report.monthly_revenue(unified_trips(spark, root))


def sum_revenue_components(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.sum_revenue_components(unified_trips(spark, root, year))


def avg_trip_metrics(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.avg_trip_metrics(unified_trips(spark, root, year))


def count_by_service(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.count_by_service(unified_trips(spark, root, year))


def count_by_service_sql(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.sql_over_trips(spark, unified_trips(spark, root, year), report.COUNT_BY_SERVICE_SQL)


def sql_over_trips_view(spark: SparkSession, root: str) -> DataFrame:
    """Trips per feed and file year, answered in SQL over the registered view."""
    return report.sql_over_trips(spark, unified_trips(spark, root), report.COUNT_BY_SERVICE_YEAR_SQL)


def group_by_ordinal(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.group_counts(unified_trips(spark, root, year))


def preview_rows(spark: SparkSession, root: str, year: int = REPORT_YEAR, n: int = 20) -> DataFrame:
    return report.preview(monthly_revenue_report(spark, root, year), n=n)


def revenue_rollup(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.revenue_rollup(unified_trips(spark, root, year))


def revenue_by_borough(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return report.revenue_by_borough(unified_trips(spark, root, year), read_table(spark, root, "taxi_zones"))


def top_zones_by_revenue(spark: SparkSession, root: str, year: int = REPORT_YEAR, k: int = 5) -> DataFrame:
    return report.top_zones_by_revenue(monthly_revenue_report(spark, root, year), k)


def upsert_report_months(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                         namespace: str | None = None) -> DataFrame:
    """Publish the report of the year's first half, merge the full year's report into
    that table by key, and return the table read back."""
    from tripmart.session import scratch_dir
    from tripmart.sinks.tables import fresh_namespace, publish, upsert_table
    ns = namespace or fresh_namespace(spark, scratch_dir(spark, "warehouse"))
    table = f"{ns}.reports_{year:04d}"
    old_trips = unified_trips(spark, root, year).where(F.col("src_month").between(1, 6))
    publish(report.monthly_revenue(old_trips), table)
    upsert_table(spark, table, monthly_revenue_report(spark, root, year), report.REPORT_KEYS)
    return spark.table(table)


def report_reconciliation(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    trips = unified_trips(spark, root, year)
    return report.reconcile(trips, report.monthly_revenue(trips))


def rename_feed_columns(spark: SparkSession, root: str, feed: str = "green") -> DataFrame:
    f = GREEN if feed == "green" else YELLOW
    return align.rename_feed_columns(read_table(spark, root, TRIP_TABLES[f.name]), f)


def project_common_columns(spark: SparkSession, root: str, feed: str = "yellow",
                           case_sensitive: bool = True) -> DataFrame:
    """One feed projected to the columns both feeds share after renaming."""
    frames = read_feeds(spark, root)
    renamed = {f.name: align.rename_feed_columns(frames[f.name], f) for f in TRIP_FEEDS}
    names = align.common_columns([renamed[f.name] for f in TRIP_FEEDS], case_sensitive)
    return align.project_columns(renamed[feed], names, case_sensitive)


def tag_service_type(spark: SparkSession, root: str, feed: str = "green") -> DataFrame:
    return align.tag_service_type(read_table(spark, root, TRIP_TABLES[feed]), feed)


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return unified_trips(spark, root)


def project_report_keys(spark: SparkSession, root: str) -> DataFrame:
    return report.project_report_keys(unified_trips(spark, root))


def truncate_to_month(spark: SparkSession, root: str) -> DataFrame:
    yellow = read_table(spark, root, TRIP_TABLES["yellow"])
    return yellow.select(YELLOW.pickup, month_start(YELLOW.pickup).alias("month_start"))


def file_period_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_period_mismatch(unified_trips(spark, root))


def trip_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_quality_profile(unified_trips(spark, root))


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_trips(unified_trips(spark, root))


def zone_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_reference_check(unified_trips(spark, root), read_table(spark, root, "taxi_zones"))


def period_coverage(spark: SparkSession, root: str, start: str = "2023-01", end: str = "2024-12") -> DataFrame:
    grid = quality.expected_periods(spark, [f.name for f in TRIP_FEEDS], start, end)
    return quality.period_coverage(unified_trips(spark, root), grid)


def drilldown_zone_month(spark: SparkSession, root: str, zone: int = 161, month: str = "2024-03",
                         year: int = REPORT_YEAR) -> DataFrame:
    """Every yellow trip of one report cell: pickup zone and pickup month, files of ``year``."""
    yellow = read_table(spark, root, TRIP_TABLES["yellow"]).where(F.col("src_year") == year)
    return quality.drilldown(yellow, zone, month, YELLOW.pickup)


def approx_fare_quantiles(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return analytics.approx_fare_quantiles(unified_trips(spark, root, year))


def approx_distinct_dropoffs(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return analytics.approx_distinct_dropoffs(unified_trips(spark, root, year))


def sampled_revenue_estimate(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return analytics.sampled_revenue_estimate(unified_trips(spark, root, year))


def year_over_year_revenue(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return analytics.year_over_year_revenue(unified_trips(spark, root), year)


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_revenue_forecast(unified_trips(spark, root))


def fare_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fare_anomaly_flags(unified_trips(spark, root))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of every day per feed."""
    return occupancy.peak_trips_under_way(unified_trips(spark, root))


def expected_fares(spark: SparkSession, root: str, first_new: tuple[int, int] = (2024, 10),
                   model: str | None = None) -> DataFrame:
    """Every trip of the files from ``first_new`` (year, month) on with the fare that earlier files suggest.

    The fares are learnt from the earlier files and saved, unless ``model`` names a saved model.
    """
    from tripmart.session import scratch_dir
    trips = unified_trips(spark, root)
    new = F.struct("src_year", "src_month") >= F.struct(*[F.lit(part).cast(trips.schema[c].dataType)
                                                          for c, part in zip(("src_year", "src_month"), first_new)])
    if model is None:
        model = scratch_dir(spark, "fare-model")
        fares.learn(trips.where(~new), model)
    whole, number = ("src_year", "src_month", "PULocationID", "DOLocationID"), ("trip_distance", "fare_amount", "expected_fare")
    types = dict.fromkeys(whole, "int") | dict.fromkeys(number, "double")
    priced = fares.expect(trips.where(new), model)
    return priced.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in (
        align.SERVICE_TYPE, "src_year", "src_month", "pickup_datetime", "dropoff_datetime", "PULocationID",
        "DOLocationID", "trip_distance", "fare_amount", "expected_fare")])


def zone_flow_rank(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return graph.zone_flow_rank(unified_trips(spark, root, year))


def anonymous_trip_flows(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return flows.anonymous_trip_flows(unified_trips(spark, root), read_table(spark, root, "taxi_zones"))


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return flows.zone_travel_times(unified_trips(spark, root), read_table(spark, root, "taxi_zones"))


def payment_mix_by_month(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return analytics.payment_mix(unified_trips(spark, root, year))


def airport_trip_revenue(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return analytics.airport_trip_revenue(unified_trips(spark, root, year), read_table(spark, root, "taxi_zones"))


def compaction_roundtrip_check(spark: SparkSession, root: str, files_per_month: int = 4) -> DataFrame:
    """Write both trip tables to a curated zone, read them back and compare each
    period's rows in and out, with an order-free content checksum."""
    from tripmart.session import scratch_dir
    from tripmart.sinks.curated import write_months
    base = scratch_dir(spark, "roundtrip")
    checks = []
    for feed in TRIP_FEEDS:
        table = read_table(spark, root, TRIP_TABLES[feed.name])
        feed_root = f"{base}/pq/{feed.name}"
        write_months(table, feed_root, files_per_month)
        back = spark.read.parquet(feed_root)
        checks.append(quality.roundtrip_check(table, back, ["src_year", "src_month"])
                      .select(F.lit(feed.name).alias(align.SERVICE_TYPE), "*"))
    return checks[0].unionByName(checks[1])
