"""Feed presets: the names and column layouts of the trip feeds.

A feed is one publisher's table of trips.  The presets describe the two trip
feeds; other feeds are described with the same ``Feed`` class.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Canonical curated columns of the yellow feed, in the publisher's order.
YELLOW_COLUMNS = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, cbd_congestion_fee double"
)

# Canonical curated columns of the green feed, in the publisher's order.
GREEN_COLUMNS = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID int, DOLocationID int, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double"
)


@dataclass(frozen=True)
class Feed:
    """One trip feed.

    ``pickup`` and ``dropoff`` are the feed's own timestamp column names, renamed
    to the shared ``pickup_datetime`` and ``dropoff_datetime`` when feeds are
    aligned.  ``columns`` is the DDL of the curated schema every month of the feed
    is cast to.  ``required`` lists the header names a CSV file must carry to be
    accepted as this feed's data.
    """

    name: str
    pickup: str
    dropoff: str
    columns: str = ""
    zone: str = "PULocationID"
    extra_required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def renames(self) -> dict[str, str]:
        return {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}

    @property
    def required(self) -> tuple[str, ...]:
        return (self.pickup, self.dropoff, self.zone) + tuple(self.extra_required)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


GREEN = Feed("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", GREEN_COLUMNS)
YELLOW = Feed("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", YELLOW_COLUMNS)

# The two trip feeds, green first: the unified table keeps green's column order.
TRIP_FEEDS: tuple[Feed, ...] = (GREEN, YELLOW)

# Trip tables as delivered, one per feed, carrying the file period as src_year, src_month.
TRIP_TABLES = {"green": "green_tripdata", "yellow": "yellow_tripdata"}


def feed_by_name(name: str, feeds: tuple[Feed, ...] = TRIP_FEEDS) -> Feed:
    for feed in feeds:
        if feed.name == name:
            return feed
    raise KeyError(f"unknown feed {name!r}")
