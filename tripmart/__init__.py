"""tripmart: a Spark-native pipeline for monthly trip-record files.

It lands monthly trip files from several feeds in a data lake, compacts them into
partitioned Parquet while reporting missing and damaged months, aligns the feeds
into one table of trips, and builds and publishes a monthly revenue report by
pickup zone, pickup month and feed.  Every step is expressed with Spark's
DataFrame, SQL and Structured Streaming APIs so that it scales with the cluster.
"""

__all__ = ["feeds", "functions", "operators", "sources", "sinks", "plans", "streaming"]
