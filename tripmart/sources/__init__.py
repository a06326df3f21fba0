"""Readers: curated Parquet folders, raw Parquet files grouped by schema, and CSV bytes."""
