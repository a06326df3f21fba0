"""Writers: raw files landed from executors, curated Parquet, and warehouse tables."""
