"""Expected-result SQL, one file per query, stating in DuckDB's dialect what a job returns.

The files read the tables under their own names (``green_tripdata``,
``yellow_tripdata``, ``taxi_zones``, ``raw_objects``) and serve as independent
checks of the DataFrame jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query that has expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
