"""Complete jobs. Each takes a Spark session and the folder holding the input
tables (``<folder>/<name>.parquet``) and returns its result as a DataFrame.
Jobs that keep a table write it under ``out_dir`` (by default a fresh folder
below ``spark.checkpoint.dir``) and return what they wrote, read back."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``, kept beside the job."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
