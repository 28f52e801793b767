"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regwatch.session import run_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder that all executors reach and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = run_dir(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
