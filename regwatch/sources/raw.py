"""The raw landing tables of the screen, one parquet dataset each under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landing tables and what one row is.
RAW_TABLES = {
    "register_rows": "a line of a monthly bulk register file",
    "sample_targets": "a company chosen for enrichment",
    "company_responses": "an API request for a sampled company's profile, officers or filings",
    "appointment_pages": "a request for one page of an officer's appointment history",
    "document_responses": "a fetch of a company's latest accounts document",
    "accounts_archive": "an accounts PDF received outside the fetcher",
    "model_replies": "a model request to read a company's accounts",
    "model_calls": "a logged model call with its token counts",
    "sql_runs": "a run of a generated query that answers a question",
    "sql_result_rows": "a row that a generated query or its reference query returned",
    "extraction_labels": "a hand label of a read company's accounts",
}


class RawTables:
    """Lazy readers for the landing tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown landing table {name!r}")
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
