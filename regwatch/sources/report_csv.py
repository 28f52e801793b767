"""Report tables as UTF-8 CSV with a header row, written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fields are quoted when they hold a comma, quote or line break, quotes are
# doubled, NULL is an empty field, dates are ISO, and spaces are kept.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Fields may span lines, so each file is read whole by one task.
    "maxRecordsPerFile": "1000000",
}

# The report import: header skipped, typed by the given schema, values that do
# not fit their type read as NULL and no row dropped; quoted fields may span lines.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_report(df: DataFrame, path: str) -> None:
    """Write ``df`` under ``path`` as CSV files of at most a million rows, each with a header row."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read an exported report CSV into typed columns; unreadable values are NULL."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
