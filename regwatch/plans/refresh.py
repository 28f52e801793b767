"""Scheduled refresh: merge what has landed into the stored tables and tell whose risk changed."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch import AS_OF, schemas
from regwatch.operators import extraction, scoring
from regwatch.plans.pipeline import Pipeline
from regwatch.session import apply_defaults, run_dir
from regwatch.sources.raw import RawTables
from regwatch.sources.store import Warehouse
from regwatch.streaming.jobs import PAGES, RESPONSES
from regwatch.streaming.versioned import VersionedTable

# The moment that splits the sample landing into an earlier and a later run.
PREVIOUS_RUN = "2026-09-15"
SCORES = "fact_risk_flag"


def _landed(df: DataFrame, at: str, since: str | None, before: str | None) -> DataFrame:
    def moment(text: str) -> Column:
        return F.lit(text).cast("timestamp")

    if since:
        df = df.where(F.col(at) >= moment(since))
    return df.where(F.col(at) < moment(before)) if before else df


def refresh(spark: SparkSession, root: str, tables: str, as_of: str = AS_OF,
            since: str | None = None, before: str | None = None) -> DataFrame:
    """Bring the tables in the folder ``tables`` up to date, score every company and return the changes.

    Reads the responses, pages and replies that landed from ``since`` on and
    before ``before``; rows that were merged earlier may come again. What is
    stored is the newest attempt of each request, so a company or officer whose
    answers arrive in several runs ends as if they had all come in one. Changes
    are relative to the scores of the run before; the first run reports none.
    """
    apply_defaults(spark)
    warehouse, raw = Warehouse(spark, tables), RawTables(spark, root)

    def merged_table(name: str, schema: str, updates: DataFrame, key: list[str], at: str) -> DataFrame:
        # Only the splits in which an update lies are written again.
        return VersionedTable(spark, f"{tables}/{name}", schema, key[0]).merge_newest(updates, key, at)

    responses = merged_table("company_attempts", RESPONSES, _landed(raw.company_responses, "fetched_at", since, before),
                             ["company_number", "endpoint"], "fetched_at")
    pages = merged_table("officer_page_attempts", PAGES, _landed(raw.appointment_pages, "fetched_at", since, before),
                         ["officer_id", "start_index"], "fetched_at")
    landed_replies = _landed(raw.model_replies, "requested_at", since, before)
    replies = merged_table("valid_replies", schemas.MODEL_REPLIES, extraction.latest_valid_replies(landed_replies),
                           ["company_number"], "requested_at")
    merged = SimpleNamespace(register_rows=raw.register_rows, company_responses=responses,
                             appointment_pages=pages, model_replies=replies)
    previous = warehouse.read(SCORES) if warehouse.path(SCORES) else None
    current = Pipeline(spark, root, as_of=as_of, warehouse=warehouse, raw=merged,
                       store=("company_enrichment", SCORES)).fact
    return scoring.risk_changes(current if previous is None else previous, current)


def risk_changes(spark: SparkSession, root: str, tables: str | None = None,
                 previous_run: str = PREVIOUS_RUN, as_of: str = AS_OF) -> DataFrame:
    """Two scheduled runs over one landing: as it stood at ``previous_run``, then with all that came since."""
    tables = tables or run_dir(spark, "risk-changes")
    refresh(spark, root, tables, as_of=previous_run, before=previous_run)
    return refresh(spark, root, tables, as_of=as_of, since=previous_run)
