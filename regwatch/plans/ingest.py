"""Bronze jobs: enrichment merges, officer histories, worklists and the sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.operators import enrichment, worklists
from regwatch.plans.common import open_warehouse, pipeline
from regwatch.sources.raw import RawTables
from regwatch.sources.register_csv import read_register
from regwatch.sources.store import upsert

# Landing split of the merge demonstration: rows before it are the stored
# table, rows from it on are the new batch.
UPSERT_CUTOFF = "2026-09-15 00:00:00"


def enrich_companies(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Assemble settled companies from the landed responses and merge them into the table."""
    wh = open_warehouse(spark, "enrich-companies", tables)
    batch = enrichment.assemble_enrichment(RawTables(spark, root).company_responses)
    return wh.upsert("company_enrichment", batch, "company_number", "fetched_at")


def upsert_enrichment(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Merge the responses landed from ``cutoff`` on into the table built from earlier ones."""
    wh = open_warehouse(spark, "upsert-enrichment")
    responses = RawTables(spark, root).company_responses
    at = F.lit(cutoff).cast("timestamp")
    current = wh.write("company_enrichment",
                       enrichment.assemble_enrichment(responses.where(F.col("fetched_at") < at)))
    batch = enrichment.assemble_enrichment(responses.where(F.col("fetched_at") >= at))
    # The merge reads the stored snapshot and writes a new one beside it.
    return wh.write("company_enrichment", upsert(current, batch, "company_number", "fetched_at"))


def enrich_officers(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Stitch landed appointment pages and merge the histories into the table."""
    wh = open_warehouse(spark, "enrich-officers", tables)
    histories = enrichment.stitch_pages(RawTables(spark, root).appointment_pages)
    return wh.upsert("officer_appointments", histories, "officer_id", "fetched_at")


def pending_companies(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    p = pipeline(spark, root, "pending-companies")
    return worklists.pending_companies(raw.register_rows, raw.sample_targets, p.enrichment)


def pending_officers(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    p = pipeline(spark, root, "pending-officers")
    return worklists.pending_officers(p.officers, raw.sample_targets, p.officer_histories)


def hash_sample(spark: SparkSession, root: str, seed: str = worklists.SAMPLE_SEED,
                n: int = worklists.SAMPLE_SIZE) -> DataFrame:
    """Draw the reproducible sample and store it as the new sample table."""
    wh = open_warehouse(spark, "hash-sample")
    sample = worklists.hash_sample(RawTables(spark, root).register_rows, seed, n)
    return wh.write("sample_targets", sample)


def sample_rotation(spark: SparkSession, root: str, seed: str = worklists.SAMPLE_SEED,
                    n: int = worklists.SAMPLE_SIZE) -> DataFrame:
    """Store the new hash sample and report what to fetch, keep and drop."""
    wh = open_warehouse(spark, "sample-rotation")
    p = pipeline(spark, root, "sample-rotation")
    sample = wh.write("sample_targets", worklists.hash_sample(p.raw.register_rows, seed, n))
    return wh.write("sample_rotation", worklists.sample_rotation(sample, p.enrichment))


def drop_stale(spark: SparkSession, root: str) -> DataFrame:
    """Report and remove stored rows of companies that left the current sample."""
    p = pipeline(spark, root, "drop-stale",
                 store=("company_enrichment", "accounts_pdfs", "ai_extracted_flags"))
    wh = p.warehouse
    current = worklists.sample_numbers(p.raw.sample_targets)
    tables = {"company_enrichment": p.enrichment, "accounts_pdfs": p.accounts_pdfs,
              "ai_extracted_flags": p.extracted}
    report = wh.write("stale_rows", worklists.stale_rows(tables, current))
    for name, df in tables.items():
        wh.write(name, worklists.drop_stale(df, current))
    return report


def load_register(spark: SparkSession, folder: str) -> DataFrame:
    """Read every bulk file under ``folder`` and write the bronze register table."""
    wh = open_warehouse(spark, "load-register")
    return wh.write("companies_raw", read_register(spark, folder))


__all__ = ["enrich_companies", "upsert_enrichment", "enrich_officers", "pending_companies",
           "pending_officers", "hash_sample", "sample_rotation", "drop_stale", "load_register"]
