"""Accounts jobs: which documents to fetch, what was fetched, and extraction."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from regwatch.functions.pdf import read_pdf
from regwatch.operators import documents, extraction, grounding, statements, worklists
from regwatch.operators.rubric import rubric_reply
from regwatch.plans.common import open_warehouse, pipeline
from regwatch.sources.raw import RawTables

RULES_MODEL = "rules-v1"


def latest_accounts(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "latest-accounts").latest_accounts


def pending_documents(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "pending-documents")
    return worklists.pending_documents(p.latest_accounts, p.accounts_documents)


def pending_pdfs(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "pending-pdfs")
    return worklists.pending_pdfs(p.latest_accounts, p.raw.sample_targets, p.accounts_pdfs)


def document_text(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_text(RawTables(spark, root).document_responses)


def fetch_accounts_text(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Record each company's document format and XHTML text in the accounts documents table."""
    p = pipeline(spark, root, "fetch-accounts-text", tables=tables)
    return p.warehouse.upsert("accounts_documents", p.accounts_documents, "company_number", "fetched_at")


def fetch_accounts_pdf(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Validate PDF signatures and store the genuine bodies in the accounts PDFs table."""
    p = pipeline(spark, root, "fetch-accounts-pdf", tables=tables)
    return p.warehouse.upsert("accounts_pdfs", p.accounts_pdfs, "company_number", "fetched_at")


def extraction_inputs(spark: SparkSession, root: str, company: str | None = None,
                      limit: int | None = None) -> DataFrame:
    return documents.extraction_inputs(pipeline(spark, root, "extraction-inputs").accounts_pdfs,
                                       company, limit)


def extract_flags(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Parse the landed replies, quarantine unusable ones and store the latest valid flags."""
    p = pipeline(spark, root, "extract-flags", store=("extraction_rejects",), tables=tables)
    _ = p.extraction_rejects
    return p.warehouse.upsert("ai_extracted_flags", p.extracted, "company_number", "extracted_at")


def extraction_rejects(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "extraction-rejects").extraction_rejects


def extract_with_rules(spark: SparkSession, root: str) -> DataFrame:
    """Read the flags offline from each stored document's text by the rubric."""
    p = pipeline(spark, root, "extract-with-rules")
    docs = extraction.readable_documents(p.accounts_documents, p.accounts_pdfs)
    return extraction.extract_with_rules(docs, model=RULES_MODEL)


def _rubric_client():
    """A deterministic stand-in model: the rubric read over the document's text."""
    def read(company_number: str, instruction: str, content: bytes | str) -> str:
        return rubric_reply(content if isinstance(content, str) else read_pdf(content) or "")
    return read


def extract_with_model(spark: SparkSession, root: str, client_factory=_rubric_client,
                       model: str = RULES_MODEL, requested_at: datetime | None = None) -> DataFrame:
    """Send each company's stored PDF, or else its XHTML text, to the model with the rubric.

    The raw replies are written before anything parses them, so reruns cost no new calls.
    """
    p = pipeline(spark, root, "extract-with-model")
    docs = extraction.model_inputs(p.accounts_documents, p.accounts_pdfs)
    stamp = requested_at or datetime.now(timezone.utc)
    return p.warehouse.write("model_replies", extraction.extract_with_model(docs, client_factory, model, stamp))


def document_text_pdf(spark: SparkSession, root: str) -> DataFrame:
    """Text of every accounts PDF, from the fetched documents and from the archive."""
    raw = RawTables(spark, root)
    return documents.document_text_pdf(documents.fetched_pdfs(raw.document_responses).unionByName(
        raw.accounts_archive.select("company_number", "filing_date", "content")))


def new_statements(spark: SparkSession, root: str) -> DataFrame:
    """What the latest accounts say that earlier ones did not, with how many companies say it."""
    raw = RawTables(spark, root)
    fetched = raw.document_responses
    columns = ["company_number", "text"]
    latest = documents.document_text(fetched).select(columns).unionByName(
        documents.document_text_pdf(documents.fetched_pdfs(fetched)).select(columns))
    # Written once: two steps read the latest statements' texts, and PDFs are slow to read.
    warehouse = open_warehouse(spark, "new-statements")
    earlier = documents.document_text_pdf(raw.accounts_archive).select(columns)
    return statements.new_statements(warehouse.write("latest_texts", latest), warehouse.write("earlier_texts", earlier))


def evidence_grounding(spark: SparkSession, root: str, most_invented: float = 0.05) -> DataFrame:
    """Check the model's quotes against the accounts; store the share that stands in none of them."""
    p = pipeline(spark, root, "evidence-grounding")
    fetched = p.raw.document_responses
    texts = documents.document_text(fetched).select("company_number", "text").unionByName(
        documents.document_text_pdf(documents.fetched_pdfs(fetched)).select("company_number", "text"))
    checked = p.warehouse.write("evidence_grounding", grounding.ground_quotes(p.extracted, texts))
    p.warehouse.write("invented_quotes", grounding.invented_share(checked, most_invented))
    return checked
