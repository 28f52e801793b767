"""Accounts documents: which filing to fetch, and what was fetched.

Every operator here works per company within a row or a single aggregate, so
documents are never gathered beyond their own company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch import schemas
from regwatch.functions import iso_date
from regwatch.functions.pdf import pdf_text
from regwatch.functions.text import xhtml_text
from regwatch.operators.silver import listed_items

XHTML = "application/xhtml+xml"
PDF = "application/pdf"
# The first four bytes of a genuine PDF: "%PDF".
PDF_MAGIC = bytes.fromhex("25504446")


def latest_accounts(enrichment: DataFrame) -> DataFrame:
    """Per enriched company, the newest accounts filing that links to a document.

    An undated filing (no date, or not an ISO date) ranks newest; ties go to
    the smallest URL. The choice is made inside each company's own payload,
    so it needs no shuffle.
    """
    items = listed_items("filing_history", schemas.FILING_ITEM)
    candidates = F.filter(items, lambda i: (i.category == "accounts")
                          & i.links.document_metadata.isNotNull())
    # Ascending order of (dated, -days since epoch, url) puts the winner first.
    keyed = F.transform(candidates, lambda i: F.struct(
        iso_date(i.date).isNotNull().alias("dated"),
        (-F.unix_date(F.coalesce(iso_date(i.date), F.lit("1970-01-01").cast("date")))).alias("newest"),
        i.links.document_metadata.alias("doc_url"),
        iso_date(i.date).alias("filing_date"),
        i.description.alias("accounts_type"),
    ))
    best = F.array_min(keyed)
    # Exploding a zero- or one-element array drops companies without a candidate.
    # A filter on ``best`` would be pushed below the projection and parse twice.
    return (enrichment.select("company_number", F.explode(F.array_compact(F.array(best))).alias("b"))
            .select("company_number", "b.filing_date", "b.accounts_type", "b.doc_url"))


def distinct_fetches(docs: DataFrame) -> DataFrame:
    """Document fetches with exact repeats collapsed (rows tying on key are copies)."""
    return docs.dropDuplicates(["company_number", "fetched_at"])


def valid_pdfs(docs: DataFrame) -> DataFrame:
    """Per company, the latest genuine PDF body of its accounts, with its size.

    Bodies that are error pages, lack the ``%PDF`` signature or are empty are
    dropped before anything is stored.
    """
    pdfs = docs.where((F.col("content_type") == PDF) & (F.col("status") == 200)
                      & (F.substring("content", 1, 4) == F.lit(PDF_MAGIC)))
    attempt = F.struct("filing_date", "description", "content", "fetched_at")
    return (pdfs.groupBy("company_number")
            .agg(F.max_by(attempt, "fetched_at").alias("p"))
            .select(
                "company_number",
                F.col("p.filing_date").alias("filing_date"),
                F.col("p.description").alias("accounts_type"),
                F.col("p.content").alias("pdf_bytes"),
                F.length("p.content").alias("size_bytes"),
                F.col("p.fetched_at").alias("fetched_at"),
            ))


def fetched_pdfs(docs: DataFrame) -> DataFrame:
    """Company, filing date and content of each PDF fetched with success."""
    return docs.where((F.col("content_type") == PDF) & (F.col("status") == 200)).select(
        "company_number", "filing_date", "content")


def document_text_pdf(files: DataFrame) -> DataFrame:
    """Plain text per company and distinct PDF, with the latest filing date it is stored under.

    Content without the ``%PDF`` signature gives no row; a scan or a file cut
    short keeps its row without text. Files are read where they lie, and only
    their digests and texts are shuffled.
    """
    pdfs = files.where(F.substring("content", 1, 4) == F.lit(PDF_MAGIC))
    read = pdfs.select("company_number", F.sha2("content", 256).alias("document_sha256"), "filing_date",
                       pdf_text(F.col("content")).alias("text"))
    per_file = read.groupBy("company_number", "document_sha256").agg(
        F.max("filing_date").alias("filing_date"), F.max("text").alias("text"))
    return per_file.withColumn("char_count", F.coalesce(F.length("text"), F.lit(0)))


def xhtml_fetches(docs: DataFrame) -> DataFrame:
    return docs.where((F.col("content_type") == XHTML) & (F.col("status") == 200)
                      & F.col("content").isNotNull())


def document_text(docs: DataFrame) -> DataFrame:
    """Plain text of each fetched XHTML document, one row per fetch."""
    fetched = distinct_fetches(xhtml_fetches(docs))
    return fetched.select(
        "company_number", "fetched_at", xhtml_text(F.col("content")).alias("text"),
    ).withColumn("char_count", F.length("text"))


def accounts_documents(docs: DataFrame) -> DataFrame:
    """Per company: which format its latest accounts offered and, for XHTML, the text.

    ``xhtml`` when XHTML is offered and was fetched, else ``pdf_only`` when a
    PDF is offered, else NULL (failed metadata included, which is stored so it
    is not retried). The latest successful XHTML fetch supplies the text and the
    filing's date and type; without one the company's latest row supplies these.
    """
    got_xhtml = (F.col("content_type") == XHTML) & (F.col("status") == 200)

    def offered(mime: str) -> Column:
        return F.coalesce(F.bool_or((F.col("meta_status") == 200) & F.map_contains_key("resources", mime)), F.lit(False))

    # The text is read where the document lies: it is smaller than the markup, which is not shuffled.
    read = docs.withColumn("doc_text", F.when(got_xhtml, xhtml_text(F.col("content"))))
    per_company = read.groupBy("company_number").agg(
        F.max_by(F.struct("filing_date", "description"), "fetched_at").alias("latest"),
        F.max_by(F.struct("filing_date", "description", "doc_text"), F.when(got_xhtml, F.col("fetched_at"))).alias("xhtml"),
        offered(XHTML).alias("offers_xhtml"), offered(PDF).alias("offers_pdf"),
        F.max("fetched_at").alias("fetched_at"),
    )
    use_xhtml = F.col("offers_xhtml") & F.col("xhtml").isNotNull()
    filing = F.when(use_xhtml, F.struct("xhtml.filing_date", "xhtml.description")).otherwise(F.col("latest"))
    text = F.when(use_xhtml, F.col("xhtml.doc_text"))
    return per_company.select(
        "company_number",
        filing.filing_date.alias("filing_date"),
        filing.description.alias("accounts_type"),
        F.when(use_xhtml, F.lit("xhtml")).when(F.col("offers_pdf"), F.lit("pdf_only")).alias("doc_format"),
        text.alias("doc_text"),
        F.coalesce(F.length(text), F.lit(0)).alias("char_count"),
        "fetched_at",
    )


def extraction_inputs(pdfs: DataFrame, company: str | None = None,
                      limit: int | None = None) -> DataFrame:
    """Stored PDFs with content to send for extraction, in company order.

    Every PDF is read again on each run; ``company`` keeps one company and
    ``limit`` the first rows in order.
    """
    df = pdfs.where(F.col("pdf_bytes").isNotNull() & (F.length("pdf_bytes") >= 1))
    if company is not None:
        df = df.where(F.col("company_number") == company)
    df = df.select("company_number", "filing_date", "accounts_type", "size_bytes").orderBy("company_number")
    if limit is not None:
        df = df.limit(limit)
    return df
