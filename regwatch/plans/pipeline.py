"""The screen's layers, built lazily from the landing tables.

``Pipeline`` exposes each layer as a DataFrame. Layers are composed into one
logical plan, so Catalyst prunes columns and pushes filters down to the
parquet scans, and identical shuffles of a shared layer are reused. Naming a
layer in ``store`` writes it to the warehouse the first time it is built and
reads the stored copy from then on, which is where a job's outputs and
lineage cuts go.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regwatch import AS_OF, schemas
from regwatch.operators import documents, enrichment, extraction, network, scoring, silver, star
from regwatch.sources.raw import RawTables
from regwatch.sources.store import Warehouse, read_or_empty


class Pipeline:
    """Layers of the screen over one landing folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF,
                 warehouse: Warehouse | None = None, store: tuple[str, ...] = (),
                 with_extraction: bool = True, raw=None):
        self.spark = spark
        # The landing tables by name: those under root, or others that the caller has merged.
        self.raw = raw or RawTables(spark, root)
        self.as_of = as_of
        self.warehouse = warehouse
        self.store = set(store)
        self.with_extraction = with_extraction

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.warehouse is not None and name in self.store:
            return self.warehouse.write(name, df)
        return df

    # Bronze ---------------------------------------------------------------

    @cached_property
    def register(self) -> DataFrame:
        return self._keep("companies_raw", self.raw.register_rows)

    @cached_property
    def enrichment(self) -> DataFrame:
        return self._keep("company_enrichment",
                          enrichment.assemble_enrichment(self.raw.company_responses))

    @cached_property
    def officer_histories(self) -> DataFrame:
        return self._keep("officer_appointments", enrichment.stitch_pages(self.raw.appointment_pages))

    @cached_property
    def walked_pages(self) -> DataFrame:
        return enrichment.walked_pages(self.raw.appointment_pages)

    @cached_property
    def accounts_pdfs(self) -> DataFrame:
        return self._keep("accounts_pdfs", documents.valid_pdfs(self.raw.document_responses))

    @cached_property
    def accounts_documents(self) -> DataFrame:
        return self._keep("accounts_documents",
                          documents.accounts_documents(self.raw.document_responses))

    # Silver ---------------------------------------------------------------

    @cached_property
    def companies(self) -> DataFrame:
        return self._keep("silver_companies", silver.clean_companies(self.register, self.as_of))

    @cached_property
    def company_live(self) -> DataFrame:
        return self._keep("silver_company_live", silver.company_live(self.enrichment))

    @cached_property
    def officers(self) -> DataFrame:
        return self._keep("silver_officers", silver.flatten_officers(self.enrichment))

    @cached_property
    def filings(self) -> DataFrame:
        return self._keep("silver_filings", silver.flatten_filings(self.enrichment))

    @cached_property
    def officer_appointments(self) -> DataFrame:
        return self._keep("silver_officer_appointments", silver.walked_appointments(self.walked_pages))

    @cached_property
    def latest_accounts(self) -> DataFrame:
        return documents.latest_accounts(self.enrichment)

    @cached_property
    def turnover(self) -> DataFrame:
        return silver.officer_turnover(self.officers, self.as_of)

    # Network --------------------------------------------------------------

    @cached_property
    def directors(self) -> DataFrame:
        return self._keep("director_network_risk", network.director_profile(self.officer_appointments))

    @cached_property
    def network(self) -> DataFrame:
        return self._keep("company_network_flag",
                          network.company_network_flag(self.officers, self.directors))

    # Extraction -----------------------------------------------------------

    @cached_property
    def _parsed_replies(self) -> tuple[DataFrame, DataFrame]:
        return extraction.parse_extractions(self.raw.model_replies)

    @cached_property
    def extracted(self) -> DataFrame:
        if not self.with_extraction:
            # The extraction step has not run: its table is absent and reads as empty.
            path = self.warehouse.table_root("ai_extracted_flags") if self.warehouse else None
            return read_or_empty(self.spark, path, schemas.EXTRACTED_FLAGS)
        return self._keep("ai_extracted_flags", self._parsed_replies[0])

    @cached_property
    def extraction_rejects(self) -> DataFrame:
        return self._keep("extraction_rejects", self._parsed_replies[1])

    # Gold -----------------------------------------------------------------

    @cached_property
    def fact(self) -> DataFrame:
        return self._keep("fact_risk_flag", scoring.score_companies(
            self.companies, self.company_live, self.turnover, self.network, self.extracted, self.as_of))

    @cached_property
    def dim_company(self) -> DataFrame:
        return self._keep("dim_company", star.dim_company(self.companies, self.company_live))

    @cached_property
    def dim_officer(self) -> DataFrame:
        return self._keep("dim_officer", star.dim_officer(self.officers, self.directors))

    @cached_property
    def dim_sic(self) -> DataFrame:
        return self._keep("dim_sic", star.dim_sic(self.companies))

    @cached_property
    def fact_filing(self) -> DataFrame:
        return self._keep("fact_filing", star.fact_filing(self.filings))

