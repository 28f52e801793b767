"""Silver, network, gold and star jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regwatch import AS_OF
from regwatch.operators import combinations, exposure, groups, network, quality, scoring, silver, successors
from regwatch.plans.common import pipeline

SILVER_TABLES = ("company_enrichment", "silver_companies", "silver_company_live",
                 "silver_officers", "silver_filings")
NETWORK_TABLES = ("officer_appointments", "silver_officer_appointments",
                  "director_network_risk", "company_network_flag")
TOP_K = 20


def silver_refresh(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rebuild the silver layer: companies, live profiles, officers and filings."""
    p = pipeline(spark, root, "silver-refresh", store=SILVER_TABLES, as_of=as_of)
    # Building a stored layer writes it.
    _ = (p.company_live, p.officers, p.filings)
    return p.companies


def silver_company_live(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "silver-company-live").company_live


def silver_officers(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "silver-officers").officers


def silver_filings(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "silver-filings").filings


def silver_officer_appointments(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "silver-officer-appointments").officer_appointments


def officer_turnover(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return pipeline(spark, root, "officer-turnover", as_of=as_of).turnover


def director_network_risk(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "director-network-risk").directors


def network_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the network edges, the director profiles and the company network flags."""
    p = pipeline(spark, root, "network-refresh", store=("company_enrichment",) + NETWORK_TABLES)
    return p.network


def split_identities(spark: SparkSession, root: str) -> DataFrame:
    """People under several officer ids, whose insolvency record each id alone understates."""
    p = pipeline(spark, root, "split-identities")
    return network.split_identities(network.identified_officers(p.walked_pages), p.officer_appointments)


def officer_change_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When a company's officers changed several times in short order."""
    return silver.officer_change_bursts(pipeline(spark, root, "officer-change-bursts").officers)


def insolvency_officers(spark: SparkSession, root: str) -> DataFrame:
    """Who was in office when a company became insolvent, and what these people run today."""
    p = pipeline(spark, root, "insolvency-officers", store=("company_enrichment",))
    return network.insolvency_officers(p.filings, p.officers, p.walked_pages, p.officer_appointments)


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of companies that the same people run, with their insolvent members."""
    p = pipeline(spark, root, "company-groups", store=("silver_officer_appointments",))
    return groups.company_groups(p.officer_appointments, p.directors, p.warehouse)


def insolvency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How near each company stands to insolvencies, through any chain of shared officers."""
    p = pipeline(spark, root, "insolvency-exposure")
    return exposure.insolvency_exposure(p.officer_appointments, p.warehouse)


def phoenix_companies(spark: SparkSession, root: str) -> DataFrame:
    """Younger companies with nearly the name and an officer of an insolvent one."""
    p = pipeline(spark, root, "phoenix-companies", store=("silver_officer_appointments",))
    return successors.successors(p.officer_appointments, p.companies, successors.company_names(p.register))


def flag_combinations(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Which flags fire together, to see where the score counts one problem twice."""
    p = pipeline(spark, root, "flag-combinations", store=("company_enrichment",), as_of=as_of)
    return combinations.flag_combinations(p.fact)


def flag_evidence(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Case file: what decided each flag that fires, and when that was known."""
    p = pipeline(spark, root, "flag-evidence", as_of=as_of, store=(
        "company_enrichment", "silver_officers", "director_network_risk", "ai_extracted_flags", "fact_risk_flag"))
    officers = network.network_evidence(p.officers, p.directors, p.walked_pages)
    return scoring.flag_evidence(p.fact, p.companies, p.company_live, p.turnover, officers, p.extracted)


def gold_scoring(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Score every register company and write the gold risk fact as a full rebuild."""
    return pipeline(spark, root, "gold-scoring", store=("company_enrichment", "fact_risk_flag"),
                    as_of=as_of).fact


def score_without_extraction(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Score every company when the extracted-flags table was never written."""
    return pipeline(spark, root, "score-without-extraction", store=("company_enrichment", "fact_risk_flag"),
                    as_of=as_of, with_extraction=False).fact


def register_to_watchlist(spark: SparkSession, root: str, as_of: str = AS_OF,
                          k: int = TOP_K) -> DataFrame:
    """Run every layer from the raw tables and return the companies that need a look first."""
    p = pipeline(spark, root, "register-to-watchlist", as_of=as_of, store=(
        "companies_raw", "company_enrichment", "officer_appointments", "silver_companies",
        "silver_company_live", "silver_officers", "silver_officer_appointments",
        "silver_filings", "director_network_risk", "company_network_flag", "ai_extracted_flags",
        "extraction_rejects", "fact_risk_flag"))
    # No later layer reads these; naming them writes them.
    _ = p.officer_histories, p.filings, p.extraction_rejects
    order = [F.desc("risk_score"), F.asc("company_number")]
    top = p.fact.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "company_number", "company_name", "risk_score", "risk_tier")


def gold_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Check the keys of the star schema, write it, and return the company dimension.

    The check reads only the keys. A violated one raises before any of the tables is written.
    """
    p = pipeline(spark, root, "gold-star-refresh", store=("company_enrichment", "silver_companies"))
    keys = {"dim_company": "company_number", "dim_officer": "officer_id", "dim_sic": "sic_code"}
    bad = quality.key_violations({name: getattr(p, name).select(key) for name, key in keys.items()}).first()
    if bad:
        raise ValueError(f"dimension key violated: {bad.asDict()}")
    for name in ("dim_officer", "dim_sic", "fact_filing"):
        p.warehouse.write(name, getattr(p, name))
    return p.warehouse.write("dim_company", p.dim_company)


def dim_officer(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "dim-officer").dim_officer


def dim_sic(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "dim-sic").dim_sic


def fact_filing(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root, "fact-filing").fact_filing
