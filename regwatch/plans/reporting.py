"""Report jobs: the three exported tables and the measures built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regwatch.operators import quality, reports
from regwatch.plans.common import DEMO_SALT, pipeline
from regwatch.plans.pipeline import Pipeline
from regwatch.sources.report_csv import export_report

REPORT_TIERS = ["High", "Medium"]
GOLD = ("company_enrichment", "fact_risk_flag")


def _company_risk(p: Pipeline) -> DataFrame:
    return reports.company_risk(p.fact, p.dim_company, p.dim_sic)


def report_export(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    """Build, store and export the company risk, firing flags and director tables as CSV."""
    p = pipeline(spark, root, "report-export", store=GOLD + ("director_network_risk",))
    wh = p.warehouse
    risk = wh.write("pbi_company_risk", _company_risk(p))
    flags = wh.write("pbi_flags_long", reports.flags_long(p.fact))
    masked = wh.write("pbi_director_risk_masked", reports.mask_directors(p.directors, salt))
    export_report(risk, wh.table_root("export/company_risk"))
    export_report(flags, wh.table_root("export/flags_long"))
    export_report(masked, wh.table_root("export/director_risk"))
    return risk


def flags_long(spark: SparkSession, root: str) -> DataFrame:
    return reports.flags_long(pipeline(spark, root, "flags-long", store=GOLD).fact)


def director_risk_masked(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    return reports.mask_directors(pipeline(spark, root, "director-risk-masked").directors, salt)


def alias_collisions(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    return reports.alias_collisions(pipeline(spark, root, "alias-collisions").directors, salt)


def director_portfolio(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    p = pipeline(spark, root, "director-portfolio")
    return reports.director_portfolio(reports.mask_directors(p.directors, salt))


def filter_by_tier(spark: SparkSession, root: str, tiers: list[str] | None = None) -> DataFrame:
    """The firing flags of companies in the selected tiers (the companies are stored too)."""
    p = pipeline(spark, root, "filter-by-tier", store=GOLD)
    companies, flags = reports.filter_by_tier(_company_risk(p), reports.flags_long(p.fact),
                                              tiers or REPORT_TIERS)
    p.warehouse.write("selected_companies", companies)
    return flags


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(_company_risk(pipeline(spark, root, "kpis")))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.tier_distribution(_company_risk(pipeline(spark, root, "tier-distribution")))


def flag_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.flag_volume(reports.flags_long(pipeline(spark, root, "flag-volume").fact))


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return reports.watchlist(_company_risk(pipeline(spark, root, "watchlist", store=GOLD)))


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "score-reconciliation", store=GOLD)
    return reports.score_reconciliation(_company_risk(p), p.fact)


def export_checks(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    p = pipeline(spark, root, "export-checks", store=GOLD)
    return reports.export_checks(_company_risk(p), reports.mask_directors(p.directors, salt))


def cohort_rates(spark: SparkSession, root: str) -> DataFrame:
    return quality.cohort_rates(pipeline(spark, root, "cohort-rates").fact)


def postcode_concentration(spark: SparkSession, root: str,
                           min_companies: int = reports.MIN_COMPANIES_AT_ADDRESS) -> DataFrame:
    p = pipeline(spark, root, "postcode-concentration", store=GOLD)
    return reports.postcode_concentration(p.companies, p.fact, min_companies)


def sector_risk(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "sector-risk", store=GOLD)
    return reports.sector_risk(p.fact, p.dim_sic)


def risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Companies and mean score by industry, town and tier, with totals at every level."""
    p = pipeline(spark, root, "risk-breakdown", store=("company_enrichment",))
    return reports.risk_breakdown(p.fact, p.companies)
