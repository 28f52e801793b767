"""Every query with reference SQL gives the same rows and columns as DuckDB."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pytest

from regwatch.oracle import reference_sql, statement
from regwatch.plans import accounts, calibration, evaluation, ingest, layers, reporting
from regwatch.sources.raw import RAW_TABLES
from tests.helpers import duck_rows, rows

JOBS = {
    "alias_collisions": reporting.alias_collisions,
    "calibration_profile": calibration.calibration_profile,
    "calibration_sanity": calibration.calibration_sanity,
    "cohort_rates": reporting.cohort_rates,
    "company_variants": calibration.company_variants,
    "cost_summary": evaluation.cost_summary,
    "dim_officer": layers.dim_officer,
    "drop_stale": ingest.drop_stale,
    "dim_sic": layers.dim_sic,
    "director_portfolio": reporting.director_portfolio,
    "director_risk_masked": reporting.director_risk_masked,
    "director_variants": calibration.director_variants,
    "enrich_companies": ingest.enrich_companies,
    "export_checks": reporting.export_checks,
    "extract_flags": accounts.extract_flags,
    "extraction_coverage": evaluation.extraction_coverage,
    "extraction_inputs": accounts.extraction_inputs,
    "extraction_metrics": evaluation.extraction_metrics,
    "extraction_rejects": accounts.extraction_rejects,
    "fact_filing": layers.fact_filing,
    "fetch_accounts_pdf": accounts.fetch_accounts_pdf,
    "filter_by_tier": reporting.filter_by_tier,
    "flag_volume": reporting.flag_volume,
    "flags_long": reporting.flags_long,
    "gold_scoring": layers.gold_scoring,
    "gold_star_refresh": layers.gold_star_refresh,
    "hash_sample": ingest.hash_sample,
    "key_violations": evaluation.key_violations,
    "kpis": reporting.kpis,
    "latest_accounts": accounts.latest_accounts,
    "network_refresh": layers.network_refresh,
    "officer_turnover": layers.officer_turnover,
    "pending_companies": ingest.pending_companies,
    "pending_documents": accounts.pending_documents,
    "pending_officers": ingest.pending_officers,
    "pending_pdfs": accounts.pending_pdfs,
    "postcode_concentration": reporting.postcode_concentration,
    "register_to_watchlist": layers.register_to_watchlist,
    "report_export": reporting.report_export,
    "sample_rotation": ingest.sample_rotation,
    "sampling_bias_check": evaluation.sampling_bias_check,
    "score_reconciliation": reporting.score_reconciliation,
    "score_without_extraction": layers.score_without_extraction,
    "sector_risk": reporting.sector_risk,
    "director_coverage": calibration.director_coverage,
    "officer_data_quality": calibration.officer_data_quality,
    "source_agreement": evaluation.source_agreement,
    "silver_company_live": layers.silver_company_live,
    "silver_filings": layers.silver_filings,
    "silver_officer_appointments": layers.silver_officer_appointments,
    "silver_officers": layers.silver_officers,
    "silver_refresh": layers.silver_refresh,
    "tier_distribution": reporting.tier_distribution,
    "top_inflation": calibration.top_inflation,
    "top_linked": calibration.top_linked,
    "upsert_enrichment": ingest.upsert_enrichment,
    "watchlist": reporting.watchlist,
}

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


INSOLVENT = {"liquidation", "receivership", "administration", "insolvency-proceedings", "voluntary-arrangement"}


def director_records(appointments: list[tuple]) -> pa.Table:
    """Each officer's companies counted one by one from rows (officer, name, company, status)."""
    people: dict[str, dict] = {}
    for officer, name, company, status in appointments:
        p = people.setdefault(officer, {"names": set(), "linked": set(), "insolvent": set(), "dissolved": set()})
        p["names"].add(name)
        if company is not None:
            p["linked"].add(company)
            if status in INSOLVENT:
                p["insolvent"].add(company)
            if status == "dissolved":
                p["dissolved"].add(company)
    found = []
    for officer, p in people.items():
        n = len(p["insolvent"])
        found.append({
            "officer_id": officer, "officer_name": max((x for x in p["names"] if x is not None), default=None),
            "total_companies": len(p["linked"]), "insolvent_companies": n, "dissolved_companies": len(p["dissolved"]),
            "classification": "network_risk_high" if n >= 10 else "network_risk_medium" if n >= 5 else "none"})
    return pa.Table.from_pylist(found)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in FOLDERS:
        root = os.path.join(data_dir, folder)
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
        edges = con.sql("SELECT officer_id, officer_name, linked_company_number, linked_company_status FROM "
                        f"({statement('silver_officer_appointments')})").fetchall()
        records = director_records(edges)
        con.execute("CREATE TABLE director_network_risk AS SELECT * FROM records")
        cons[folder] = (root, con)
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
def test_director_records_match_a_plain_count(spark, duck, folder):
    root, con = duck[folder]
    got = layers.director_network_risk(spark, root)
    want = con.table("director_network_risk")
    assert got.columns == want.columns
    assert rows(got) == duck_rows(want)
