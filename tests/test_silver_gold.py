"""Silver typing, turnover, the network, and scoring on hand-built rows."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from regwatch.operators import network, scoring, silver
from regwatch.schemas import REGISTER_COLUMNS

AS_OF = "2026-10-01"
ENRICHMENT = "company_number string, profile string, officers string, filing_history string, fetched_at timestamp"


def register(spark, rows):
    full = [{c: r.get(c) for c in REGISTER_COLUMNS} for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in REGISTER_COLUMNS))


def line(number, **kw):
    base = {"companynumber": number, "companystatus": "Active",
            "source_file": "BasicCompanyData-2026-09-01-part1_6.csv"}
    base.update(kw)
    return base


def test_clean_companies_types_and_flags(spark):
    # Made-up register lines for the test.
    rows = [
        line("00000001", companyname="  A \"Q\", LTD  ", regaddress_postcode=None,
             accounts_nextduedate="", siccode_sictext_1="64999"),
        line("00000002", regaddress_postcode=" ab1\t2cd", accounts_nextduedate="1/10/2026",
             confstmtnextduedate="30/9/2026", siccode_sictext_1="82990 - Other - business"),
        line("00000003", companystatus="Liquidation", accounts_nextduedate=None,
             incorporationdate="31/02/2019"),
        line("00000004", companystatus="Active ", accounts_nextduedate="01/01/2020"),
        line("00000005", source_file="BasicCompanyData-2026-09-01-manual-fixes.txt"),
        line("00000002", companyname="ZZ LATER", source_file="BasicCompanyData-2026-08-01-part1_6.csv"),
    ]
    out = {r.company_number: r for r in silver.clean_companies(register(spark, rows), AS_OF).collect()}
    assert set(out) == {"00000001", "00000002", "00000003", "00000004"}
    a, b, c, d = (out[k] for k in ("00000001", "00000002", "00000003", "00000004"))
    assert a.company_name == 'A "Q", LTD' and a.postcode_key == "" and a.sic_code == "64999"
    assert a.accounts_next_due is None and a.accounts_overdue is None
    assert b.postcode_key == "AB12CD" and b.sic_code == "82990"
    assert b.accounts_next_due == date(2026, 10, 1) and b.accounts_overdue is False
    assert b.conf_stmt_overdue is True
    # The later file name wins over the earlier one, whatever the name says.
    assert b.company_name is None
    assert c.incorporation_date is None and c.is_active is False and c.accounts_overdue is False
    assert d.is_active is False and d.accounts_overdue is False


def enrich(spark, rows):
    return spark.createDataFrame(rows, ENRICHMENT)


def test_company_live_keeps_json_null_profiles(spark):
    officers = json.dumps({"active_count": 3, "total_results": 40, "items_per_page": 35})
    df = enrich(spark, [
        ("A", "null", officers, "null", datetime(2026, 9, 1)),
        ("B", json.dumps({"company_status": "active", "has_insolvency_history": "true",
                          "accounts": {"next_accounts": {"overdue": False, "due_on": "2026-13-01"}},
                          "date_of_creation": "2025-10-01"}), "null", "null", datetime(2026, 9, 1)),
    ])
    out = {r.company_number: r for r in silver.company_live(df).collect()}
    assert out["A"].company_name is None and out["A"].officers_truncated is True
    assert out["A"].active_officer_count == 3
    assert out["B"].has_insolvency_history is True and out["B"].accounts_overdue is False
    assert out["B"].accounts_due_on is None and out["B"].date_of_creation == date(2025, 10, 1)
    assert out["B"].officers_truncated is None


def officer_item(oid, role="director", **kw):
    item = {"name": f"NAME {oid}", "officer_role": role,
            "links": {"officer": {"appointments": f"/officers/{oid}/appointments"}}}
    item.update(kw)
    return item


def test_flatten_officers_rows_and_fallbacks(spark):
    df = enrich(spark, [
        ("A", "null", json.dumps({"items": [
            officer_item("x1", appointed_before="1991-10-01", is_pre_1992_appointment=True),
            officer_item("x2", role=None, appointed_on="2026-01-01", resigned_on="2026-02-01"),
            officer_item("x3", role="corporate-director"),
        ]}), "null", datetime(2026, 9, 1)),
        ("B", "null", json.dumps({"items": {"name": "not a list"}}), "null", datetime(2026, 9, 1)),
        ("C", "null", json.dumps({"total_results": 0}), "null", datetime(2026, 9, 1)),
        ("D", "null", json.dumps({"items": []}), "null", datetime(2026, 9, 1)),
    ])
    out = {r.officer_id: r for r in silver.flatten_officers(df).collect()}
    assert set(out) == {"x1", "x2", "x3"}
    assert out["x1"].appointed_effective == date(1991, 10, 1) and out["x1"].is_pre_1992 is True
    assert out["x1"].is_active_officer and out["x1"].is_corporate is False
    assert out["x2"].is_corporate is None and out["x2"].is_active_officer is False
    assert out["x3"].is_corporate is True and out["x3"].is_pre_1992 is False


OFFICERS = ("company_number string, officer_id string, officer_name string, is_corporate boolean, "
            "is_active_officer boolean, appointed_effective date, resigned_on date")


def test_turnover_counts_appointment_rows(spark):
    cutoff = date(2025, 10, 1)
    rows = [
        ("A", "p", "P", False, True, cutoff, None),
        ("A", "p", "P", False, True, date(2026, 1, 1), None),
        ("A", "p", "P", False, False, date(2026, 1, 1), date(2026, 2, 1)),
        ("B", "q", "Q", False, False, date(2020, 1, 1), date(2025, 9, 30)),
        ("B", "r", "R", None, True, date(2026, 1, 1), None),
        ("C", "s", "S", True, True, date(2026, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, OFFICERS)
    out = {r.company_number: r.recent_officer_changes for r in silver.officer_turnover(df, AS_OF).collect()}
    assert out == {"A": 3, "B": 0}


EDGES = ("officer_id string, officer_name string, linked_company_number string, "
         "linked_company_status string")


def test_director_classes_and_distinct_counts(spark):
    rows = []
    for officer, insolvent in (("d4", 4), ("d5", 5), ("d9", 9), ("d10", 10)):
        rows += [(officer, "N", f"{officer}-{i}", "liquidation") for i in range(insolvent)]
    rows += [("dd", "N", f"x{i}", "dissolved") for i in range(100)]
    rows += [("two", "N", "same", "administration"), ("two", "N", "same", "administration"),
             ("two", "N", None, "liquidation")]
    out = {r.officer_id: r for r in network.director_profile(spark.createDataFrame(rows, EDGES)).collect()}
    assert [out[k].classification for k in ("d4", "d5", "d9", "d10")] == [
        "none", "network_risk_medium", "network_risk_medium", "network_risk_high"]
    assert out["dd"].classification == "none" and out["dd"].dissolved_companies == 100
    assert (out["two"].total_companies, out["two"].insolvent_companies) == (1, 1)


def test_company_takes_worst_active_officer(spark):
    officers = spark.createDataFrame([
        ("A", "hi", "H", False, True, None, None),
        ("A", "med", "M", False, True, None, None),
        ("B", "hi", "H", False, False, None, date(2026, 1, 1)),
        ("B", "med", "M", False, True, None, None),
    ], OFFICERS)
    directors = spark.createDataFrame(
        [("hi", "network_risk_high", 12), ("med", "network_risk_medium", 6)],
        "officer_id string, classification string, insolvent_companies bigint")
    out = {r.company_number: r for r in network.company_network_flag(officers, directors).collect()}
    assert (out["A"].network_risk_level, out["A"].worst_director_insolvencies) == (3, 12)
    assert (out["B"].network_risk_level, out["B"].worst_director_insolvencies) == (2, 6)


def score(spark, companies, live=None, turnover=None, net=None, extracted=None):
    c = spark.createDataFrame(companies, "company_number string, company_name string, company_status string, "
                              "sic_code string, incorporation_date date, accounts_overdue boolean, "
                              "conf_stmt_overdue boolean")
    l_ = spark.createDataFrame(live or [], "company_number string, accounts_overdue boolean, "
                               "conf_stmt_overdue boolean, live_status string, company_type string, "
                               "has_insolvency_history boolean, has_been_liquidated boolean, date_of_creation date")
    t = spark.createDataFrame(turnover or [], "company_number string, recent_officer_changes bigint")
    n = spark.createDataFrame(net or [], "company_number string, network_risk_level int")
    a = spark.createDataFrame(extracted or [], "company_number string, going_concern boolean, "
                              "auditor_resignation boolean, related_party boolean")
    return {r.company_number: r for r in scoring.score_companies(c, l_, t, n, a, AS_OF).collect()}


def test_live_values_win_over_bulk(spark):
    out = score(spark, [
        ("A", "A", "Active", "1", None, True, True),
        ("B", "B", "Active", "1", None, True, None),
        ("C", "C", "Active", "64999", date(2025, 10, 1), None, None),
        ("D", "D", "Active", "64999", date(2025, 9, 30), None, None),
    ], live=[("A", False, None, "active", "ltd", None, None, None),
             ("B", None, None, None, None, None, True, None)])
    assert out["A"].f_accounts_overdue is False and out["A"].f_conf_stmt_overdue is True
    assert out["B"].f_accounts_overdue is True and out["B"].f_insolvency_history is True
    assert out["C"].f_new_watched_sector and out["C"].risk_score == 1 and out["C"].risk_tier == "Low"
    assert out["D"].f_new_watched_sector is False and out["D"].risk_tier == "None"
    assert out["A"].is_enriched and not out["C"].is_enriched


def test_every_flag_on_scores_27(spark):
    out = score(spark, [("A", "A", "Active", "64999", date(2026, 1, 1), True, True)],
                live=[("A", True, True, "active-proposal-to-strike-off", "dormant", True, False, None)],
                turnover=[("A", 3)], net=[("A", 3)], extracted=[("A", True, True, True)])
    r = out["A"]
    assert r.risk_score == 27 and r.risk_tier == "High"
    assert r.f_network_risk_medium is False and r.is_ai_extracted


def test_tiers_by_score(spark):
    cases = {0: "None", 1: "Low", 2: "Low", 3: "Medium", 5: "Medium", 6: "High"}
    df = spark.createDataFrame([(s,) for s in cases], "risk_score int")
    got = {r.risk_score: r.t for r in df.select("risk_score", scoring.tier_of(F.col("risk_score")).alias("t")).collect()}
    assert got == cases
    assert sum(r.weight for r in scoring.RULES) == 29
