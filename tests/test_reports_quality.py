"""Report measures, masking, evaluation and sampling on hand-built rows."""

from __future__ import annotations

from datetime import datetime

from regwatch.operators import calibration, quality, reports, worklists
from regwatch.schemas import COMPANY_RISK, REGISTER_COLUMNS


def risk_rows(spark, tiers_and_ai):
    cols = [c.split()[0] for c in COMPANY_RISK.split(", ")]
    rows = []
    for i, (tier, ai) in enumerate(tiers_and_ai):
        row = {c: None for c in cols}
        row.update({c: 0 for c in cols if c.startswith("flag_")})
        row.update(company_number=f"{i:08d}", risk_tier=tier, risk_score=0, is_enriched=False,
                   is_ai_extracted=ai, flag_related_party=int(ai))
        rows.append(row)
    return spark.createDataFrame(rows, COMPANY_RISK)


def test_kpis_follow_the_selection_except_high_and_medium(spark):
    df = risk_rows(spark, [("High", False), ("Medium", True), ("Low", True), ("Low", False)])
    out = {r.selection: r for r in reports.kpis(df).collect()}
    low = out["Low"]
    assert (low.total_companies, low.high_risk, low.medium_risk, low.ai_flagged_companies) == (2, 1, 1, 1)
    assert low.pct_high_risk == 0.5
    assert out["None"].total_companies == 0 and out["None"].pct_high_risk is None
    assert out["all"].total_companies == 4


def test_tier_shares_add_up(spark):
    df = risk_rows(spark, [("High", False), ("Low", False), ("Low", False), ("None", False)])
    out = reports.tier_distribution(df).collect()
    assert [r.risk_tier for r in out] == ["Low", "High", "None"]
    assert abs(sum(r.share for r in out) - 1.0) < 1e-12


def test_masked_directors_hide_ids_and_names(spark):
    # Made-up officer ids and names for the test.
    directors = spark.createDataFrame(
        [("id-1", "SMITH, Ann", 3, 1, 1, "none"), ("id-2", "JONES, Bo", 20, 12, 2, "network_risk_high")],
        "officer_id string, officer_name string, total_companies bigint, insolvent_companies bigint, "
        "dissolved_companies bigint, classification string")
    masked = reports.mask_directors(directors, "salt")
    assert "officer_id" not in masked.columns and "officer_name" not in masked.columns
    out = masked.collect()
    assert all(r.director.startswith("DIR-") and len(r.director) == 12 for r in out)
    assert [r.risk_label for r in out] == ["None", "High"]
    again = [r.director for r in reports.mask_directors(directors, "salt").collect()]
    assert again == [r.director for r in out]
    checks = reports.export_checks(risk_rows(spark, [("Low", True)]), masked).first()
    assert checks.bad_aliases == 0 and checks.flagged_directors == 1 and checks.ai_extracted_companies == 1


def test_score_bands(spark):
    df = spark.createDataFrame([(s,) for s in (0, 2, 3, 5, 6, 15, 16)], "risk_score int")
    from pyspark.sql import functions as F
    got = [r.b for r in df.select(reports.score_band(F.col("risk_score")).alias("b")).collect()]
    assert got == ["0-2", "0-2", "3-5", "3-5", "6-15", "6-15", None]


def test_metrics_without_predicted_positives(spark):
    labels = spark.createDataFrame(
        [("A", True, False, None, None, None), ("A", False, False, False, None, None)],
        "company_number string, going_concern_true boolean, related_party_true boolean, "
        "auditor_resignation_true boolean, accounts_kind_true string, notes string")
    extracted = spark.createDataFrame([], "company_number string, going_concern boolean, "
                                      "auditor_resignation boolean, related_party boolean")
    out = {r.flag: r for r in quality.extraction_metrics(extracted, labels).collect()}
    assert out["going_concern"].cases == 2 and out["going_concern"].fn == 1
    assert out["going_concern"].precision == 0.0 and out["going_concern"].f1 == 0.0
    assert out["auditor_resignation"].cases == 1
    assert out["micro"].cases == 5 and out["micro"].passes is False


def test_p95_uses_the_index_rule(spark):
    rows = [(i, "q", "m", i * 1_250_000, 0, datetime(2026, 9, 1)) for i in range(1, 21)]
    rows.append((20, "q", "m", 20 * 1_250_000, 0, datetime(2026, 9, 1)))
    calls = spark.createDataFrame(rows, "call_id bigint, query_type string, model string, in_tokens bigint, "
                                  "out_tokens bigint, called_at timestamp")
    out = {r.query_type: r for r in quality.cost_summary(calls).collect()}
    assert out["q"].n == 20 and out["q"].p95_gbp == 20.0 and out["q"].total_gbp == 210.0
    assert out["q"].mean_gbp == 10.5 and out["all"].n == 20


def test_compare_sets_ignores_order_and_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (1, "x"), (1, "x")], "k int, v string")
    c = spark.createDataFrame([(1, "x")], "k int, v string")
    out = {r.pair: r for r in quality.compare_sets({"same": (a, b), "short": (c, a)}).collect()}
    assert out["same"].match and not out["short"].match and out["short"].missing == 1
    assert out["accuracy"].accuracy == 0.5 and out["accuracy"].match is False


def register(spark, numbers):
    rows = [{c: None for c in REGISTER_COLUMNS} | {"companynumber": n, "source_file": "BasicCompanyData-x.csv"}
            for n in numbers]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REGISTER_COLUMNS))


def test_hash_sample_ignores_repeated_lines(spark):
    numbers = [f"{i:08d}" for i in range(50)]
    once = worklists.hash_sample(register(spark, numbers), "seed", 10).collect()
    twice = worklists.hash_sample(register(spark, numbers + numbers[:20]), "seed", 10).collect()
    assert once == twice and [r.sample_rank for r in once] == list(range(1, 11))
    small = worklists.hash_sample(register(spark, numbers[:3]), "seed", 10).collect()
    assert len(small) == 3


def test_rounding_half_up_in_tenths(spark):
    df = spark.createDataFrame([(1, 8), (3, 2), (1, 3), (0, 5)], "a bigint, b bigint")
    from pyspark.sql import functions as F
    got = [r.x for r in df.select(calibration.tenths_half_up(F.col("a"), F.col("b")).alias("x")).collect()]
    assert got == [0.1, 1.5, 0.3, 0.0]
    pct = df.select(calibration.tenths_half_up(F.col("a"), F.col("b"), 100).alias("x")).first().x
    assert pct == 12.5


def test_director_coverage_puts_each_company_in_its_first_class(spark):
    # Made-up companies for the test, one per class, plus a NULL role that is not a person.
    live = spark.createDataFrame(
        [("A", True), ("B", None), ("C", False), ("D", False), ("E", False), ("F", True), ("G", False)],
        "company_number string, officers_truncated boolean")
    officers = spark.createDataFrame([
        ("A", False, True, "a1"), ("A", True, True, "a2"),
        ("B", False, True, "b1"),
        ("C", False, True, None),
        ("D", False, False, "d1"),
        ("E", True, True, "e1"), ("E", None, True, "e2"),
        ("G", None, None, None),
    ], "company_number string, is_corporate boolean, is_active_officer boolean, officer_id string")
    network = spark.createDataFrame([("A",)], "company_number string")
    got = {r.coverage: (r.companies, r.truncated_officer_lists, r.share)
           for r in calibration.director_coverage(live, officers, network).collect()}
    assert got == {
        "assessed": (1, 1, 1 / 7), "no_history": (1, 0, 1 / 7), "no_officer_id": (1, 0, 1 / 7),
        "no_active_human": (1, 0, 1 / 7), "no_human": (2, 0, 2 / 7), "no_officers": (1, 1, 1 / 7),
    }


def test_officer_data_quality_counts_each_share_over_its_own_base(spark):
    # Made-up officer rows for the test: a person listed twice at one company, two
    # id-less people at another, a corporate officer, a NULL role and a pre-1992 date.
    d = datetime(1990, 1, 1).date()
    officers = spark.createDataFrame([
        ("A", "p1", False, None, d, d, True),
        ("A", "p1", False, d, None, d, False),
        ("A", "p2", False, None, None, None, False),
        ("B", None, False, d, None, d, False),
        ("B", None, False, d, None, d, False),
        ("B", "c1", True, None, d, d, False),
        ("C", "x1", None, None, d, d, False),
    ], "company_number string, officer_id string, is_corporate boolean, appointed_on date, "
       "appointed_before date, appointed_effective date, is_pre_1992 boolean")
    got = {r.metric: (r.rows, r.of_rows) for r in calibration.officer_data_quality(officers).collect()}
    assert got == {
        "corporate_officers": (1, 7), "unknown_role": (1, 7),
        "approximate_appointment_date": (1, 5), "undated_appointment": (1, 5), "pre_1992_marked": (1, 5),
        "missing_officer_id": (2, 5), "repeated_at_company": (2, 3),
    }


def test_source_agreement_compares_only_where_both_sources_hold_a_value(spark):
    # Made-up companies for the test: a renamed one, one dissolved since the
    # snapshot, one with no bulk status and one with no live profile.
    d = datetime(2026, 1, 1).date()
    companies = spark.createDataFrame([
        ("A", "ACME LTD", "Active", d, d, d, True, False),
        ("B", "OLD NAME LTD", "Active", d, None, d, False, None),
        ("C", "GAMMA LTD", None, None, d, d, None, False),
        ("D", "DELTA LTD", "Active", d, d, d, False, False),
    ], "company_number string, company_name string, company_status string, accounts_next_due date, "
       "conf_stmt_next_due date, incorporation_date date, accounts_overdue boolean, conf_stmt_overdue boolean")
    live = spark.createDataFrame([
        ("A", " acme ltd ", "active", d, d, d, True, False),
        ("B", "NEW NAME LTD", "dissolved", d, d, None, False, True),
        ("C", "Gamma Ltd", "active", d, d, d, None, None),
    ], "company_number string, company_name string, live_status string, accounts_due_on date, "
       "conf_stmt_due date, date_of_creation date, accounts_overdue boolean, conf_stmt_overdue boolean")
    got = {r.field: (r.compared, r.agree, r.disagree) for r in quality.source_agreement(companies, live).collect()}
    assert got == {
        "active": (2, 1, 1), "accounts_overdue": (2, 2, 0), "conf_stmt_overdue": (1, 1, 0),
        "accounts_due_date": (2, 2, 0), "conf_stmt_due_date": (2, 2, 0), "incorporation_date": (2, 2, 0),
        "company_name": (3, 2, 1),
    }
