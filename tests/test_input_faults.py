"""Inputs that are slightly off must not cost data: hand-built cases. All texts are made up for the test."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regwatch.functions.text import xhtml_text
from regwatch.operators import documents, extraction, quality, silver
from regwatch.operators.rubric import read_text


@pytest.mark.parametrize("markup, want", [
    ('<p>a</p><script src="a.js"/><p>b</p><script>x</script><style/><p>c</p>', "a b c"),
    ('<p title="a > b">text</p>', "text"),
    ("<p><![CDATA[kept words]]></p>", "kept words"),
    ('<p title="open>text</p>', "text"),
])
def test_document_text_survives_odd_markup(spark, markup, want):
    row = spark.range(1).select(xhtml_text(F.lit(markup).cast("binary")).alias("t")).first()
    assert row.t == want


def test_one_bad_item_costs_only_itself(spark):
    filings = '{"items": [{"category": "accounts", "date": "2026-01-02", "links": {"document_metadata": "u"}}, "x", null]}'
    rows = spark.createDataFrame([("1", '{"items": [{"name": "A"}, "x"]}', filings)],
                                 "company_number string, officers string, filing_history string")
    assert sorted(r.officer_name or "" for r in silver.flatten_officers(rows).collect()) == ["", "A"]
    assert silver.flatten_filings(rows).count() == 3
    assert [r.doc_url for r in documents.latest_accounts(rows).collect()] == ["u"]


def test_negated_sentences_do_not_count():
    assert not read_text("There is no material uncertainty relating to going concern.")["going_concern"]["present"]
    assert not read_text("The auditor has not resigned.")["auditor_resignation"]["present"]
    assert not read_text("No auditor was removed.")["auditor_resignation"]["present"]
    assert read_text("A material uncertainty exists about going concern.")["going_concern"]["present"]
    assert read_text("The auditor resigned in May.")["auditor_resignation"]["present"]


def test_only_one_object_is_a_reply(spark):
    flag = '{"present": true, "evidence": "q"}'
    good = f'{{"going_concern": {flag}, "auditor_resignation": {flag}, "related_party": {flag}}}'
    replies = [good, f"{good} {good}", f"{good} note}}", good[:-1] + f', "related_party": {flag}}}']
    rows = spark.createDataFrame([(str(k), r, None) for k, r in enumerate(replies)],
                                 "company_number string, reply string, error string")
    got = {r.company_number: r.reason for r in extraction.classify_replies(rows).collect()}
    assert got == {"0": None, "1": "not_json", "2": "not_json", "3": None}


def test_small_costs_are_summed_before_rounding(spark):
    calls = [(k, "triage", "m", 4, 0, datetime.datetime(2026, 1, 1)) for k in range(2000)]
    rows = spark.createDataFrame(calls, "call_id long, query_type string, model string, in_tokens long, "
                                        "out_tokens long, called_at timestamp")
    got = {r.query_type: r.total_gbp for r in quality.cost_summary(rows).collect()}
    want = float(round(2000 * 4 * Decimal(quality.IN_RATE), 4))
    assert got == {"all": want, "triage": want}
