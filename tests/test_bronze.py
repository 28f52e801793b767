"""Enrichment assembly, page stitching and upserts on hand-built landings."""

from __future__ import annotations

import json
import os
from datetime import datetime

from regwatch.operators import enrichment, silver
from regwatch.sources.raw import RawTables
from regwatch.sources.store import upsert
from tests.helpers import as_json

RESPONSES = "company_number string, endpoint string, status int, body string, fetched_at timestamp"
PAGES = "officer_id string, officer_name string, start_index int, status int, body string, fetched_at timestamp"


def ts(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 9, day, hour)


def landing(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


def test_latest_attempt_decides_each_endpoint(spark):
    # Made-up responses for the test.
    rows = [
        ("A", "profile", 429, '{"error":"Too many requests"}', ts(1)),
        ("A", "profile", 200, '{"company_name":"A LTD"}', ts(2)),
        ("A", "officers", 200, '{"items":[]}', ts(1)),
        ("A", "filing_history", 404, None, ts(1)),
        ("B", "profile", 200, "{}", ts(1)),
        ("B", "officers", 500, None, ts(1)),
        ("B", "filing_history", 200, "{}", ts(1)),
        ("C", "profile", 200, "{}", ts(3)),
        ("C", "officers", 200, "{}", ts(3)),
        ("C", "filing_history", 200, "{}", ts(3)),
        ("C", "filing_history", 429, None, ts(4)),
        ("D", "profile", 200, "{}", ts(1)),
        ("D", "officers", 200, "{}", ts(1)),
    ]
    out = {r.company_number: r for r in enrichment.assemble_enrichment(landing(spark, rows)).collect()}
    assert set(out) == {"A"}
    assert out["A"].profile == '{"company_name":"A LTD"}'
    assert out["A"].filing_history == "null"
    assert out["A"].fetched_at == ts(2)


def test_late_rows_do_not_override_newer_attempts(spark):
    rows = [
        ("A", "profile", 200, '{"v":2}', ts(5)),
        ("A", "officers", 200, "{}", ts(5)),
        ("A", "filing_history", 200, "{}", ts(5)),
        ("A", "profile", 200, '{"v":1}', ts(1)),
    ]
    out = enrichment.assemble_enrichment(landing(spark, rows)).collect()
    assert [r.profile for r in out] == ['{"v":2}']


def page(items, total=None, start=0, extra=None):
    body = {"items_per_page": 50, "start_index": start, "items": items, "name": "X"}
    if total is not None:
        body["total_results"] = total
    body.update(extra or {})
    return json.dumps(body)


def items(n, prefix):
    return [{"appointed_to": {"company_number": f"{prefix}{i:05d}", "company_status": "active"}} for i in range(n)]


def stitched(spark, rows):
    df = spark.createDataFrame(rows, PAGES)
    return {r.officer_id: r for r in enrichment.stitch_pages(df).collect()}


def test_pages_are_walked_in_order_until_the_total(spark):
    rows = [
        ("o1", "N1", 0, 200, page(items(50, "a"), 120, extra={"kind": "personal"}), ts(1)),
        ("o1", "N1", 50, 200, page(items(50, "b"), 120, 50), ts(1, 1)),
        ("o1", "N1", 100, 200, page(items(20, "c"), 120, 100), ts(1, 2)),
        ("o1", "N1", 150, 200, page(items(5, "d"), 120, 150), ts(1, 3)),
    ]
    r = stitched(spark, rows)["o1"]
    doc = as_json(r.appointments)
    assert [i["appointed_to"]["company_number"] for i in doc["items"]] == (
        [f"a{i:05d}" for i in range(50)] + [f"b{i:05d}" for i in range(50)] + [f"c{i:05d}" for i in range(20)])
    assert doc["kind"] == "personal" and doc["total_results"] == 120
    assert r.total_results == 120 and r.pages_complete and r.officer_name == "N1"
    assert r.fetched_at == ts(1, 2)


def test_a_missing_middle_page_stops_the_walk_incomplete(spark):
    rows = [
        ("o2", "N2", 0, 200, page(items(50, "a"), 120), ts(1)),
        ("o2", "N2", 50, 404, None, ts(1, 1)),
        ("o2", "N2", 100, 200, page(items(20, "c"), 120, 100), ts(1, 2)),
    ]
    r = stitched(spark, rows)["o2"]
    assert len(as_json(r.appointments)["items"]) == 50
    assert r.pages_complete is False
    assert r.fetched_at == ts(1, 1)


def test_a_not_found_first_page_stores_json_null(spark):
    r = stitched(spark, [("o3", "N3", 0, 404, None, ts(2))])["o3"]
    assert r.appointments == "null" and r.total_results is None and r.pages_complete


def test_an_error_on_a_walked_page_leaves_the_officer_pending(spark):
    rows = [
        ("o4", "N4", 0, 200, page(items(50, "a"), 80), ts(1)),
        ("o4", "N4", 50, 500, None, ts(1, 1)),
        ("o5", "N5", 0, 429, None, ts(1)),
        ("o6", "N6", 0, 200, page(items(3, "a"), 3), ts(1)),
        ("o6", "N6", 50, 500, None, ts(1)),
    ]
    out = stitched(spark, rows)
    assert "o4" not in out and "o5" not in out
    # A page past the total is never walked, so its error does not matter.
    assert out["o6"].pages_complete


def test_a_retry_replaces_the_failed_attempt(spark):
    rows = [
        ("o7", "N7", 0, 429, None, ts(1)),
        ("o7", "N7", 0, 200, page(items(2, "a"), 2), ts(2)),
    ]
    r = stitched(spark, rows)["o7"]
    assert len(as_json(r.appointments)["items"]) == 2 and r.fetched_at == ts(2)


def test_an_overlapping_page_is_skipped_by_the_walk(spark):
    # Made-up pages for the test: a retry at another page size left a page at 25.
    rows = [
        ("o8", "N8", 0, 200, page(items(50, "a"), 90), ts(1)),
        ("o8", "N8", 25, 200, page(items(25, "x"), 90, 25), ts(1, 1)),
        ("o8", "N8", 50, 200, page(items(40, "b"), 90, 50), ts(1, 2)),
    ]
    r = stitched(spark, rows)["o8"]
    numbers = [i["appointed_to"]["company_number"] for i in as_json(r.appointments)["items"]]
    assert numbers == [f"a{i:05d}" for i in range(50)] + [f"b{i:05d}" for i in range(40)]
    assert r.pages_complete and r.fetched_at == ts(1, 2)


def test_page_edges_equal_the_edges_of_the_stored_histories(spark, data_dir):
    # Made-up pages for the test, with a non-object item and a name that changes between pages.
    odd_items = [{"appointed_to": {"company_number": "q1"}, "appointed_on": "2020-02-30"}, "text", None]
    rows = [
        ("o9", "First", 0, 200, page(odd_items, 5), ts(1)),
        ("o9", "Later", 3, 200, page(items(2, "r"), 5, 3), ts(1, 1)),
        ("o10", "Gone", 0, 404, None, ts(1)),
    ]
    hand = spark.createDataFrame(rows, PAGES)
    odd = RawTables(spark, os.path.join(data_dir, "odd")).appointment_pages
    for pages in (hand, odd):
        via_pages = silver.walked_appointments(enrichment.walked_pages(pages))
        via_store = silver.flatten_appointments(enrichment.stitch_pages(pages))
        assert via_pages.exceptAll(via_store).count() == 0
        assert via_store.exceptAll(via_pages).count() == 0
    edges = silver.walked_appointments(enrichment.walked_pages(hand)).collect()
    # One row per element, objects or not; the name is the first page's.
    assert len(edges) == 5 and {r.officer_name for r in edges} == {"First"}
    assert sorted(r.linked_company_number or "" for r in edges) == ["", "", "q1", "r00000", "r00001"]
    assert all(r.appointed_on is None for r in edges)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    schema = "k string, v string, t timestamp"
    current = spark.createDataFrame([("a", "old", ts(1)), ("b", "keep", ts(1))], schema)
    batch = spark.createDataFrame([("a", "new", ts(3)), ("a", "older", ts(2)), ("c", "add", ts(3))], schema)
    once = upsert(current, batch, "k", "t")
    twice = upsert(once, batch, "k", "t")
    expect = {("a", "new"), ("b", "keep"), ("c", "add")}
    assert {(r.k, r.v) for r in once.collect()} == expect
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_a_null_order_value_loses_to_any_other_and_still_keeps_its_key(spark):
    # Made-up updates for the test: key "a" has a dated and an undated row, key "b" only undated ones.
    schema = "k string, v string, t timestamp"
    current = spark.createDataFrame([("c", "keep", ts(1))], schema)
    batch = spark.createDataFrame([("a", "undated", None), ("a", "dated", ts(2)), ("b", "only", None)], schema)
    got = {r.k: r.v for r in upsert(current, batch, "k", "t").collect()}
    assert got == {"a": "dated", "b": "only", "c": "keep"}
