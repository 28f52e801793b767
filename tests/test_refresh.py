"""Stored tables that last, the scheduled refresh, case files and quote checks."""

from __future__ import annotations

import datetime
import os
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from regwatch import schemas
from regwatch.functions.pdf import read_pdf
from regwatch.operators import extraction, grounding, network, scoring
from regwatch.plans import layers, refresh
from regwatch.sources.store import Warehouse, read_or_empty
from regwatch.streaming.versioned import VersionedTable
from tests.helpers import rows


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_reopened_warehouse_finds_its_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "k string, v int, t int"
    Warehouse(spark, root).upsert("t", spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], schema), "k", "t")
    later = Warehouse(spark.newSession(), root)
    assert rows(later.upsert("t", spark.createDataFrame([("b", 2, 2), ("c", 2, 2)], schema), "k", "t")) == {
        ("a", 1, 1): 1, ("b", 2, 2): 1, ("c", 2, 2): 1}
    assert read_or_empty(spark, later.table_root("t"), schema).count() == 3
    assert read_or_empty(spark, later.table_root("never_written"), schema).count() == 0


def test_a_merge_keeps_the_newest_rows_and_leaves_other_splits_alone(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "k string, v int, t int"
    table = VersionedTable(spark, root, schema, "k")
    first = spark.createDataFrame([(f"k{i}", i, 5) for i in range(300)], schema)
    assert rows(table.merge_newest(first, ["k"], "t")) == rows(first)
    # An older row that arrives late changes nothing, and neither does a repeated one.
    late = spark.createDataFrame([("k1", -1, 4), ("k2", 2, 5), ("new", 7, 0), ("k3", -3, 6)], schema)
    merged = {r.k: r.v for r in table.merge_newest(late, ["k"], "t").collect()}
    assert merged == {f"k{i}": i for i in range(300)} | {"k3": -3, "new": 7}
    written = {f for f in os.listdir(table.version_path(1)) if f.startswith("split=")}
    assert written == {f"split={s}" for s in table.touched(late)} and len(written) <= 4
    assert sorted(table.superseded()) == sorted(f"{table.version_path(0)}/{f}" for f in written
                                                if os.path.isdir(f"{table.version_path(0)}/{f}"))
    assert rows(table.merge_newest(late.limit(0), ["k"], "t")) == rows(table.read()) and not os.path.exists(table.version_path(2))


def test_two_refreshes_end_as_one_run_over_everything(spark, sample):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.refresh(spark, sample, root, as_of=refresh.PREVIOUS_RUN, before=refresh.PREVIOUS_RUN)
    first = {r.company_number: r for r in Warehouse(spark, root).read(refresh.SCORES).collect()}
    changes = refresh.refresh(spark, sample, root, since=refresh.PREVIOUS_RUN).collect()
    second = Warehouse(spark, root).read(refresh.SCORES)
    assert rows(second) == rows(layers.gold_scoring(spark, sample))
    compared = [*scoring.FLAG_COLUMNS, "risk_score", "risk_tier"]
    differing = {r.company_number for r in second.collect()
                 if [r[c] for c in compared] != [first[r.company_number][c] for c in compared]}
    assert differing and {r.company_number for r in changes} == differing
    assert refresh.refresh(spark, sample, root, since=refresh.PREVIOUS_RUN).count() == 0


def test_case_file_adds_up_to_the_score(spark, sample):
    evidence = layers.flag_evidence(spark, sample)
    points = {r.company_number: r.p for r in evidence.groupBy("company_number").agg(F.sum("points").alias("p")).collect()}
    scores = {r.company_number: r.risk_score for r in layers.gold_scoring(spark, sample).collect() if r.risk_score}
    assert points == scores
    assert evidence.where((F.coalesce("detail", F.lit("")) == "")
                          | (F.col("known_at").isNull() != (F.col("source") == "bulk"))).count() == 0


def test_split_identities_count_a_shared_company_once(spark):
    people = spark.createDataFrame(
        [("o1", "Ann Lee", "ann lee", 5, 1970), ("o2", "ANN  LEE", "ann lee", 5, 1970), ("o3", "Ann Lee", "ann lee", 6, 1970)],
        "officer_id string, officer_name string, name_key string, dob_month int, dob_year int")
    edges = spark.createDataFrame(
        [("o1", "Ann Lee", f"c{i}", "liquidation") for i in range(4)]
        + [("o2", "ANN  LEE", f"c{i}", "liquidation") for i in range(3, 6)] + [("o3", "Ann Lee", "c9", "active")],
        "officer_id string, officer_name string, linked_company_number string, linked_company_status string")
    assert [tuple(r) for r in network.split_identities(people, edges).collect()] == [
        ("Ann Lee", 5, 1970, ["o1", "o2"], 6, 6, 0, "network_risk_medium", True)]


def test_quotes_are_found_in_order(spark):
    text = "The Auditor  resigned in May. Rent was paid to a director."
    quotes = {"a": "the auditor resigned", "b": "rent ... a director", "c": "a director … rent", "d": "...", "e": None,
              "f": "resigned in ... in May"}
    at = datetime.datetime(2026, 9, 1)
    flags = spark.createDataFrame(
        [(n, True, q, False, "", None, None, "full", "m", at) for n, q in [*quotes.items(), ("no text", "x")]],
        schemas.EXTRACTED_FLAGS)
    texts = spark.createDataFrame([(n, t) for n in quotes for t in ("other", text)] + [("no text", None)],
                                  "company_number string, text string")
    checked = grounding.ground_quotes(flags, texts)
    assert {r.company_number: r.grounded for r in checked.collect()} == {
        "a": True, "b": True, "c": False, "d": False, "e": False, "f": False, "no text": None}
    assert tuple(grounding.invented_share(checked, 0.05).first()) == (6, 4, 4 / 6, False)


def pdf(*pages: bytes, compress: bool = False) -> bytes:
    """A made-up file whose pages stand in reverse order."""
    kids = " ".join(f"{10 + i} 0 R" for i in range(len(pages)))
    out = b"%PDF-1.5\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
    out += f"2 0 obj\n<< /Type /Pages /Kids [{kids}] >>\nendobj\n".encode()
    for i, content in reversed(list(enumerate(pages))):
        body, how = (zlib.compress(content), "/Filter /FlateDecode ") if compress else (content, "")
        out += f"{10 + i} 0 obj\n<< /Type /Page /Contents {50 + i} 0 R >>\nendobj\n".encode()
        out += f"{50 + i} 0 obj\n<< {how}/Length {len(body)} >>\nstream\n".encode() + body + b"\nendstream\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


PAGES = (b"BT /F1 9 Tf [(Fir) -20 (st \\(one\\))] TJ (\\243\\65 (in) ) Tj ( ) Tj ET", b"BT <5365636F6E64> Tj (la\\\nst) ' ET")


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_text_follows_the_pages(compress):
    assert read_pdf(pdf(*PAGES, compress=compress)) == "First (one) £5 (in) Second last"


def test_pdf_without_text():
    whole = pdf(*PAGES)
    for data in (None, b"", b"<html>", pdf(), pdf(b"q /Im1 Do Q"), whole[:-20]):
        assert read_pdf(data) is None


def test_an_empty_xhtml_text_does_not_hide_the_pdf(spark):
    texts = spark.createDataFrame([("A", "", None), ("B", "xhtml", None)], "company_number string, doc_text string, fetched_at timestamp")
    files = spark.createDataFrame([(x, bytearray(pdf(*PAGES)), None) for x in "AB"],
                                  "company_number string, pdf_bytes binary, fetched_at timestamp")
    read = {r.company_number: r.text for r in extraction.readable_documents(texts, files).collect()}
    assert read == {"A": "First (one) £5 (in) Second last", "B": "xhtml.\nFirst (one) £5 (in) Second last"}
