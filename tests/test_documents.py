"""Accounts documents: latest filing, text, PDFs, replies and the rules reader."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from regwatch.functions.pdf import pdf_text
from regwatch.functions.text import xhtml_text
from regwatch.operators import documents, extraction
from regwatch.operators.rubric import read_text

ENRICHMENT = "company_number string, profile string, officers string, filing_history string, fetched_at timestamp"
DOCS = ("company_number string, filing_date date, description string, document_url string, meta_status int, "
        "resources map<string,string>, content_type string, status int, content binary, fetched_at timestamp")
REPLIES = "company_number string, model string, reply string, error string, requested_at timestamp"


def filing(d, url, category="accounts", description="accounts"):
    item = {"category": category, "description": description, "links": {}}
    if d is not None:
        item["date"] = d
    if url is not None:
        item["links"]["document_metadata"] = url
    return item


def test_latest_accounts_choice(spark):
    rows = [
        ("A", "null", "null", json.dumps({"items": [filing("2026-01-01", "u9"), filing(None, "u5"),
                                                     filing("bad", "u4")]}), datetime(2026, 9, 1)),
        ("B", "null", "null", json.dumps({"items": [filing("2026-01-01", "u2"), filing("2026-01-01", "u1"),
                                                     filing("2025-01-01", "u0")]}), datetime(2026, 9, 1)),
        ("C", "null", "null", json.dumps({"items": [filing("2026-05-01", None), filing("2026-04-01", "u7"),
                                                     filing("2026-06-01", "u8", category="confirmation")]}),
         datetime(2026, 9, 1)),
        ("D", "null", "null", "null", datetime(2026, 9, 1)),
    ]
    df = spark.createDataFrame(rows, ENRICHMENT)
    out = {r.company_number: r for r in documents.latest_accounts(df).collect()}
    assert set(out) == {"A", "B", "C"}
    assert (out["A"].doc_url, out["A"].filing_date) == ("u4", None)
    assert (out["B"].doc_url, out["B"].filing_date) == ("u1", date(2026, 1, 1))
    assert out["C"].doc_url == "u7"


def text_of(spark, html: str) -> str:
    df = spark.createDataFrame([(bytearray(html.encode("utf-8")),)], "content binary")
    return df.select(xhtml_text(F.col("content")).alias("t")).first().t


def test_xhtml_text_pieces(spark):
    # Made-up markup for the test.
    html = ('<?xml version="1.0"?><html><head><title>T</title><style>p {a: b}</style>'
            '<script>var s = \'</p>\'; if (1 < 2) {}</script></head><body>'
            '<!-- <p>hidden</p> --><div>1&nbsp;&#8211;&nbsp;Report &amp; accounts</div>'
            '<p> &pound;5 &#x41;&copy;&middot; </p><p>&nbsp;</p><p>a < b</p><p>&bogus; &</p></body></html>')
    assert text_of(spark, html) == "T 1 – Report & accounts £5 A©· a < b &bogus; &"


def test_pdf_text_reads_shown_strings(spark):
    body = (b"%PDF-1.7\n1 0 obj\n<< /Length 52 >>\nstream\nBT (First line.) Tj ET\nBT (Paren \\(x\\) \xa31.) Tj ET\n"
            b"endstream\nendobj\n%%EOF")
    df = spark.createDataFrame([(bytearray(body),), (None,)], "content binary")
    assert [r.t for r in df.select(pdf_text(F.col("content")).alias("t")).collect()] == [
        "First line. Paren (x) £1.", None]


def test_valid_pdfs_keep_signed_bodies_only(spark):
    at = datetime(2026, 9, 1)
    rows = [
        ("A", date(2026, 1, 1), "d", "u", 200, {"application/pdf": "9"}, "application/pdf", 200,
         bytearray(b"%PDF-1.4 a"), at),
        ("A", date(2026, 1, 1), "d", "u", 200, {"application/pdf": "9"}, "application/pdf", 200,
         bytearray(b"%PDF-1.4 newer"), datetime(2026, 9, 2)),
        ("B", date(2026, 1, 1), "d", "u", 200, {}, "application/pdf", 200,
         bytearray(b"<html><body>Service temporarily unavailable</body></html>"), at),
        ("C", date(2026, 1, 1), "d", "u", 200, {}, "application/pdf", 200, bytearray(b""), at),
        ("D", date(2026, 1, 1), "d", "u", 200, {}, "application/pdf", 503, bytearray(b"%PDF"), at),
    ]
    out = {r.company_number: r for r in documents.valid_pdfs(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(out) == {"A"} and bytes(out["A"].pdf_bytes) == b"%PDF-1.4 newer" and out["A"].size_bytes == 14


def test_document_format(spark):
    at = datetime(2026, 9, 1)
    both = {"application/pdf": "1", "application/xhtml+xml": "1"}
    rows = [
        ("A", None, "d", "u", 200, both, "application/xhtml+xml", 200, bytearray(b"<p>Hi</p>"), at),
        ("B", None, "d", "u", 200, both, "application/xhtml+xml", 404, None, at),
        ("C", None, "d", "u", 500, None, None, None, None, at),
    ]
    out = {r.company_number: r for r in documents.accounts_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert (out["A"].doc_format, out["A"].doc_text, out["A"].char_count) == ("xhtml", "Hi", 2)
    assert (out["B"].doc_format, out["B"].doc_text, out["B"].char_count) == ("pdf_only", None, 0)
    assert (out["C"].doc_format, out["C"].char_count) == (None, 0)


def reply(**flags):
    body = {name: {"present": value, "evidence": "q" if value else ""} for name, value in flags.items()}
    return body


def test_reply_parsing_and_rejects(spark):
    ok = reply(going_concern=True, auditor_resignation=False, related_party=False)
    no_kind = json.dumps(ok)
    with_kind = json.dumps(dict(ok, accounts_kind="micro"))
    missing = json.dumps(reply(going_concern=True, auditor_resignation=False))
    text_flag = json.dumps(dict(ok, related_party={"present": "true"}))
    at = datetime(2026, 9, 1)
    # Made-up model replies for the test, some deliberately broken.
    rows = [
        ("A", "m", f"```json\n{with_kind}\n```", None, at),
        ("A", "m", with_kind.replace("micro", "full"), None, datetime(2026, 8, 1)),
        ("B", "m", f"  {no_kind}  ", None, at),
        ("C", "m", missing, None, at),
        ("D", "m", "I could not read the document.", None, at),
        ("E", "m", None, "timeout", at),
        ("F", "m", with_kind[:40], None, at),
        ("G", "m", text_flag, None, at),
        ("H", "m", with_kind + " trailing words", None, at),
    ]
    flags, rejects = extraction.parse_extractions(spark.createDataFrame(rows, REPLIES))
    f = {r.company_number: r for r in flags.collect()}
    assert set(f) == {"A", "B"}
    assert f["A"].accounts_kind == "micro" and f["A"].going_concern and f["A"].going_concern_ev == "q"
    assert f["B"].accounts_kind == "unknown"
    reasons = {r.company_number: r.reason for r in rejects.collect()}
    assert reasons == {"C": "missing_flag", "D": "not_json", "E": "error", "F": "not_json",
                       "G": "missing_flag", "H": "not_json"}


def test_rubric_sentences():
    # Made-up accounts sentences for the test.
    cases = {
        "A material uncertainty exists over going concern.": ("going_concern", True),
        "Prepared on the going concern basis.": ("going_concern", False),
        "The auditor resigned in May.": ("auditor_resignation", True),
        "The auditor is willing to be reappointed.": ("auditor_resignation", False),
        "The company leases premises from a director.": ("related_party", True),
        "Amounts owed to group undertakings.": ("related_party", False),
        "There were no related party transactions.": ("related_party", False),
        "The company's related party is its director, X; there were no transactions with the director.":
            ("related_party", False),
        "A material uncertainty related to going concern does not exist.": ("going_concern", False),
        "A material uncertainty exists that casts doubt on the going concern, which the board did not foresee.":
            ("going_concern", True),
        "The audit committee considered whether the auditor should be removed and decided against it.":
            ("auditor_resignation", False),
        "The auditor resigned and was not replaced.": ("auditor_resignation", True),
        "No fees were paid to any director.": ("related_party", False),
        "The directors were not paid any fees.": ("related_party", False),
        "Rent of 900 was paid to a director, and no interest is due.": ("related_party", True),
    }
    for sentence, (flag, expected) in cases.items():
        assert read_text(sentence)[flag]["present"] is expected, sentence


def test_rules_reader_in_spark_agrees_with_rubric(spark):
    texts = [
        ("A", "These accounts have been prepared under the micro-entity provisions. "
              "There is a material uncertainty about the going concern."),
        ("B", "These are the full statutory accounts of the company. The former auditors were removed."),
        ("C", "An interest-free loan of 5 was advanced to the spouse of a director. "
              "The company has been dormant throughout the financial year."),
        ("D", ""),
    ]
    df = spark.createDataFrame([(k, t, datetime(2026, 9, 1)) for k, t in texts],
                               "company_number string, text string, fetched_at timestamp")
    out = {r.company_number: r for r in extraction.extract_with_rules(df).collect()}
    for number, text in texts:
        expect = read_text(text)
        got = out[number]
        assert got.accounts_kind == expect["accounts_kind"]
        for flag in extraction.FLAGS:
            assert getattr(got, flag) == expect[flag]["present"], (number, flag)
            assert getattr(got, extraction.EVIDENCE_COLUMNS[flag]) == expect[flag]["evidence"]


def failing_client():
    def call(number, instruction, content):
        if number == "bad":
            raise RuntimeError("model unavailable")
        return json.dumps({"echo": content if isinstance(content, str) else content.hex(),
                           "asked": "going_concern" in instruction})
    return call


def test_model_runner_keeps_errors_per_document(spark):
    docs = spark.createDataFrame([("ok", None, "text one"), ("bad", None, "text two"), ("pdf", bytearray(b"%P"), None)],
                                 "company_number string, pdf binary, text string")
    stamp = datetime(2026, 9, 30, 12)
    out = {r.company_number: r for r in
           extraction.extract_with_model(docs, failing_client, "stub", stamp).collect()}
    assert json.loads(out["pdf"].reply) == {"echo": "2550", "asked": True}
    assert json.loads(out["ok"].reply) == {"echo": "text one", "asked": True} and out["ok"].error is None
    assert out["bad"].reply is None and "model unavailable" in out["bad"].error
    assert out["ok"].requested_at == stamp
