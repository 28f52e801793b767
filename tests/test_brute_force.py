"""Jobs without reference SQL, checked against plain Python over whole tables."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from regwatch.operators import enrichment
from regwatch.plans import accounts, ingest

FOLDERS = ["sf0.01", "odd"]


class TextPieces(HTMLParser):
    """Character data between tags, outside scripts and styles, entities decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden -= 1

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)


def plain_text(content: bytes) -> str:
    parser = TextPieces()
    parser.feed(content.decode("utf-8", "replace"))
    parser.close()
    return " ".join(p.strip() for p in parser.pieces if p.strip())


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_text_matches_an_html_parser(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = pq.read_table(os.path.join(root, "document_responses.parquet")).to_pylist()
    want = {}
    for d in docs:
        if d["content_type"] == "application/xhtml+xml" and d["status"] == 200 and d["content"] is not None:
            want[(d["company_number"], d["fetched_at"].replace(tzinfo=None))] = plain_text(d["content"])
    got = {(r.company_number, r.fetched_at): (r.text, r.char_count)
           for r in accounts.document_text(spark, root).collect()}
    assert set(got) == set(want)
    for key, text in want.items():
        assert got[key] == (text, len(text)), key


def read_json(text: str | None):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def walk(pages: dict[int, dict]):
    """The stored history of one officer's latest pages, or None when it is not stored."""
    if 0 not in pages:
        return None
    start, fetched, total, walked = 0, 0, None, []
    while start in pages:
        page = pages[start]
        walked.append(page)
        if page["status"] not in (200, 404):
            return None
        body = read_json(page["body"]) if page["status"] == 200 else None
        if page["status"] == 200 and not isinstance(body, dict):
            return None
        if start == 0:
            total = body.get("total_results") if isinstance(body, dict) else None
        items = body.get("items") if isinstance(body, dict) else None
        n = len(items) if isinstance(items, list) else 0
        if page["status"] != 200 or n == 0:
            break
        fetched += n
        if total is not None and fetched >= total:
            break
        start += n
    first = walked[0]
    fetched_at = max(p["fetched_at"] for p in walked).replace(tzinfo=None)
    if first["status"] == 404:
        return first["officer_name"], None, None, True, fetched_at
    doc = json.loads(first["body"])
    bodies = [json.loads(p["body"]) for p in walked if p["status"] == 200]
    doc["items"] = [i for b in bodies if isinstance(b.get("items"), list) for i in b["items"]]
    return first["officer_name"], doc, total, total is None or fetched >= total, fetched_at


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_officers_matches_a_plain_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    latest: dict[str, dict[int, dict]] = {}
    for row in pq.read_table(os.path.join(root, "appointment_pages.parquet")).to_pylist():
        pages = latest.setdefault(row["officer_id"], {})
        if row["start_index"] not in pages or row["fetched_at"] > pages[row["start_index"]]["fetched_at"]:
            pages[row["start_index"]] = row
    want = {k: w for k, pages in latest.items() if (w := walk(pages)) is not None}
    got = {r.officer_id: r for r in ingest.enrich_officers(spark, root).collect()}
    assert set(got) == set(want)
    for officer, (name, doc, total, complete, fetched_at) in want.items():
        r = got[officer]
        stored = None if r.appointments in (None, "null") else json.loads(r.appointments)
        assert (r.officer_name, stored, r.total_results, r.pages_complete, r.fetched_at) == \
            (name, doc, total, complete, fetched_at), officer


PAGES = "officer_id string, officer_name string, start_index int, status int, body string, fetched_at timestamp"


def generated_pages(seed: int = 7, officers: int = 150) -> list[dict]:
    """Made-up page landings for the test: gaps, overlaps, retries, errors and one very long history."""
    rng = random.Random(seed)
    base = datetime(2026, 9, 1)
    rows = []
    for o in range(officers):
        officer = f"g{o:04d}"
        # Officer 0 holds a long clean history of 300 full pages.
        long = o == 0
        total = 15_000 if long else rng.choice([None, rng.randint(0, 400)])
        n_pages = 300 if long else rng.randint(1, 6)
        start = 0
        for k in range(n_pages):
            size = 50 if long else rng.choice([50, 50, 50, 25, 0])
            status = 200 if long else rng.choices([200, 404, 429, 500], weights=[85, 5, 5, 5])[0]
            items = [{"appointed_to": {"company_number": f"{officer}-{start + i}"}} for i in range(size)]
            body = {"items": items, "start_index": start}
            if total is not None and k == 0:
                body["total_results"] = total
            if not long and rng.random() < 0.05:
                body["items"] = "not a list"
            text = json.dumps(body) if status == 200 else rng.choice([None, json.dumps({"error": "x"})])
            if status == 200 and not long and rng.random() < 0.05:
                # Found, but without a JSON object.
                text = rng.choice([None, "", "null", "[1, 2]", text[:-1], "<html></html>"])
            at = base + timedelta(minutes=rng.randint(0, 10_000))
            rows.append({"officer_id": officer, "officer_name": f"N{o}-{k}", "start_index": start,
                         "status": status, "body": text, "fetched_at": at})
            if rng.random() < 0.1:
                # A later retry of the same page, found.
                rows.append(dict(rows[-1], status=200, body=json.dumps(body),
                                 fetched_at=at + timedelta(days=30)))
            if rng.random() < 0.05:
                # A page at an offset the walk never asks for.
                rows.append(dict(rows[-1], start_index=start + 10, fetched_at=at))
            step = size if size else 50
            start += step if long or rng.random() > 0.05 else step * 2
    return rows


def test_the_page_walk_matches_a_plain_walk_on_generated_pages(spark):
    rows = generated_pages()
    latest: dict[str, dict[int, dict]] = {}
    for row in rows:
        pages = latest.setdefault(row["officer_id"], {})
        if row["start_index"] not in pages or row["fetched_at"] > pages[row["start_index"]]["fetched_at"]:
            pages[row["start_index"]] = row
    want = {k: w for k, pages in latest.items() if (w := walk(pages)) is not None}
    got = {r.officer_id: r for r in enrichment.stitch_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert set(got) == set(want)
    assert len(want) > 50 and len(want["g0000"][1]["items"]) == 15_000
    for officer, (name, doc, total, complete, fetched_at) in want.items():
        r = got[officer]
        stored = None if r.appointments in (None, "null") else json.loads(r.appointments)
        assert (r.officer_name, stored, r.total_results, r.pages_complete, r.fetched_at) == \
            (name, doc, total, complete, fetched_at), officer
