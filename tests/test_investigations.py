"""Jobs on networks, names, statements, answers and requests equal plain Python over whole tables."""

from __future__ import annotations

import itertools
import os
import re
from collections import defaultdict
from datetime import date, datetime
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regwatch.operators import combinations, exposure, groups, silver, star, successors
from regwatch.plans import accounts, evaluation, ingest, layers, reporting
from regwatch.sources.store import Warehouse
from regwatch.streaming import retries

INSOLVENT = {"liquidation", "receivership", "administration", "insolvency-proceedings", "voluntary-arrangement"}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def edges(spark, data_dir):
    """The officer network's edges of each folder, collected once."""
    found = {}

    def of(root):
        if root not in found:
            found[root] = layers.silver_officer_appointments(spark, root).collect()
        return found[root]
    return of


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def test_answers_are_judged_as_sets(spark, root):
    sides = defaultdict(set)
    for r in table(root, "sql_result_rows"):
        sides[r["run_id"], r["side"]].add(tuple(r["cells"]))
    runs = {r["run_id"]: r for r in table(root, "sql_runs")}
    right = {k: r["error"] is None and sides[k, "generated"] == sides[k, "reference"] for k, r in runs.items()}
    got = evaluation.compare_results(spark, root).collect()
    assert {r.run_id: bool(r.right_runs) for r in got if r.scope == "run"} == right
    total, = [r for r in got if r.scope == "all"]
    assert (total.runs, total.right_runs) == (len(right), sum(right.values()))
    assert total.passes == (sum(right.values()) >= 0.9 * len(right))
    for m in (r for r in got if r.scope == "model"):
        own = [v for k, v in right.items() if runs[k]["model"] == m.model]
        assert (m.runs, m.accuracy) == (len(own), sum(own) / len(own))


def test_officers_at_an_insolvency(spark, root, edges):
    became = {}
    for f in layers.silver_filings(spark, root).collect():
        if f.filing_category == "insolvency" and f.filing_date:
            became[f.company_number] = min(f.filing_date, became.get(f.company_number, f.filing_date))
    want = {}
    for o in layers.silver_officers(spark, root).collect():
        day = became.get(o.company_number)
        if day is None or o.is_corporate is not False or o.officer_id is None:
            continue
        if o.appointed_effective and o.appointed_effective > day:
            continue
        gap = 0 if o.resigned_on is None or o.resigned_on >= day else (day - o.resigned_on).days
        if gap <= 365:
            name, least = want.get((o.company_number, o.officer_id), ("", 366))
            want[o.company_number, o.officer_id] = (max(name, o.officer_name or ""), min(least, gap))
    now = defaultdict(set)
    for e in edges(root):
        if e.resigned_on is None and e.linked_company_status != "dissolved" and e.linked_company_number:
            now[e.officer_id].add(e.linked_company_number)
    stored = {r.officer_id for r in ingest.enrich_officers(spark, root).select("officer_id").collect()}
    got = layers.insolvency_officers(spark, root).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert (r.officer_name, r.days_before) == want[r.company_number, r.officer_id]
        assert r.insolvency_date == became[r.company_number]
        listed = sorted(now[r.officer_id] - {r.company_number}) if r.officer_id in stored else None
        assert r.current_companies == listed


def least_reachable(pairs) -> dict:
    """Union-find: the least member of each node's component."""
    up: dict = {}

    def find(x):
        up.setdefault(x, x)
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {x: find(x) for x in up}


def test_company_groups(spark, root, edges):
    total, dissolved, insolvent, current = defaultdict(set), set(), set(), defaultdict(set)
    for e in edges(root):
        company = e.linked_company_number
        if company is None:
            continue
        total[e.officer_id].add(company)
        if e.linked_company_status == "dissolved":
            dissolved.add(company)
        if e.linked_company_status in INSOLVENT:
            insolvent.add(company)
        if e.resigned_on is None:
            current[e.officer_id].add(company)
    pairs = [pair for officer, linked in current.items() if len(total[officer]) <= 10
             for pair in itertools.combinations(linked - dissolved, 2)]
    members = least_reachable(pairs)
    sizes, bad = defaultdict(int), defaultdict(int)
    for company, group in members.items():
        sizes[group] += 1
        bad[group] += company in insolvent
    got = {tuple(r) for r in layers.company_groups(spark, root).collect()}
    assert got == {(c, g, sizes[g], bad[g]) for c, g in members.items()} and got


def test_long_chains_and_rings_are_one_group(spark, tmp_folder):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    ring = [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)]
    edges = chain + ring + [("self", "self"), ("x", "y"), ("y", "x"), ("x", "y")]
    found = groups.connected(spark.createDataFrame(edges, "a string, b string"),
                             Warehouse(spark, os.path.join(tmp_folder, "chains"))).collect()
    together = defaultdict(set)
    for r in found:
        together[r.root].add(r.node)
    want = defaultdict(set)
    for node, least in least_reachable([e for e in edges if e[0] != e[1]]).items():
        want[least].add(node)
    assert len(found) == 301 + 7 + 2
    assert sorted(map(sorted, together.values())) == sorted(map(sorted, want.values()))


def plain_name(name: str | None) -> str:
    words = re.sub(r"[\W_]+", " ", (name or "").lower()).split()
    while words and words[-1] in ("limited", "ltd", "plc", "llp", "cyfyngedig"):
        words.pop()
    return " ".join(words)


def parts(name: str) -> set[str]:
    return {name[i:i + 3] for i in range(max(1, len(name) - 2))}


def test_successors_lose_no_pair(spark, root, edges):
    born = {r.company_number: r.incorporation_date for r in layers.silver_refresh(spark, root).collect()
            if r.incorporation_date}
    names = defaultdict(set)
    for r in table(root, "register_rows"):
        if re.fullmatch(r"BasicCompanyData.*\.csv", r["source_file"]) and r["companynumber"]:
            names[r["companynumber"]] |= {plain_name(r["companyname"]), plain_name(r["previousname_1_companyname"])} - {""}
    officers, insolvent = defaultdict(set), set()
    for e in edges(root):
        officers[e.linked_company_number].add(e.officer_id)
        if e.linked_company_status in INSOLVENT:
            insolvent.add(e.linked_company_number)
    want = {}
    known = [c for c in officers if c in born]
    for old in insolvent & set(known):
        for new in known:
            shared = officers[old] & officers[new]
            if shared and born[new] > born[old]:
                best = max((len(parts(a) & parts(b)) / len(parts(a) | parts(b)) for a in names[old] for b in names[new]), default=0)
                if best >= 0.5:
                    want[old, new] = (best, sorted(shared))
    got = {(r.insolvent_company, r.successor_company): (r.similarity, r.officer_ids)
           for r in layers.phoenix_companies(spark, root).collect()}
    assert got == want and got


def test_names_are_compared_without_their_legal_form(spark):
    # Made-up company names for the test.
    names = ["  ACME-Widgets (UK)  Ltd. ", "Limited", "Ltd Holdings PLC", "Éclair & Fils Cyfyngedig", "XY", "", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = df.select("i", successors.compared_name(df.n).alias("n"), successors.pieces(successors.compared_name(df.n)).alias("p"))
    rows = {r.i: r for r in got.collect()}
    assert [rows[i].n for i in range(7)] == ["acme widgets uk", "", "ltd holdings", "éclair fils", "xy", "", None]
    assert rows[4].p == ["xy"] and set(rows[2].p) == parts("ltd holdings")


def test_flag_sets_equal_direct_counts(spark, root):
    fact = [{f for f in combinations.FLAG_COLUMNS if r[f]} for r in layers.gold_scoring(spark, root).collect()]
    got = {r.flags: r for r in layers.flag_combinations(spark, root).collect()}
    want = {",".join(s) for on in fact for k in range(2, len(on) + 1) for s in itertools.combinations(sorted(on), k)}
    assert set(got) == want and want
    for name, r in got.items():
        flags = set(name.split(","))
        expected = len(fact)
        for f in flags:
            expected *= sum(f in on for on in fact) / len(fact)
        assert (r.companies, r.only_these) == (sum(flags <= on for on in fact), sum(flags == on for on in fact))
        assert r.expected == pytest.approx(expected, rel=1e-12)


def cut(text: str) -> dict[str, str]:
    """Each statement's comparable form and its least spelling."""
    found: dict[str, str] = {}
    for s in re.split(r"(?<=[.!?])\s+", text):
        if s:
            same = re.sub(r"[0-9]+(?:[.,][0-9]+)*", "0", " ".join(s.split()).lower())
            found[same] = min(s, found.get(same, s))
    return found


def test_new_statements(spark, root):
    archived = {(r["company_number"], bytes(r["content"])) for r in table(root, "accounts_archive") if r["content"]}
    fetched = {(r["company_number"], bytes(r["content"])) for r in table(root, "document_responses")
               if r["content"] and r["content_type"] == "application/pdf" and r["status"] == 200}
    text = {(r.company_number, r.document_sha256): r.text for r in accounts.document_text_pdf(spark, root).collect()}
    latest, earlier = defaultdict(dict), defaultdict(dict)
    have_earlier = set()

    def add(into, company, body):
        for same, s in cut(body).items():
            into[company][same] = min(s, into[company].get(same, s))

    for r in accounts.document_text(spark, root).collect():
        add(latest, r.company_number, r.text)
    for pdfs, into in ((fetched, latest), (archived, earlier)):
        for company, content in pdfs:
            body = text.get((company, sha256(content).hexdigest()))
            if body is not None:
                add(into, company, body)
                if into is earlier:
                    have_earlier.add(company)
    spread = defaultdict(int)
    for said in latest.values():
        for same in said:
            spread[same] += 1
    want = {(c, s, spread[same]) for c, said in latest.items() if c in have_earlier
            for same, s in said.items() if same not in earlier[c]}
    assert {tuple(r) for r in accounts.new_statements(spark, root).collect()} == want and want


def open_requests(root: str) -> set[tuple]:
    """Failing requests by a direct look at each request's attempts in time order."""
    tries = defaultdict(dict)
    for r in table(root, "company_responses"):
        tries["company_responses", r["company_number"], r["endpoint"]][r["fetched_at"]] = r["status"]
    for r in table(root, "appointment_pages"):
        tries["appointment_pages", r["officer_id"], str(r["start_index"])][r["fetched_at"]] = r["status"]
    for r in table(root, "document_responses"):
        tries["document_responses", r["company_number"], "metadata"][r["fetched_at"]] = r["meta_status"]
        if r["content_type"] is not None and r["status"] is not None:
            tries["document_responses", r["company_number"], r["content_type"]][r["fetched_at"]] = r["status"]
    found = set()
    for request, seen in tries.items():
        failing = []
        for at in sorted(seen):
            failing = [] if seen[at] in (200, 404) else [*failing, at]
        if failing:
            found.add((*request, seen[failing[-1]], len(failing), failing[0].replace(tzinfo=None)))
    return found


def test_requests_to_retry(spark, root):
    got = {tuple(r) for r in retries.requests_to_retry(spark, root).collect()}
    assert got == open_requests(root) and got


def test_late_answers_end_an_alert_after_a_restart(spark, tmp_path):
    # Made-up requests for the test, landed in three steps.
    root, state = str(tmp_path / "landing"), str(tmp_path / "state")
    columns = "company_number string, endpoint string, status int, fetched_at timestamp"

    def day(n):
        return datetime(2026, 9, n)

    def land(*rows):
        spark.createDataFrame(rows, columns).write.mode("append").parquet(f"{root}/company_responses.parquet")
        return {(r.id, r.status, r.attempts, r.failing_since) for r in retries.requests_to_retry(spark, root, state).collect()}

    for name in ("appointment_pages", "document_responses"):
        spark.createDataFrame([], retries.SOURCES[name]).write.parquet(f"{root}/{name}.parquet")
    assert land(("A", "profile", 429, day(3)), ("A", "profile", 500, day(5)), ("B", "profile", 500, day(4))) == {
        ("A", 500, 2, day(3)), ("B", 500, 1, day(4))}
    # An answer between the failures leaves one; B's later answer ends its alert.
    assert land(("A", "profile", 200, day(4)), ("B", "profile", 404, day(6)), ("A", "profile", 500, day(5))) == {
        ("A", 500, 1, day(5))}
    # An older failure that arrives late changes nothing.
    assert land(("B", "profile", 500, day(2)), ("A", "profile", 429, day(1))) == {("A", 500, 1, day(5))}


def test_accounts_documents_follow_the_chosen_fetch(spark, root):
    per = defaultdict(dict)
    for r in table(root, "document_responses"):
        per[r["company_number"]][r["fetched_at"]] = r
    text = {(r.company_number, r.fetched_at): r.text for r in accounts.document_text(spark, root).collect()}
    got = {r.company_number: r for r in accounts.fetch_accounts_text(spark, root).collect()}
    assert set(got) == set(per)
    for company, fetches in per.items():
        offered = {m for r in fetches.values() if r["meta_status"] == 200 for m, _ in r["resources"] or []}
        xhtml = [at for at, r in fetches.items() if r["content_type"] == "application/xhtml+xml" and r["status"] == 200]
        use = "application/xhtml+xml" in offered and bool(xhtml)
        chosen = fetches[max(xhtml) if use else max(fetches)]
        body = text.get((company, max(xhtml).replace(tzinfo=None))) if use else None
        form = "xhtml" if use else "pdf_only" if "application/pdf" in offered else None
        r = got[company]
        assert (r.filing_date, r.accounts_type, r.doc_format, r.doc_text, r.char_count) == (
            chosen["filing_date"], chosen["description"], form, body, len(body or "")), company


def test_a_violated_key_stops_the_star_schema_before_it_is_written(spark, data_dir, monkeypatch):
    written = []
    monkeypatch.setattr(star, "dim_sic", lambda companies: companies.select(F.lit("1").alias("sic_code"), "sic_text"))
    monkeypatch.setattr(Warehouse, "write", lambda self, name, df: written.append(name) or df)
    with pytest.raises(ValueError, match="dim_sic"):
        layers.gold_star_refresh(spark, os.path.join(data_dir, "sf0.001"))
    assert set(written) == {"company_enrichment", "silver_companies"}


def test_bursts_of_officer_changes(spark, root):
    days = defaultdict(list)
    for o in layers.silver_officers(spark, root).collect():
        if o.is_corporate is False:
            days[o.company_number] += [(d, joined) for d, joined in ((o.appointed_effective, 1), (o.resigned_on, 0)) if d]
    want = set()
    for company, changes in days.items():
        runs: list[list] = []
        for change in sorted(changes):
            if runs and (change[0] - runs[-1][-1][0]).days <= 30:
                runs[-1].append(change)
            else:
                runs.append([change])
        want |= {(company, run[0][0], run[-1][0], len(run), sum(j for _, j in run), sum(1 - j for _, j in run))
                 for run in runs if len(run) >= 3}
    assert {tuple(r) for r in layers.officer_change_bursts(spark, root).collect()} == want and want


def test_a_burst_across_the_end_of_a_year_is_found_once(spark):
    rows = [("A", False, date(2025, 12, 10), date(2026, 1, 5)), ("A", False, date(2026, 2, 1), None),
            ("A", False, date(2026, 3, 4), date(2020, 1, 1)), ("A", True, date(2026, 1, 1), None), ("A", None, date(2026, 1, 1), None)]
    officers = spark.createDataFrame(rows, "company_number string, is_corporate boolean, appointed_effective date, resigned_on date")
    assert [tuple(r) for r in silver.officer_change_bursts(officers).collect()] == [
        ("A", date(2025, 12, 10), date(2026, 2, 1), 3, 2, 1)]


def test_each_total_of_the_breakdown_equals_its_own_count(spark, root):
    towns = {r.company_number: r.post_town for r in layers.silver_refresh(spark, root).collect()}
    want = defaultdict(list)
    columns = ("sic_code", "post_town", "risk_tier")
    for r in layers.gold_scoring(spark, root).collect():
        own = (r.sic_code, towns[r.company_number], r.risk_tier)
        for kept in itertools.product((True, False), repeat=3):
            want[",".join(itertools.compress(columns, kept)), *(v if k else None for v, k in zip(own, kept))].append(r.risk_score)
    got = {tuple(r)[:4]: (r.companies, r.mean_score) for r in reporting.risk_breakdown(spark, root).collect()}
    assert got == {key: (len(scores), pytest.approx(sum(scores) / len(scores))) for key, scores in want.items()}


def settled_risks(pairs: set, insolvent: set, passed_on: float) -> dict:
    """The risks of companies from (officer, company) pairs, by repeating the rule until nothing moves."""
    people, firms = (sorted({pair[k] for pair in pairs}) for k in (0, 1))
    places = [{name: k for k, name in enumerate(names)} for names in (people, firms)]
    o, c = np.array([(places[0][a], places[1][b]) for a, b in pairs]).T
    own = np.array([name in insolvent for name in firms], float)
    risk = own
    for _ in range(80):
        officer = np.bincount(o, risk[c]) / np.bincount(o)
        risk = (1 - passed_on) * own + passed_on * np.bincount(c, officer[o]) / np.bincount(c)
    return dict(zip(firms, risk))


def test_exposure_to_insolvencies(spark, root, edges):
    linked = [e for e in edges(root) if e.linked_company_number and e.officer_id]
    failed = {e.linked_company_number for e in linked if e.linked_company_status in INSOLVENT}
    want = settled_risks({(e.officer_id, e.linked_company_number) for e in linked}, failed, 0.5)
    got = {r.company_number: r for r in layers.insolvency_exposure(spark, root).collect()}
    assert set(got) == set(want) and failed
    assert all(-1e-5 <= want[k] - r.exposure <= exposure.SETTLED + 1e-5 for k, r in got.items())
    assert {k for k, r in got.items() if r.insolvent} == failed


def test_exposure_equals_a_solved_matrix(spark, tmp_folder):
    # A made-up chain: A failed, B shares an officer with it, C one with B, and D stands alone.
    rows = [("x", "A", "liquidation"), ("x", "B", "active"), ("x", "B", None), ("y", "B", "active"), ("y", "C", "active"),
            ("z", "D", "active"), ("z", None, None), (None, "A", "active")]
    table = spark.createDataFrame(rows, "officer_id string, linked_company_number string, linked_company_status string")
    held = np.array([[1, 1, 0, 0], [0, 1, 1, 0], [0, 0, 0, 1]])
    step = (held / held.sum(0)).T @ (held / held.sum(1, keepdims=True))
    want = np.linalg.solve(np.eye(4) - 0.6 * step, 0.4 * np.array([1, 0, 0, 0]))
    warehouse = Warehouse(spark, os.path.join(tmp_folder, "exposure"))
    got = exposure.insolvency_exposure(table, warehouse, passed_on=0.6, settled=1e-7).orderBy("company_number").collect()
    assert [r.company_number for r in got] == list("ABCD")
    assert np.allclose([r.exposure for r in got], want, atol=2e-6)
    assert exposure.insolvency_exposure(table.limit(0), warehouse).count() == 0
