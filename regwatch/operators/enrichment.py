"""Bronze enrichment: landed API responses and appointment pages into stored rows.

An outside fetcher lands every request it makes, retries included. These
operators decide which attempt counts and assemble the stored payloads, so a
rerun over the same landing gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDPOINTS = ("profile", "officers", "filing_history")
# A request is settled when the API answered for good: found, or not found.
SETTLED_STATUSES = (200, 404)


def latest_by_endpoint(responses: DataFrame) -> DataFrame:
    """Per company, the latest attempt at each endpoint (status, body, fetched_at).

    One aggregation keyed by company: each endpoint takes the attempt with the
    greatest ``fetched_at`` among its own rows. Rows that tie are copies.
    """
    attempt = F.struct("status", "body", "fetched_at")
    return responses.groupBy("company_number").agg(*[
        F.max_by(attempt, F.when(F.col("endpoint") == ep, F.col("fetched_at"))).alias(ep)
        for ep in ENDPOINTS
    ])


def settled_enrichment(latest: DataFrame) -> DataFrame:
    """Enrichment rows for companies whose three latest attempts are all settled.

    A found body is kept as text; a not-found answer is stored as JSON ``null``.
    """
    settled = F.lit(True)
    for ep in ENDPOINTS:
        settled = settled & F.coalesce(F.col(ep).status.isin(*SETTLED_STATUSES), F.lit(False))

    def payload(ep: str) -> Column:
        return F.when(F.col(ep).status == 200, F.col(ep).body).otherwise(F.lit("null")).alias(ep)

    return latest.where(settled).select(
        "company_number",
        *[payload(ep) for ep in ENDPOINTS],
        F.greatest(*[F.col(ep).fetched_at for ep in ENDPOINTS]).alias("fetched_at"),
    )


def assemble_enrichment(responses: DataFrame) -> DataFrame:
    """One enrichment row per company whose profile, officers and filings are settled."""
    return settled_enrichment(latest_by_endpoint(responses))


# ---------------------------------------------------------------------------
# Officer appointment histories
# ---------------------------------------------------------------------------


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest attempt of each (officer_id, start_index) page request."""
    attempt = F.struct("status", "body", "fetched_at", "officer_name")
    return (pages.groupBy("officer_id", "start_index")
            .agg(F.max_by(attempt, "fetched_at").alias("a"))
            .select("officer_id", "start_index", "a.*"))


def _walk(sorted_pages: Column) -> Column:
    """Follow an officer's pages from start 0, each next start = start + items.

    Walking stops at a page that is not found, has no items, is missing, or
    once the first page's total has been reached. A walked page that is not
    settled (a rate limit, an error, or no JSON object) spoils the history.
    """
    init = F.struct(
        F.lit(0).alias("expected"),
        F.lit(False).alias("stop"),
        F.lit(False).alias("spoilt"),
        F.lit(0).alias("fetched"),
        F.lit(None).cast("int").alias("total"),
        F.array().cast("array<int>").alias("walked"),
    )

    def step(acc: Column, p: Column) -> Column:
        first = F.size(acc.walked) == 0
        total = F.when(first, p.total_results).otherwise(acc.total)
        items = F.when(p.status == 200, p.n_items).otherwise(F.lit(0))
        fetched = acc.fetched + items
        stop_after = ((p.status != 200) | (p.n_items == 0)
                      | F.coalesce(fetched >= total, F.lit(False)))
        walked = F.struct(
            (p.start_index + items).alias("expected"),
            stop_after.alias("stop"),
            (acc.spoilt | ~p.settled).alias("spoilt"),
            fetched.alias("fetched"),
            total.alias("total"),
            F.array_append(acc.walked, p.start_index).alias("walked"),
        )
        missing = F.struct(
            acc.expected.alias("expected"),
            F.lit(True).alias("stop"),
            acc.spoilt.alias("spoilt"),
            acc.fetched.alias("fetched"),
            acc.total.alias("total"),
            acc.walked.alias("walked"),
        )
        return (F.when(acc.stop | (p.start_index < acc.expected), acc)
                .when(p.start_index > acc.expected, missing)
                .otherwise(walked))

    return F.aggregate(sorted_pages, init, step)


def page_contents(pages: DataFrame) -> DataFrame:
    """The latest attempt of each page, parsed once: its items, item count and total.

    Items count only on a found page; any other answer walks no items. A page is
    settled when it was not found, or was found and holds a JSON object.
    """
    doc = F.try_parse_json("body")
    # Valid JSON text that opens with a brace is an object.
    is_object = doc.isNotNull() & F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
    found = F.col("status") == 200
    # A page without an officer or a start is never walked; dropping it here
    # keeps the walk's and the pages' plans equal, so their shuffle is shared.
    keyed = pages.where(F.col("officer_id").isNotNull() & F.col("start_index").isNotNull())
    parsed = latest_pages(keyed).select(
        "officer_id", "start_index", "status", "fetched_at", "officer_name", doc.alias("doc"), is_object.alias("is_object"),
    ).select(
        "*",
        F.when(found, F.try_variant_get("doc", "$.items", "array<variant>")).alias("items"),
        F.try_variant_get("doc", "$.total_results", "int").alias("total_results"),
        F.coalesce((F.col("status") == 404) | (found & F.col("is_object")), F.lit(False)).alias("settled"),
    ).drop("is_object")
    return parsed.withColumn("n_items", F.coalesce(F.size("items"), F.lit(0)))


def page_walks(contents: DataFrame) -> DataFrame:
    """Per officer: the start indexes its history walks, the items fetched and the total.

    Only each page's start, status, item count and total meet per officer, so
    an officer with many pages groups a few numbers per page, not the pages.
    Officers whose walk is empty or spoilt get no row.
    """
    meta = F.struct("start_index", "status", "settled", "n_items", "total_results")
    first = F.when(F.col("start_index") == 0, F.struct("officer_name", "status"))
    per_officer = contents.groupBy("officer_id").agg(
        F.array_sort(F.collect_list(meta),
                     lambda a, b: F.signum(a.start_index - b.start_index).cast("int")).alias("pages"),
        F.any_value(first, ignoreNulls=True).alias("first"))
    w = _walk(F.col("pages"))
    return per_officer.select("officer_id", "first", w.alias("w")).where(
        (F.size("w.walked") > 0) & ~F.col("w.spoilt")).select(
        "officer_id",
        F.col("first.officer_name").alias("first_name"),
        F.col("first.status").alias("first_status"),
        F.col("w.walked").alias("walked"),
        F.col("w.fetched").alias("fetched"),
        F.col("w.total").alias("total"),
    )


def walked_pages(pages: DataFrame) -> DataFrame:
    """One row per walked page, numbered in walk order, with its officer's walk totals.

    The walk's start indexes join back to the parsed pages on (officer, start),
    so the pages themselves are shuffled by page, not gathered by officer.
    """
    contents = page_contents(pages)
    starts = page_walks(contents).select(
        "officer_id", "first_name", "first_status", "fetched", "total",
        F.posexplode("walked").alias("page_no", "start_index"))
    return contents.join(starts, ["officer_id", "start_index"])


def stitch_pages(pages: DataFrame) -> DataFrame:
    """One stored history per officer from the landed appointment pages.

    The history is the first page's JSON object with ``items`` replaced by the
    items of every walked page in page order. A not-found first page stores
    JSON ``null``; a spoilt walk stores nothing, so the officer stays pending.
    The stored value is one per officer by definition; the walk that decides
    it works on page numbers, and each page is parsed where it lands.
    """
    per_officer = walked_pages(pages).groupBy("officer_id").agg(
        F.min_by("doc", "page_no").alias("first_doc"),
        F.any_value("first_name").alias("officer_name"),
        F.any_value("first_status").alias("first_status"),
        F.array_sort(F.collect_list(F.struct("page_no", "items")),
                     lambda a, b: F.signum(a.page_no - b.page_no).cast("int")).alias("parts"),
        F.any_value("fetched").alias("fetched"),
        F.any_value("total").alias("total"),
        F.max("fetched_at").alias("fetched_at"),
    )
    not_found = F.col("first_status") == 404
    all_items = F.flatten(F.transform("parts", lambda p: F.coalesce(p["items"], F.array().cast("array<variant>"))))
    body = F.to_json(F.to_variant_object(F.map_concat(
        F.map_filter(F.try_variant_get("first_doc", "$", "map<string,variant>"), lambda k, v: k != "items"),
        F.create_map(F.lit("items"), F.to_variant_object(all_items)),
    )))
    return per_officer.select(
        "officer_id",
        "officer_name",
        F.when(not_found, F.lit("null")).otherwise(body).alias("appointments"),
        F.when(not_found, F.lit(None).cast("int")).otherwise(F.col("total")).alias("total_results"),
        F.when(not_found, F.lit(True))
         .otherwise(F.col("total").isNull() | (F.col("fetched") >= F.col("total"))).alias("pages_complete"),
        "fetched_at",
    )
