"""Silver layer: typed, cleaned tables from the bronze register and enrichment.

NULLs are kept three-valued here; the gold layer decides what a missing value
means, so a missing live value can still fall back to the bulk one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch import schemas
from regwatch.functions import bulk_file_line, day_first_date, iso_date, json_bool, json_int
from regwatch.functions.text import WHITE_SPACE

# Of several register lines for one company, the greatest by these columns
# wins (binary order, NULL lowest). They also hold every value the silver
# table needs, so one aggregate picks the line and carries its values.
LINE_ORDER = [
    "source_file", "companyname", "companystatus", "incorporationdate",
    "accounts_nextduedate", "confstmtnextduedate", "siccode_sictext_1",
    "regaddress_postcode", "regaddress_posttown",
]


def bulk_lines(register: DataFrame) -> DataFrame:
    """Register lines that came from ``BasicCompanyData*.csv`` files."""
    return register.where(bulk_file_line("source_file"))


def clean_companies(register: DataFrame, as_of: str) -> DataFrame:
    """One typed row per company number, with bulk status flags as of ``as_of``.

    Lines of other files are ignored. Dates are day first; blank or impossible
    dates give NULL. Overdue is three-valued: an active company without a due
    date is NULL, an inactive one is false.
    """
    lines = bulk_lines(register).where(F.col("companynumber").isNotNull())
    chosen = lines.groupBy("companynumber").agg(F.max(F.struct(*LINE_ORDER)).alias("l"))
    as_of_date = F.lit(as_of).cast("date")
    sic_text = F.col("l.siccode_sictext_1")
    df = chosen.select(
        F.col("companynumber").alias("company_number"),
        F.btrim(F.col("l.companyname"), F.lit(" ")).alias("company_name"),
        F.col("l.companystatus").alias("company_status"),
        F.coalesce(F.upper(F.regexp_replace(F.col("l.regaddress_postcode"), WHITE_SPACE, "")),
                   F.lit("")).alias("postcode_key"),
        F.col("l.regaddress_posttown").alias("post_town"),
        day_first_date("l.incorporationdate").alias("incorporation_date"),
        day_first_date("l.accounts_nextduedate").alias("accounts_next_due"),
        day_first_date("l.confstmtnextduedate").alias("conf_stmt_next_due"),
        F.nullif(F.substring_index(sic_text, " - ", 1), F.lit("")).alias("sic_code"),
        sic_text.alias("sic_text"),
    )
    is_active = F.col("company_status") == "Active"
    return df.select(
        "*",
        is_active.alias("is_active"),
        ((F.col("accounts_next_due") < as_of_date) & is_active).alias("accounts_overdue"),
        ((F.col("conf_stmt_next_due") < as_of_date) & is_active).alias("conf_stmt_overdue"),
    )


def company_live(enrichment: DataFrame) -> DataFrame:
    """Typed live facts per enriched company from its profile and officer list.

    A profile stored as JSON ``null`` still gives a row, with NULL fields.
    """
    p = F.from_json("profile", schemas.PROFILE_JSON)
    o = F.from_json("officers", schemas.OFFICERS_JSON)
    df = enrichment.select("company_number", "fetched_at", p.alias("p"), o.alias("o"))
    total = json_int("o.total_results")
    return df.select(
        "company_number",
        F.col("p.company_name").alias("company_name"),
        F.col("p.company_status").alias("live_status"),
        F.col("p.type").alias("company_type"),
        iso_date("p.accounts.next_accounts.due_on").alias("accounts_due_on"),
        json_bool("p.accounts.next_accounts.overdue").alias("accounts_overdue"),
        F.col("p.accounts.last_accounts.type").alias("last_accounts_type"),
        iso_date("p.confirmation_statement.next_due").alias("conf_stmt_due"),
        json_bool("p.confirmation_statement.overdue").alias("conf_stmt_overdue"),
        json_bool("p.has_insolvency_history").alias("has_insolvency_history"),
        json_bool("p.has_charges").alias("has_charges"),
        json_bool("p.has_been_liquidated").alias("has_been_liquidated"),
        iso_date("p.date_of_creation").alias("date_of_creation"),
        json_int("o.active_count").alias("active_officer_count"),
        json_int("o.resigned_count").alias("resigned_officer_count"),
        total.alias("total_officer_count"),
        (total > json_int("o.items_per_page")).alias("officers_truncated"),
        "fetched_at",
    )


def listed_items(body: str, item_schema: str) -> Column:
    """The elements of a JSON body's ``items`` array, each parsed by itself.

    An element that is not an object gives a struct of NULLs and does not
    affect the others; items that are not an array give NULL.
    """
    items = F.try_variant_get(F.try_parse_json(F.col(body)), "$.items", "array<string>")
    return F.transform(items, lambda i: F.from_json(i, item_schema))


def flatten_officers(enrichment: DataFrame) -> DataFrame:
    """One row per appointment on each enriched company's first officers page."""
    items = listed_items("officers", schemas.OFFICER_ITEM)
    df = enrichment.select("company_number", F.explode(items).alias("i"))
    link = F.col("i.links.officer.appointments")
    officer_id = F.nullif(F.split_part(link, F.lit("/"), F.lit(3)), F.lit(""))
    appointed_on = iso_date("i.appointed_on")
    appointed_before = iso_date("i.appointed_before")
    pre_1992 = F.col("i.is_pre_1992_appointment")
    return df.select(
        "company_number",
        F.col("i.name").alias("officer_name"),
        F.col("i.officer_role").alias("officer_role"),
        F.col("i.person_number").alias("person_number"),
        officer_id.alias("officer_id"),
        F.col("i.officer_role").startswith("corporate-").alias("is_corporate"),
        appointed_on.alias("appointed_on"),
        appointed_before.alias("appointed_before"),
        F.coalesce(appointed_on, appointed_before).alias("appointed_effective"),
        iso_date("i.resigned_on").alias("resigned_on"),
        F.col("i.resigned_on").isNull().alias("is_active_officer"),
        F.when(pre_1992.isNull(), F.lit(False)).otherwise(json_bool(pre_1992)).alias("is_pre_1992"),
        json_int("i.date_of_birth.month").alias("dob_month"),
        json_int("i.date_of_birth.year").alias("dob_year"),
        F.col("i.nationality").alias("nationality"),
        F.col("i.country_of_residence").alias("country_of_residence"),
        F.col("i.address.postal_code").alias("officer_postcode"),
    )


def flatten_filings(enrichment: DataFrame) -> DataFrame:
    """One row per filing on each enriched company's first filing-history page."""
    items = listed_items("filing_history", schemas.FILING_ITEM)
    df = enrichment.select("company_number", F.explode(items).alias("i"))
    return df.select(
        "company_number",
        iso_date("i.date").alias("filing_date"),
        F.col("i.type").alias("filing_type"),
        F.col("i.category").alias("filing_category"),
        F.col("i.subcategory").alias("filing_subcategory"),
        F.col("i.description").alias("filing_description"),
    )


def _appointment_edges(df: DataFrame) -> DataFrame:
    """Edge columns from one appointment item per row (a variant ``i``); any JSON value gives a row."""
    def field(path: str) -> Column:
        return F.try_variant_get("i", f"$.{path}", "string")

    return df.select(
        "officer_id",
        "officer_name",
        field("appointed_to.company_number").alias("linked_company_number"),
        field("appointed_to.company_name").alias("linked_company_name"),
        field("appointed_to.company_status").alias("linked_company_status"),
        field("officer_role").alias("officer_role"),
        iso_date(field("appointed_on")).alias("appointed_on"),
        iso_date(field("resigned_on")).alias("resigned_on"),
    )


def flatten_appointments(histories: DataFrame) -> DataFrame:
    """One row per appointment in each stored history: the director network's edges.

    Every element of the items array is a row; JSON ``null`` or items that are
    not an array give none.
    """
    items = F.try_variant_get(F.try_parse_json("appointments"), "$.items", "array<variant>")
    return _appointment_edges(histories.select("officer_id", "officer_name", F.explode(items).alias("i")))


def walked_appointments(walked: DataFrame) -> DataFrame:
    """The same edges as ``flatten_appointments``, straight from the walked pages.

    Each page's items are exploded where the page lies, so an officer with a
    very long history spreads over many tasks instead of one stored value.
    Histories whose first page was not found hold no items.
    """
    found = walked.where(F.col("first_status") == 200)
    return _appointment_edges(found.select(
        "officer_id", F.col("first_name").alias("officer_name"), F.explode("items").alias("i")))


def human_officers(officers: DataFrame) -> DataFrame:
    """Officers that are not corporate bodies; a NULL role drops out."""
    return officers.where(F.col("is_corporate") == F.lit(False))


def active_human_officers(officers: DataFrame) -> DataFrame:
    return human_officers(officers).where(F.col("is_active_officer"))


def officer_turnover(officers: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Per company, human appointments begun or ended on or after ``as_of - days``.

    Rows are appointments, not people; dates after ``as_of`` count too.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    recent: Column = (F.col("appointed_effective") >= cutoff) | (F.col("resigned_on") >= cutoff)
    return (human_officers(officers).groupBy("company_number")
            .agg(F.count_if(F.coalesce(recent, F.lit(False))).alias("recent_officer_changes")))


def officer_change_bursts(officers: DataFrame, quiet_days: int = 30, least: int = 3) -> DataFrame:
    """Runs of human officers' appointments and resignations that follow each other closely.

    A run ends after more than ``quiet_days`` without a change; it may last longer than
    any fixed window and cross the end of a year. One row per company and run of
    ``least`` changes or more. Repeated appointments are changes of their own.
    """
    changes = F.array(*[F.struct(F.col(day).alias("day"), F.lit(joined).alias("joined"))
                        for day, joined in (("appointed_effective", True), ("resigned_on", False))])
    dated = (human_officers(officers).select("company_number", F.inline(changes)).where(F.col("day").isNotNull())
             .withColumn("at", F.col("day").cast("timestamp")))
    return (dated.groupBy("company_number", F.session_window("at", f"{quiet_days} days"))
            .agg(F.min("day").alias("first_change"), F.max("day").alias("last_change"), F.count(F.lit(1)).alias("changes"),
                 F.count_if("joined").alias("joined"), F.count_if(~F.col("joined")).alias("left"))
            .where(F.col("changes") >= least).drop("session_window"))
