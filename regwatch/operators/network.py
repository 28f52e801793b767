"""Director network: officers' records at other companies, propagated to companies.

Counts are exact distinct companies. The edges are first reduced to one row per
(officer, company), which spreads a hub officer's edges over many tasks; the
per-officer totals then aggregate partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.functions.text import STRIP, WHITE_SPACE
from regwatch.operators.silver import active_human_officers, human_officers

# Linked-company statuses that mean a failure. Dissolution is context, not risk.
INSOLVENT_STATUSES = (
    "liquidation", "receivership", "administration", "insolvency-proceedings",
    "voluntary-arrangement",
)
DISSOLVED_STATUS = "dissolved"
HIGH_THRESHOLD = 10
MEDIUM_THRESHOLD = 5
# Network risk level of each director class; a company takes its worst officer's.
CLASS_LEVELS = {"network_risk_high": 3, "network_risk_medium": 2}


def officer_counts(appointments: DataFrame) -> DataFrame:
    """Per officer: name and distinct linked, insolvent, dissolved and adverse companies.

    Adverse means insolvent or dissolved. Rows without a linked company keep
    their officer but count no company.
    """
    status = F.col("linked_company_status")
    insolvent = F.coalesce(status.isin(*INSOLVENT_STATUSES), F.lit(False))
    dissolved = F.coalesce(status == DISSOLVED_STATUS, F.lit(False))
    edges = (appointments.groupBy("officer_id", "linked_company_number")
             .agg(F.max("officer_name").alias("officer_name"),
                  F.bool_or(insolvent).alias("insolvent"),
                  F.bool_or(dissolved).alias("dissolved"),
                  F.bool_or(insolvent | dissolved).alias("adverse")))
    linked = F.col("linked_company_number").isNotNull()
    return (edges.groupBy("officer_id")
            .agg(F.max("officer_name").alias("officer_name"),
                 F.count("linked_company_number").alias("total_companies"),
                 F.count_if(linked & F.col("insolvent")).alias("insolvent_companies"),
                 F.count_if(linked & F.col("dissolved")).alias("dissolved_companies"),
                 F.count_if(linked & F.col("adverse")).alias("adverse_companies")))


def classify(insolvent: Column, high: int = HIGH_THRESHOLD, medium: int = MEDIUM_THRESHOLD) -> Column:
    """Director class by insolvent company count."""
    return (F.when(insolvent >= high, F.lit("network_risk_high"))
            .when(insolvent >= medium, F.lit("network_risk_medium"))
            .otherwise(F.lit("none")))


def director_profile(appointments: DataFrame, high: int = HIGH_THRESHOLD,
                     medium: int = MEDIUM_THRESHOLD) -> DataFrame:
    """Per officer with history rows: distinct linked, insolvent and dissolved companies.

    Resigned appointments and repeated rows count once per company.
    """
    return officer_counts(appointments).select(
        "officer_id", "officer_name", "total_companies", "insolvent_companies",
        "dissolved_companies", classify(F.col("insolvent_companies"), high, medium).alias("classification"),
    )


def class_level(classification: Column) -> Column:
    level = F.lit(0)
    for name, value in CLASS_LEVELS.items():
        level = F.when(classification == name, F.lit(value)).otherwise(level)
    return level


def company_network_flag(officers: DataFrame, directors: DataFrame) -> DataFrame:
    """Per company: the worst class and insolvency count among its active human officers.

    Only officers with an assessed history count; a company without one gets no row.
    """
    assessed = directors.select("officer_id", "classification", "insolvent_companies")
    links = active_human_officers(officers).select("company_number", "officer_id")
    return (links.join(assessed, "officer_id", "inner")
            .groupBy("company_number")
            .agg(F.max(class_level(F.col("classification"))).alias("network_risk_level"),
                 F.max("insolvent_companies").alias("worst_director_insolvencies")))


def network_evidence(officers: DataFrame, directors: DataFrame, walked: DataFrame) -> DataFrame:
    """Per company and network class: the active human officers in that class and when it was last known."""
    risky = directors.where(F.col("classification").isin(*CLASS_LEVELS)).select("officer_id", "classification")
    known = walked.groupBy("officer_id").agg(F.max("fetched_at").alias("fetched_at"))
    links = active_human_officers(officers).select("company_number", "officer_id")
    return (links.join(risky.join(known, "officer_id"), "officer_id")
            .groupBy("company_number", "classification")
            .agg(F.max("fetched_at").alias("known_at"),
                 F.array_sort(F.collect_set("officer_id")).alias("officer_ids")))


def identified_officers(walked: DataFrame) -> DataFrame:
    """Officers whose stored history gives a name and a month and year of birth."""
    born = [F.try_variant_get("doc", f"$.date_of_birth.{part}", "int").alias(f"dob_{part}") for part in ("month", "year")]
    key = F.lower(F.regexp_replace(F.regexp_replace("first_name", STRIP, ""), f"{WHITE_SPACE}+", " "))
    first = walked.where((F.col("page_no") == 0) & (F.col("first_status") == 200))
    return first.select("officer_id", F.col("first_name").alias("officer_name"), key.alias("name_key"), *born).where(
        (F.col("name_key") != "") & F.col("dob_month").isNotNull() & F.col("dob_year").isNotNull())


def split_identities(officers: DataFrame, appointments: DataFrame) -> DataFrame:
    """People listed under several officer ids, with the record of all their ids together.

    ``officers`` is ``identified_officers``. One name and one month of birth make
    one person. A company linked through two ids counts once. ``raised`` tells
    that the whole record is classed worse than any single id's.
    """
    people = (officers.groupBy("name_key", "dob_month", "dob_year")
              .agg(F.max("officer_name").alias("person_name"),
                   F.array_sort(F.collect_set("officer_id")).alias("officer_ids"))
              .where(F.size("officer_ids") > 1).drop("name_key")
              .withColumn("person", F.col("officer_ids")[0]))
    members = people.select("person", F.explode("officer_ids").alias("officer_id"))
    edges = appointments.join(members, "officer_id")
    whole = officer_counts(edges.withColumn("officer_id", F.col("person"))).drop("officer_name")
    worst = (director_profile(edges).join(members, "officer_id").groupBy("person")
             .agg(F.max(class_level(F.col("classification"))).alias("worst_single")))
    df = people.join(whole.withColumnRenamed("officer_id", "person"), "person", "left").join(worst, "person", "left")
    counts = ["total_companies", "insolvent_companies", "dissolved_companies"]
    classed = df.fillna(0, [*counts, "worst_single"]).withColumn("classification", classify(F.col("insolvent_companies")))
    return classed.select("person_name", "dob_month", "dob_year", "officer_ids", *counts, "classification",
                          (class_level(F.col("classification")) > F.col("worst_single")).alias("raised"))


def insolvency_officers(filings: DataFrame, officers: DataFrame, histories: DataFrame,
                        appointments: DataFrame, days: int = 365) -> DataFrame:
    """Who was in office when a company became insolvent, or had left within ``days`` before.

    The company's first dated insolvency filing is the day that counts.
    ``histories`` names the officers with a stored history (officer_id).
    ``current_companies`` lists the other companies, not dissolved, at which an
    officer is in office now: NULL where no history is stored.
    """
    became = (filings.where(F.col("filing_category") == "insolvency").groupBy("company_number")
              .agg(F.min("filing_date").alias("insolvency_date")).where(F.col("insolvency_date").isNotNull()))
    day = F.col("insolvency_date")
    # Days from leaving to insolvency; whoever stayed on, or left later, counts as zero.
    gap = F.greatest(F.datediff(day, F.coalesce("resigned_on", "insolvency_date")), F.lit(0))
    people = human_officers(officers).where(F.col("officer_id").isNotNull())
    present = (people.join(became, "company_number")
               .where(F.coalesce(F.col("appointed_effective") <= day, F.lit(True)) & (gap <= days))
               .groupBy("company_number", "officer_id")
               .agg(F.max("officer_name").alias("officer_name"), F.any_value("insolvency_date").alias("insolvency_date"),
                    F.min(gap).alias("days_before")))
    current = F.col("resigned_on").isNull() & F.coalesce(F.col("linked_company_status") != DISSOLVED_STATUS, F.lit(True))
    # An officer without a row here has no history; one without a current company has an empty list.
    now = (appointments.where(current & F.col("linked_company_number").isNotNull())
           .join(present.select("officer_id"), "officer_id", "left_semi")
           .groupBy("officer_id").agg(F.array_sort(F.collect_set("linked_company_number")).alias("companies")))
    stored = histories.select("officer_id", F.lit(True).alias("stored")).distinct()
    listed = F.array_remove(F.coalesce("companies", F.array().cast("array<string>")), F.col("company_number"))
    return (present.join(stored, "officer_id", "left").join(now, "officer_id", "left")
            .select("company_number", "officer_id", "officer_name", "insolvency_date", "days_before",
                    F.when(F.col("stored"), listed).alias("current_companies")))
