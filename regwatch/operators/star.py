"""Star schema: company, officer and industry dimensions and the filing fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.operators.silver import human_officers

SIC_SEPARATOR = " - "


def dim_company(companies: DataFrame, live: DataFrame) -> DataFrame:
    """Company attributes; live status and creation date win over bulk ones.

    Live statuses are lower case and bulk ones capitalised; both stay as given.
    """
    l = live.select("company_number", F.lit(True).alias("is_enriched"), "live_status",
                    "company_type", "date_of_creation")
    df = companies.join(l, "company_number", "left")
    return df.select(
        "company_number", "company_name",
        F.coalesce("live_status", "company_status").alias("company_status"),
        "company_type", "incorporation_date",
        F.coalesce("date_of_creation", "incorporation_date").alias("date_of_creation"),
        "postcode_key", "post_town", "sic_code",
        F.coalesce("is_enriched", F.lit(False)).alias("is_enriched"),
    )


def dim_officer(officers: DataFrame, directors: DataFrame) -> DataFrame:
    """One row per human officer with an id, resigned or not, with its network class."""
    people = human_officers(officers).where(F.col("officer_id").isNotNull())
    book = people.groupBy("officer_id").agg(
        F.max("officer_name").alias("officer_name"),
        F.max("nationality").alias("nationality"),
        F.max("dob_year").alias("dob_year"),
        F.max("dob_month").alias("dob_month"),
        F.count_distinct("company_number").alias("appointments_in_book"),
    )
    d = directors.select("officer_id", "insolvent_companies",
                         F.col("classification").alias("network_classification"))
    return book.join(d, "officer_id", "left").select(
        "officer_id", "officer_name", "nationality", "dob_year", "dob_month",
        "appointments_in_book", "insolvent_companies", "network_classification")


def sic_description(sic_text: F.Column) -> F.Column:
    """Text between the first separator and the next (or the end), trimmed; NULL if none."""
    part = F.btrim(F.split_part(sic_text, F.lit(SIC_SEPARATOR), F.lit(2)), F.lit(" "))
    return F.nullif(part, F.lit(""))


def dim_sic(companies: DataFrame) -> DataFrame:
    """One row per SIC code with its greatest description."""
    return (companies.where(F.col("sic_code").isNotNull())
            .groupBy("sic_code")
            .agg(F.max(sic_description(F.col("sic_text"))).alias("sic_description")))


def fact_filing(filings: DataFrame) -> DataFrame:
    """Filings that have a date."""
    return filings.where(F.col("filing_date").isNotNull())
