"""Network calibration jobs over the current sample's directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.operators import calibration as cal
from regwatch.plans.common import pipeline
from regwatch.plans.pipeline import Pipeline

# Stored once per job and read back: the enrichment and the network edges that
# several calibration sections read.
STORE = ("company_enrichment", "silver_officer_appointments")


def _profile(p: Pipeline) -> DataFrame:
    return cal.calibration_profile(p.officers, p.officer_appointments)


def calibration_profile(spark: SparkSession, root: str) -> DataFrame:
    return _profile(pipeline(spark, root, "calibration-profile", store=STORE))


def calibration_sanity(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "calibration-sanity", store=STORE)
    return cal.calibration_sanity(p.officers, p.officer_appointments, _profile(p), p.network)


def director_variants(spark: SparkSession, root: str) -> DataFrame:
    return cal.director_variants(_profile(pipeline(spark, root, "director-variants", store=STORE)))


def company_variants(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "company-variants", store=STORE)
    return cal.company_variants(p.officers, _profile(p))


def top_linked(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cal.top_linked(_profile(pipeline(spark, root, "top-linked", store=STORE)), k)


def top_inflation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cal.top_inflation(_profile(pipeline(spark, root, "top-inflation", store=STORE)), k)


def recalibration_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The whole calibration report in long form, every section from one stored profile.

    Rows are (section, item, metric, value): sanity counts, director rule
    variants, company rule variants and the two diagnostic top lists.
    """
    p = pipeline(spark, root, "recalibration-report",
                 store=STORE + ("silver_officers",))
    profile = p.warehouse.write("calibration_profile", _profile(p))

    def long(section: str, df: DataFrame, item: F.Column, metrics: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         F.inline(entries))

    sanity = cal.calibration_sanity(p.officers, p.officer_appointments, profile, p.network)
    parts = [
        long("sanity", sanity, F.lit(None), sanity.columns),
        long("director_variants", cal.director_variants(profile), F.col("rule"),
             ["flagged", "high", "medium", "base", "pct"]),
        long("company_variants", cal.company_variants(p.officers, profile), F.lit(None),
             ["assessable_companies", "v1_flagged", "v3_high", "v3_medium", "v3_flagged"]),
        long("top_linked", cal.top_linked(profile, k),
             F.concat_ws(" ", F.col("rank").cast("string"), F.col("officer_id")),
             ["total_companies", "insolvent_companies", "dissolved_companies"]),
        long("top_inflation", cal.top_inflation(profile, k),
             F.concat_ws(" ", F.col("rank").cast("string"), F.col("officer_id")),
             ["adverse_to_insolvent_x", "adverse_companies", "insolvent_companies", "dissolved_companies"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def director_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Enriched companies by whether the director-network flag can assess them."""
    p = pipeline(spark, root, "director-coverage")
    return cal.director_coverage(p.company_live, p.officers, p.network)


def officer_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Shares of officer rows with corporate or unknown roles, approximate or missing dates, ids and repeats."""
    return cal.officer_data_quality(pipeline(spark, root, "officer-data-quality").officers)
