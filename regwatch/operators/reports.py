"""Published reports: the wide company table, firing flags, pseudonymised directors,
and the measures and views built on them.

Report-level aggregates produce a handful of rows; they aggregate first and
only then reshape, so no step gathers row-level data into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.operators.scoring import EXPORTED_RULES, SEVERITY, TIERS, NO_TIER

DIRECTOR_PREFIX = "DIR-"
ALIAS_LENGTH = 8
# Report label of each director class; nothing produces the "low" class today.
DIRECTOR_LABELS = {
    "network_risk_high": "High",
    "network_risk_medium": "Medium",
    "network_risk_low": "Low",
}
AI_EXPORT_COLUMNS = ("flag_going_concern", "flag_auditor_resignation", "flag_related_party")
# Score bands of the watchlist: (label, exclusive upper bound); the last is inclusive.
SCORE_BANDS = (("0-2", 3), ("3-5", 6))
TOP_BAND = ("6-15", 15)


def company_risk(fact: DataFrame, dim_company: DataFrame, dim_sic: DataFrame) -> DataFrame:
    """The wide report table: attributes, score, tier and the exported flags as 0/1."""
    d = dim_company.select("company_number", "company_name", "company_status", "company_type",
                           "post_town", "date_of_creation", "sic_code")
    f = fact.select("company_number", "risk_score", "risk_tier", "is_enriched", "is_ai_extracted",
                    *[r.flag for r in EXPORTED_RULES])
    s = dim_sic.select("sic_code", "sic_description")
    df = f.join(d, "company_number", "left").join(s, "sic_code", "left")
    return df.select(
        "company_number", "company_name", "company_status", "company_type", "post_town",
        "date_of_creation", "sic_description", "risk_score", "risk_tier", "is_enriched",
        "is_ai_extracted",
        *[F.col(r.flag).cast("int").alias(r.export_col) for r in EXPORTED_RULES],
    )


def flags_long(fact: DataFrame) -> DataFrame:
    """One row per company and firing exported flag, with label and severity.

    The company name is the fact's, which is the company dimension's: both come
    from the same silver row, so no join is needed.
    """
    entries = F.array(*[
        F.struct(F.lit(r.label).alias("flag_name"), F.lit(SEVERITY[r.weight]).alias("flag_severity"),
                 F.col(r.flag).alias("is_on"))
        for r in EXPORTED_RULES
    ])
    return (fact.select("company_number", "company_name", "risk_tier", F.inline(entries))
            .where("is_on")
            .select("company_number", "company_name", "risk_tier", "flag_name", "flag_severity"))


def director_alias(officer_id: Column, salt: str, length: int = ALIAS_LENGTH) -> Column:
    """``DIR-`` and the first hex digits, upper case, of md5(officer id + salt)."""
    digest = F.md5(F.concat(officer_id, F.lit(salt)))
    return F.concat(F.lit(DIRECTOR_PREFIX), F.upper(F.substring(digest, 1, length)))


def director_risk_label(classification: Column) -> Column:
    label = F.lit("None")
    for name, value in DIRECTOR_LABELS.items():
        label = F.when(classification == name, F.lit(value)).otherwise(label)
    return label


def mask_directors(directors: DataFrame, salt: str, length: int = ALIAS_LENGTH) -> DataFrame:
    """The director table for publishing: a salted alias replaces id and name."""
    return directors.select(
        director_alias(F.col("officer_id"), salt, length).alias("director"),
        "total_companies", "insolvent_companies", "dissolved_companies", "classification",
        director_risk_label(F.col("classification")).alias("risk_label"),
    )


def alias_collisions(directors: DataFrame, salt: str, length: int = ALIAS_LENGTH) -> DataFrame:
    """Aliases shared by two or more officers, which would merge people in the report."""
    return (directors.select(director_alias(F.col("officer_id"), salt, length).alias("director"),
                             "officer_id")
            .groupBy("director").agg(F.count_distinct("officer_id").alias("officers"))
            .where(F.col("officers") > 1))


def filter_by_tier(company_risk_df: DataFrame, flags: DataFrame,
                   tiers: list[str]) -> tuple[DataFrame, DataFrame]:
    """A tier selection: the companies in it and, one way only, their firing flags."""
    companies = company_risk_df.where(F.col("risk_tier").isin(*tiers))
    kept = flags.join(companies.select("company_number"), "company_number", "left_semi")
    return companies, kept


def kpis(company_risk_df: DataFrame) -> DataFrame:
    """Headline measures for the whole table and each tier selection.

    Total and AI-flagged follow the selection; High and Medium counts ignore
    it, so the share of High can exceed 1. Empty counts are 0.
    """
    tier = F.col("risk_tier")
    ai = F.lit(False)
    for c in AI_EXPORT_COLUMNS:
        ai = ai | (F.col(c) == 1)
    selections = ["all"] + [name for name, _ in TIERS] + [NO_TIER]
    aggs = [F.count_if(tier == "High").alias("high"), F.count_if(tier == "Medium").alias("medium")]
    for s in selections:
        chosen = F.lit(True) if s == "all" else (tier == s)
        aggs += [F.count_if(chosen).alias(f"total_{s}"), F.count_if(chosen & ai).alias(f"ai_{s}")]
    one = company_risk_df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(s).alias("selection"),
        F.col(f"total_{s}").alias("total_companies"),
        F.col("high").alias("high_risk"),
        F.col("medium").alias("medium_risk"),
        F.try_divide(F.col("high").cast("double"), F.col(f"total_{s}").cast("double")).alias("pct_high_risk"),
        F.col(f"ai_{s}").alias("ai_flagged_companies"),
    ) for s in selections])
    return one.select(F.inline(rows))


def tier_distribution(company_risk_df: DataFrame) -> DataFrame:
    """Companies and share of all companies per tier, largest first."""
    counts = company_risk_df.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("companies"))
    # The window runs over the few aggregated tier rows only.
    total = F.sum("companies").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("companies") / total)
            .orderBy(F.desc("companies"), F.asc("risk_tier")))


def flag_volume(flags: DataFrame) -> DataFrame:
    """Companies per firing flag, largest first."""
    return (flags.groupBy("flag_name").agg(F.count("company_number").alias("companies"))
            .orderBy(F.desc("companies"), F.asc("flag_name")))


def director_portfolio(masked: DataFrame) -> DataFrame:
    """Counts summed by alias and label, most insolvencies first."""
    return (masked.groupBy("director", "risk_label")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("total_companies", "insolvent_companies", "dissolved_companies")])
            .orderBy(F.desc("insolvent_companies"), F.asc("director"), F.asc("risk_label")))


def score_band(score: Column) -> Column:
    band = F.when(score <= TOP_BAND[1], F.lit(TOP_BAND[0]))
    for label, upper in reversed(SCORE_BANDS):
        band = F.when(score < upper, F.lit(label)).otherwise(band)
    return band


def watchlist(company_risk_df: DataFrame, tiers: list[str] | None = None,
              k: int | None = None) -> DataFrame:
    """Companies to review by descending score; the number keeps look-alikes apart."""
    df = company_risk_df
    if tiers is not None:
        df = df.where(F.col("risk_tier").isin(*tiers))
    df = df.select("company_number", "company_name", "company_status", "post_town",
                   "sic_description", "risk_score", "risk_tier",
                   score_band(F.col("risk_score")).alias("score_band"))
    df = df.orderBy(F.desc("risk_score"), F.asc("company_number"))
    return df.limit(k) if k is not None else df


def exported_points(company_risk_df: DataFrame) -> Column:
    points = F.lit(0)
    for r in EXPORTED_RULES:
        points = points + F.col(r.export_col) * F.lit(r.weight)
    return points


def score_reconciliation(company_risk_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Companies per gap between score and exported points; the gap is the watched-sector point."""
    gaps = company_risk_df.select(
        "company_number", (F.col("risk_score") - exported_points(company_risk_df)).cast("int").alias("gap"))
    watched = fact.select("company_number", "f_new_watched_sector")
    return (gaps.join(watched, "company_number", "left")
            .groupBy("gap")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count_if(F.coalesce("f_new_watched_sector", F.lit(False))).alias("watched"))
            .orderBy("gap"))


def export_checks(company_risk_df: DataFrame, masked: DataFrame,
                  length: int = ALIAS_LENGTH) -> DataFrame:
    """Release checks in one pass over both exports, tagged and unioned."""
    pattern = rf"^{DIRECTOR_PREFIX}[0-9A-F]{{{length}}}$"
    companies = company_risk_df.select(
        F.lit("company").alias("part"), F.col("is_enriched"), F.col("is_ai_extracted"),
        ((F.col("flag_network_high") == 1) | (F.col("flag_network_medium") == 1)).alias("network"),
        F.lit(None).cast("string").alias("director"), F.lit(None).cast("string").alias("classification"))
    directors = masked.select(
        F.lit("director").alias("part"), F.lit(None).cast("boolean").alias("is_enriched"),
        F.lit(None).cast("boolean").alias("is_ai_extracted"), F.lit(None).cast("boolean").alias("network"),
        "director", "classification")
    both = companies.unionByName(directors)
    is_director = F.col("part") == "director"
    return both.agg(
        F.count_if(is_director & ~F.coalesce(F.col("director").rlike(pattern), F.lit(False))).alias("bad_aliases"),
        F.count_if(F.col("is_enriched")).alias("enriched_companies"),
        F.count_if(F.col("is_ai_extracted")).alias("ai_extracted_companies"),
        F.count_if(is_director & F.coalesce(F.col("classification") != "none", F.lit(False))).alias("flagged_directors"),
        F.count_if(F.col("network")).alias("network_flagged_companies"),
    )


# Registered offices shared by at least this many companies are reported.
MIN_COMPANIES_AT_ADDRESS = 25
FLAGGED_TIERS = ("High", "Medium")


def postcode_concentration(companies: DataFrame, fact: DataFrame,
                           min_companies: int = MIN_COMPANIES_AT_ADDRESS) -> DataFrame:
    """Registered-office postcodes shared by many companies, such as formation agents.

    One row per postcode key holding at least ``min_companies`` companies:
    how many, how many active, their share of the register, and how many sit
    in the High or Medium tier. Counting aggregates partially before the
    shuffle, so one address holding a large part of the register costs no
    more than any other.
    """
    c = companies.where(F.col("postcode_key") != "").select("company_number", "postcode_key", "is_active")
    tiers = fact.select("company_number", F.col("risk_tier").isin(*FLAGGED_TIERS).alias("flagged"))
    per_code = (c.join(tiers, "company_number", "left").groupBy("postcode_key")
                .agg(F.count(F.lit(1)).alias("companies"),
                     F.count_if(F.coalesce("is_active", F.lit(False))).alias("active_companies"),
                     F.count_if(F.coalesce("flagged", F.lit(False))).alias("flagged_companies")))
    # The register total is a scalar subquery, computed once and used as a value.
    total = companies.agg(F.count(F.lit(1))).scalar()
    shared = per_code.where(F.col("companies") >= min_companies)
    return (shared.select("postcode_key", "companies", "active_companies", "flagged_companies",
                          (F.col("companies") / total).alias("share_of_register"))
            .orderBy(F.desc("companies"), F.asc("postcode_key")))


def sector_risk(fact: DataFrame, dim_sic: DataFrame) -> DataFrame:
    """Risk by industry: companies, mean score and tier counts per SIC code."""
    tier = F.col("risk_tier")
    per_code = fact.groupBy("sic_code").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("risk_score").alias("mean_score"),
        F.count_if(tier == "High").alias("high"),
        F.count_if(tier == "Medium").alias("medium"),
        F.count_if(tier == "Low").alias("low"),
    )
    return (per_code.join(dim_sic.select("sic_code", "sic_description"), "sic_code", "left")
            .select("sic_code", "sic_description", "companies", "mean_score", "high", "medium", "low",
                    (F.col("high") / F.col("companies")).alias("share_high"))
            .orderBy(F.desc("companies"), F.asc_nulls_last("sic_code")))


BREAKDOWN = ("sic_code", "post_town", "risk_tier")


def risk_breakdown(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies and mean score by industry, town and tier, with the totals of every level.

    ``level`` names the columns that a row is broken down by, so an unknown town
    is told from all towns together. Companies are counted once for the finest
    level; the totals add up those counts.
    """
    finest = (fact.join(companies.select("company_number", "post_town"), "company_number", "left")
              .groupBy(*BREAKDOWN).agg(F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("points")))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in BREAKDOWN])
    return finest.cube(*BREAKDOWN).agg(
        level.alias("level"), F.sum("n").alias("companies"), (F.sum("points") / F.sum("n")).alias("mean_score"),
    ).select("level", *BREAKDOWN, "companies", "mean_score")
