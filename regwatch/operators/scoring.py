"""Gold scoring: explainable flags per company, a weighted score and a tier.

The rules are data. ``RULES`` drives the flags, the score, the unpivoted
firing-flags table and the wide report's 0/1 columns. Every flag is false when
its inputs are missing; live values win over bulk ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIKE_OFF_STATUS = "active-proposal-to-strike-off"
DORMANT_TYPE = "dormant"
TURNOVER_THRESHOLD = 3
# SIC codes of the sectors watched for newly formed companies.
WATCHED_SIC_CODES = ("64999", "68209", "82990", "96090", "64209")
# Score thresholds of the tiers, highest first; below the last is "None".
TIERS = (("High", 6), ("Medium", 3), ("Low", 1))
NO_TIER = "None"
# Report severity of a flag by its weight.
SEVERITY = {3: "High", 2: "Medium", 1: "Low"}


@dataclass(frozen=True)
class Rule:
    flag: str           # gold column
    weight: int         # points added to the score
    label: str | None   # report label; None when the flag is not exported
    export_col: str | None  # 0/1 column of the wide report


# The twelve scored flags with their weights, report labels and report columns.
RULES = (
    Rule("f_accounts_overdue", 3, "Accounts overdue", "flag_accounts_overdue"),
    Rule("f_conf_stmt_overdue", 2, "Confirmation overdue", "flag_conf_overdue"),
    Rule("f_strike_off", 3, "Strike-off proposed", "flag_strike_off"),
    Rule("f_insolvency_history", 3, "Insolvency history", "flag_insolvency"),
    Rule("f_dormant", 2, "Dormant", "flag_dormant"),
    Rule("f_officer_turnover", 2, "Officer turnover", "flag_officer_turnover"),
    Rule("f_new_watched_sector", 1, None, None),
    Rule("f_network_risk_high", 3, "Network risk (high)", "flag_network_high"),
    Rule("f_network_risk_medium", 2, "Network risk (medium)", "flag_network_medium"),
    Rule("f_going_concern", 3, "Going concern (AI)", "flag_going_concern"),
    Rule("f_auditor_resignation", 3, "Auditor resignation (AI)", "flag_auditor_resignation"),
    Rule("f_related_party", 2, "Related party (AI)", "flag_related_party"),
)
EXPORTED_RULES = tuple(r for r in RULES if r.label is not None)
FLAG_COLUMNS = tuple(r.flag for r in RULES)

SCORE_COLUMNS = (
    ["company_number", "company_name", "company_status", "sic_code", "is_enriched", "is_ai_extracted"]
    + list(FLAG_COLUMNS) + ["risk_score", "risk_tier"]
)


def join_signals(companies: DataFrame, live: DataFrame, turnover: DataFrame,
                 network: DataFrame, extracted: DataFrame) -> DataFrame:
    """Attach the four optional signal tables to every company by number.

    ``is_enriched`` and ``is_ai_extracted`` record whether a live profile and
    an extraction matched. All joins are on one key, so tables that arrive
    partitioned by company number join without another shuffle.
    """
    c = companies.select(
        "company_number", "company_name", "company_status", "sic_code", "incorporation_date",
        F.col("accounts_overdue").alias("bulk_accounts_overdue"),
        F.col("conf_stmt_overdue").alias("bulk_conf_stmt_overdue"))
    l = live.select(
        "company_number", F.lit(True).alias("is_enriched"),
        F.col("accounts_overdue").alias("live_accounts_overdue"),
        F.col("conf_stmt_overdue").alias("live_conf_stmt_overdue"),
        "live_status", "company_type", "has_insolvency_history", "has_been_liquidated",
        "date_of_creation")
    t = turnover.select("company_number", "recent_officer_changes")
    n = network.select("company_number", "network_risk_level")
    a = extracted.select("company_number", F.lit(True).alias("is_ai_extracted"),
                         "going_concern", "auditor_resignation", "related_party")
    df = (c.join(l, "company_number", "left").join(t, "company_number", "left")
          .join(n, "company_number", "left").join(a, "company_number", "left"))
    return (df.withColumn("is_enriched", F.coalesce("is_enriched", F.lit(False)))
            .withColumn("is_ai_extracted", F.coalesce("is_ai_extracted", F.lit(False))))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def risk_flags(joined: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """The twelve never-NULL flags from the joined signals."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    created = F.coalesce("date_of_creation", "incorporation_date")
    level = F.col("network_risk_level")
    flags = {
        "f_accounts_overdue": F.coalesce("live_accounts_overdue", "bulk_accounts_overdue"),
        "f_conf_stmt_overdue": F.coalesce("live_conf_stmt_overdue", "bulk_conf_stmt_overdue"),
        "f_strike_off": F.col("live_status") == STRIKE_OFF_STATUS,
        "f_insolvency_history": F.col("has_insolvency_history") | F.col("has_been_liquidated"),
        "f_dormant": F.col("company_type") == DORMANT_TYPE,
        "f_officer_turnover": F.col("recent_officer_changes") >= TURNOVER_THRESHOLD,
        "f_new_watched_sector": (created >= cutoff) & F.col("sic_code").isin(*WATCHED_SIC_CODES),
        "f_network_risk_high": level == 3,
        "f_network_risk_medium": level == 2,
        "f_going_concern": F.col("going_concern"),
        "f_auditor_resignation": F.col("auditor_resignation"),
        "f_related_party": F.col("related_party"),
    }
    return joined.select(
        "company_number", "company_name", "company_status", "sic_code", "is_enriched",
        "is_ai_extracted", *[_flag(flags[r.flag]).alias(r.flag) for r in RULES])


def risk_score(flags: DataFrame) -> DataFrame:
    """Weighted sum of the flags."""
    score = sum((F.col(r.flag).cast("int") * F.lit(r.weight) for r in RULES), F.lit(0))
    return flags.withColumn("risk_score", score.cast("int"))


def tier_of(score: Column) -> Column:
    expr = F.lit(NO_TIER)
    for name, threshold in reversed(TIERS):
        expr = F.when(score >= threshold, F.lit(name)).otherwise(expr)
    return expr


def risk_tier(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk_tier", tier_of(F.col("risk_score")))


def score_companies(companies: DataFrame, live: DataFrame, turnover: DataFrame,
                    network: DataFrame, extracted: DataFrame, as_of: str) -> DataFrame:
    """The gold risk fact: one scored row per register company."""
    joined = join_signals(companies, live, turnover, network, extracted)
    return risk_tier(risk_score(risk_flags(joined, as_of))).select(*SCORE_COLUMNS)


def risk_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Companies whose score, tier or any flag differs between two risk facts.

    A company on one side only has NULL score and tier on the other, where no flag counts.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        on = F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in FLAG_COLUMNS]))
        return df.select("company_number", F.col("risk_score").alias(f"{name}_score"),
                         F.col("risk_tier").alias(f"{name}_tier"), on.alias(f"{name}_flags"))

    both = side(previous, "previous").join(side(current, "current"), "company_number", "full")
    before, after = (F.coalesce(f"{name}_flags", F.array().cast("array<string>")) for name in ("previous", "current"))
    df = both.select(
        "company_number", "previous_score", "current_score", "previous_tier", "current_tier",
        F.array_sort(F.array_except(after, before)).alias("flags_gained"),
        F.array_sort(F.array_except(before, after)).alias("flags_lost"))
    return df.where(~F.col("previous_score").eqNullSafe(F.col("current_score"))
                    | ~F.col("previous_tier").eqNullSafe(F.col("current_tier"))
                    | (F.size("flags_gained") > 0) | (F.size("flags_lost") > 0))


def flag_evidence(fact: DataFrame, companies: DataFrame, live: DataFrame, turnover: DataFrame,
                  network: DataFrame, extracted: DataFrame) -> DataFrame:
    """One row per company and flag that fires: its points, source, date of knowledge and deciding fact.

    ``network`` is ``network_evidence``: per company and class, the officers
    behind it. Only firing companies are joined with the sources.
    """
    fires = F.greatest(*[F.col(f) for f in FLAG_COLUMNS])
    bulk = companies.select("company_number", F.struct(
        "accounts_next_due", "conf_stmt_next_due", "incorporation_date").alias("c"))
    profile = live.select("company_number", F.struct(
        "accounts_overdue", "conf_stmt_overdue", "accounts_due_on", "conf_stmt_due", "live_status", "company_type",
        "has_insolvency_history", "has_been_liquidated", "date_of_creation", "fetched_at").alias("l"))
    officers = network.groupBy("company_number").agg(*[
        F.max(F.when(F.col("classification") == name, F.struct("known_at", "officer_ids"))).alias(name)
        for name in ("network_risk_high", "network_risk_medium")])
    quotes = extracted.select("company_number", F.struct(extracted.columns).alias("a"))
    df = fact.where(fires).select("company_number", "sic_code", *FLAG_COLUMNS)
    for source in (bulk, profile, turnover.select("company_number", "recent_officer_changes"), officers, quotes):
        df = df.join(source, "company_number", "left")

    def text(*parts) -> Column:
        """The parts that are known, separated by spaces."""
        return F.concat_ws(" ", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])

    def overdue(live_flag: str, live_due: str, bulk_due: str) -> tuple[Column, Column]:
        known = F.col(live_flag).isNotNull()
        due = F.when(known, F.col(live_due)).otherwise(F.col(bulk_due))
        return F.when(known, F.lit("live")).otherwise(F.lit("bulk")), text("overdue; due", F.coalesce(due.cast("string"), F.lit("date not stated")))

    created = F.when(F.col("l.date_of_creation").isNotNull(), F.lit("live")).otherwise(F.lit("bulk"))
    insolvency = text(F.when(F.col("l.has_insolvency_history"), F.lit("insolvency history")),
                      F.when(F.col("l.has_been_liquidated"), F.lit("has been liquidated")))

    def quoted(column: str) -> Column:
        return F.coalesce(F.nullif(F.trim(F.col(f"a.{column}")), F.lit("")), F.lit("no quote given"))

    decided = {
        "f_accounts_overdue": overdue("l.accounts_overdue", "l.accounts_due_on", "c.accounts_next_due"),
        "f_conf_stmt_overdue": overdue("l.conf_stmt_overdue", "l.conf_stmt_due", "c.conf_stmt_next_due"),
        "f_strike_off": (F.lit("live"), text("status", F.col("l.live_status"))),
        "f_insolvency_history": (F.lit("live"), insolvency),
        "f_dormant": (F.lit("live"), text("company type", F.col("l.company_type"))),
        "f_officer_turnover": (F.lit("officers"), text(F.col("recent_officer_changes"), "officer changes in a year")),
        "f_new_watched_sector": (created, text(
            "formed", F.coalesce("l.date_of_creation", "c.incorporation_date"), "in sector", F.col("sic_code"))),
        "f_network_risk_high": (F.lit("appointments"), text("officers", F.array_join("network_risk_high.officer_ids", " "))),
        "f_network_risk_medium": (F.lit("appointments"), text("officers", F.array_join("network_risk_medium.officer_ids", " "))),
        "f_going_concern": (F.lit("accounts"), quoted("going_concern_ev")),
        "f_auditor_resignation": (F.lit("accounts"), quoted("auditor_resign_ev")),
        "f_related_party": (F.lit("accounts"), quoted("related_party_ev")),
    }
    rows = []
    for rule in RULES:
        source, detail = decided[rule.flag]
        known_at = (F.when(source.isin("live", "officers"), F.col("l.fetched_at"))
                    .when(source == "accounts", F.col("a.extracted_at")))
        if rule.flag.startswith("f_network_risk_"):
            known_at = F.col(f"{rule.flag.removeprefix('f_')}.known_at")
        rows.append(F.when(F.col(rule.flag), F.struct(
            F.lit(rule.flag).alias("flag"), F.lit(rule.weight).alias("points"), source.alias("source"),
            known_at.alias("known_at"), detail.alias("detail"))))
    return df.select("company_number", F.inline(F.array_compact(F.array(*rows))))
