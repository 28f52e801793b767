"""Calibration of the network rule on the current sample's directors.

Every result here is a few rows aggregated from one shared profile. Several
counts over different row sets are taken in a single aggregate over a tagged
union, so no result needs a cartesian join of one-row tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.operators.network import HIGH_THRESHOLD, MEDIUM_THRESHOLD, officer_counts
from regwatch.operators.silver import active_human_officers

ADVERSE_THRESHOLD = 3
RATIO_THRESHOLD = (1, 2)  # adverse / total of at least 1/2
ISOLATION_THRESHOLD = 3


def sample_directors(officers: DataFrame) -> DataFrame:
    """Distinct current active human directors of the enriched companies."""
    return (active_human_officers(officers).where(F.col("officer_id").isNotNull())
            .select("officer_id").distinct())


def calibration_profile(officers: DataFrame, appointments: DataFrame) -> DataFrame:
    """Network counts, adverse companies included, for sample directors with a history."""
    edges = appointments.join(sample_directors(officers), "officer_id", "left_semi")
    return officer_counts(edges).select(
        "officer_id", "total_companies", "insolvent_companies", "dissolved_companies",
        "adverse_companies")


def calibration_sanity(officers: DataFrame, appointments: DataFrame, profile: DataFrame,
                       network: DataFrame) -> DataFrame:
    """Four counts that expose stale or missing histories; all 0 on empty inputs."""
    tagged = (sample_directors(officers).select(F.lit("sample").alias("k"), "officer_id")
              .unionByName(appointments.select(F.lit("history").alias("k"), "officer_id").distinct())
              .unionByName(profile.select(F.lit("assessed").alias("k"), "officer_id"))
              .unionByName(network.select(F.lit("company").alias("k"),
                                          F.col("company_number").alias("officer_id"))))
    k = F.col("k")
    return tagged.agg(
        F.count_if(k == "sample").alias("sample_active_directors"),
        F.count_if(k == "history").alias("directors_in_appt_history"),
        F.count_if(k == "assessed").alias("assessed_directors"),
        F.count_if(k == "company").alias("assessable_companies"),
    )


def tenths_half_up(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """numerator / denominator rounded half up to one decimal, in integer arithmetic.

    ``scale`` multiplies the ratio first (100 for a percentage). NULL when the
    denominator is 0.
    """
    a = numerator.cast("bigint") * F.lit(20 * scale) + denominator.cast("bigint")
    b = denominator.cast("bigint") * F.lit(2)
    tenths = (a - F.pmod(a, b)) / b
    return F.when(denominator != 0, tenths / F.lit(10.0))


def director_variants(profile: DataFrame) -> DataFrame:
    """Directors flagged by each candidate network rule, on one base."""
    adverse, total, insolvent = (F.col(c) for c in ("adverse_companies", "total_companies",
                                                   "insolvent_companies"))
    num, den = RATIO_THRESHOLD
    one = profile.agg(
        F.count(F.lit(1)).alias("base"),
        F.count_if(adverse >= ADVERSE_THRESHOLD).alias("v1"),
        F.count_if((adverse >= ADVERSE_THRESHOLD) & (total > 0)
                   & (adverse * den >= total * num)).alias("v2"),
        F.count_if(insolvent >= ISOLATION_THRESHOLD).alias("isolation"),
        F.count_if(insolvent >= MEDIUM_THRESHOLD).alias("v3"),
        F.count_if(insolvent >= HIGH_THRESHOLD).alias("v3_high"),
        F.count_if(insolvent.between(MEDIUM_THRESHOLD, HIGH_THRESHOLD - 1)).alias("v3_medium"),
    )
    none_long = F.lit(None).cast("bigint")
    none_double = F.lit(None).cast("double")

    def row(rule: str, high: Column, medium: Column, pct: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("flagged"), high.alias("high"),
                        medium.alias("medium"), F.col("base").alias("base"), pct.alias("pct"))

    rows = F.array(
        row("v1", none_long, none_long, tenths_half_up(F.col("v1"), F.col("base"), 100)),
        row("v2", none_long, none_long, none_double),
        row("isolation", none_long, none_long, none_double),
        row("v3", F.col("v3_high"), F.col("v3_medium"), none_double),
    )
    return one.select(F.inline(rows))


def company_variants(officers: DataFrame, profile: DataFrame) -> DataFrame:
    """Companies flagged by the naive and the final rule; high outranks medium."""
    links = active_human_officers(officers).select("company_number", "officer_id")
    per_company = (links.join(profile, "officer_id", "inner").groupBy("company_number")
                   .agg(F.bool_or(F.col("adverse_companies") >= ADVERSE_THRESHOLD).alias("v1"),
                        F.max("insolvent_companies").alias("worst")))
    worst = F.col("worst")
    return per_company.agg(
        F.count(F.lit(1)).alias("assessable_companies"),
        F.count_if("v1").alias("v1_flagged"),
        F.count_if(worst >= HIGH_THRESHOLD).alias("v3_high"),
        F.count_if(worst.between(MEDIUM_THRESHOLD, HIGH_THRESHOLD - 1)).alias("v3_medium"),
        F.count_if(worst >= MEDIUM_THRESHOLD).alias("v3_flagged"),
    )


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The distributed top-k runs first; the ranking window sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_linked(profile: DataFrame, k: int = 5) -> DataFrame:
    """The directors linked to the most companies; ids only."""
    return ranked(profile, [F.desc("total_companies"), F.asc("officer_id")], k).select(
        "rank", "officer_id", "total_companies", "insolvent_companies", "dissolved_companies")


def top_inflation(profile: DataFrame, k: int = 5) -> DataFrame:
    """Directors whose record most inflates when dissolutions count as failures."""
    df = profile.where(F.col("insolvent_companies") >= 1).withColumn(
        "adverse_to_insolvent_x", tenths_half_up(F.col("adverse_companies"), F.col("insolvent_companies")))
    return ranked(df, [F.desc("adverse_to_insolvent_x"), F.asc("officer_id")], k).select(
        "rank", "officer_id", "dissolved_companies", "insolvent_companies", "adverse_companies",
        "adverse_to_insolvent_x")


# Coverage classes of an enriched company for the director-network flag, in
# report order: why a company can or cannot be assessed.
COVERAGE_CLASSES = (
    ("assessed", "an active human officer with a stored appointment history"),
    ("no_history", "active human officers with an id, none with a stored history yet"),
    ("no_officer_id", "active human officers, none with an officer id"),
    ("no_active_human", "human officers, all resigned"),
    ("no_human", "officers, none of them a person (corporate or unknown role)"),
    ("no_officers", "no officers on the stored officers page"),
)


def director_coverage(company_live: DataFrame, officers: DataFrame, network: DataFrame) -> DataFrame:
    """How many enriched companies the director-network flag can assess, and why not the rest.

    Each enriched company falls in the first class of ``COVERAGE_CLASSES`` it
    meets; ``assessed`` is the base for any director-derived company rate.
    Officers reduce to one row per company before they meet the company
    table, and the classes are counted in one aggregate.
    """
    human = F.coalesce(F.col("is_corporate") == F.lit(False), F.lit(False))
    active_human = human & F.col("is_active_officer")
    per_company = officers.groupBy("company_number").agg(
        F.count(F.lit(1)).alias("officer_rows"),
        F.count_if(human).alias("human"),
        F.count_if(active_human).alias("active_human"),
        F.count_if(active_human & F.col("officer_id").isNotNull()).alias("with_id"))
    assessed = network.select("company_number", F.lit(True).alias("assessed"))
    companies = (company_live.select("company_number", "officers_truncated")
                 .join(per_company, "company_number", "left")
                 .join(assessed, "company_number", "left"))
    coverage = (F.when(F.col("assessed"), F.lit("assessed"))
                .when(F.col("with_id") > 0, F.lit("no_history"))
                .when(F.col("active_human") > 0, F.lit("no_officer_id"))
                .when(F.col("human") > 0, F.lit("no_active_human"))
                .when(F.col("officer_rows") > 0, F.lit("no_human"))
                .otherwise(F.lit("no_officers")))
    classed = companies.select(coverage.alias("coverage"),
                               F.coalesce("officers_truncated", F.lit(False)).alias("truncated"))
    aggs = [F.count(F.lit(1)).alias("enriched")]
    for name, _ in COVERAGE_CLASSES:
        member = F.col("coverage") == name
        aggs += [F.count_if(member).alias(f"n_{name}"), F.count_if(member & F.col("truncated")).alias(f"t_{name}")]
    one = classed.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(position).alias("position"), F.lit(name).alias("coverage"), F.lit(meaning).alias("meaning"),
        F.col(f"n_{name}").alias("companies"),
        F.try_divide(F.col(f"n_{name}").cast("double"), F.col("enriched").cast("double")).alias("share"),
        F.col(f"t_{name}").alias("truncated_officer_lists"))
        for position, (name, meaning) in enumerate(COVERAGE_CLASSES, start=1)])
    return one.select(F.inline(rows))


def officer_data_quality(officers: DataFrame) -> DataFrame:
    """Shares of officer rows whose data limits the officer-based flags.

    Rows are appointments on the stored officers pages. Corporate and
    unknown roles are shares of all rows; the rest are shares of human rows
    (``repeated_at_company`` of human rows with an id): approximate pre-1992
    dates, no date at all, the pre-1992 marker, no officer id, and one person
    listed more than once at a company. Rows reduce per (company, officer)
    first, so repeats are found without a window, then one aggregate sums them.
    """
    human = F.coalesce(F.col("is_corporate") == F.lit(False), F.lit(False))
    per_pair = officers.select(
        "company_number", "officer_id", human.alias("human"), "is_corporate", "appointed_on",
        "appointed_before", "appointed_effective", "is_pre_1992",
    ).groupBy("company_number", "officer_id", "human").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_corporate")).alias("corporate"),
        F.count_if(F.col("is_corporate").isNull()).alias("unknown_role"),
        F.count_if(F.col("appointed_on").isNull() & F.col("appointed_before").isNotNull()).alias("approximate"),
        F.count_if(F.col("appointed_effective").isNull()).alias("undated"),
        F.count_if(F.col("is_pre_1992")).alias("pre_1992"))
    h = F.col("human")
    has_id = F.col("officer_id").isNotNull()

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    one = per_pair.agg(
        total(F.col("n")).alias("rows"),
        total(F.when(h, F.col("n"))).alias("human_rows"),
        total(F.when(h & has_id, F.col("n"))).alias("human_with_id"),
        total(F.col("corporate")).alias("corporate"),
        total(F.col("unknown_role")).alias("unknown_role"),
        total(F.when(h, F.col("approximate"))).alias("approximate"),
        total(F.when(h, F.col("undated"))).alias("undated"),
        total(F.when(h, F.col("pre_1992"))).alias("pre_1992"),
        total(F.when(h & ~has_id, F.col("n"))).alias("missing_id"),
        total(F.when(h & has_id & (F.col("n") > 1), F.col("n"))).alias("repeated"))
    metrics = [
        ("corporate_officers", "corporate", "rows"),
        ("unknown_role", "unknown_role", "rows"),
        ("approximate_appointment_date", "approximate", "human_rows"),
        ("undated_appointment", "undated", "human_rows"),
        ("pre_1992_marked", "pre_1992", "human_rows"),
        ("missing_officer_id", "missing_id", "human_rows"),
        ("repeated_at_company", "repeated", "human_with_id"),
    ]
    rows = F.array(*[F.struct(
        F.lit(position).alias("position"), F.lit(metric).alias("metric"),
        F.col(part).alias("rows"), F.col(whole).alias("of_rows"),
        F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")).alias("share"))
        for position, (metric, part, whole) in enumerate(metrics, start=1)])
    return one.select(F.inline(rows))
