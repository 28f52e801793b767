"""Quality and evaluation jobs: sampling bias, coverage, extraction accuracy,
model cost, key checks and comparison of two readings.

Each aggregates first and reshapes the few resulting rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.operators.extraction import FLAGS
from regwatch.operators.scoring import FLAG_COLUMNS

RECALL_GATE = 0.85
PRECISION_GATE = 0.70
ACCURACY_GATE = 0.90
# Pounds per input and output token.
IN_RATE = "0.0000008"
OUT_RATE = "0.000004"
# Narrow enough that products and sums keep all ten decimals.
TOKEN_TYPE, RATE_TYPE, COST_TYPE = "decimal(13,0)", "decimal(12,10)", "decimal(24,10)"


def cohort_rates(fact: DataFrame) -> DataFrame:
    """Each flag's rate and standard error, enriched against bulk-only companies."""
    per = fact.groupBy("is_enriched").agg(
        F.count(F.lit(1)).alias("companies"),
        *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("flagged")) for f in FLAG_COLUMNS])
    long = per.select("is_enriched", "companies", F.inline(rows))
    rate = F.col("flagged") / F.col("companies")
    return long.select(
        "flag", "is_enriched", "companies", "flagged", rate.alias("rate"),
        F.sqrt(rate * (F.lit(1.0) - rate) / F.col("companies")).alias("std_error"))


def sampling_bias_check(fact: DataFrame, sample: DataFrame) -> DataFrame:
    """Accounts-overdue rate of the enriched, bulk-only, hash-sample and whole cohorts."""
    members = sample.select("company_number", F.lit(True).alias("in_sample"))
    marked = fact.join(members, "company_number", "left")
    overdue = F.col("f_accounts_overdue")
    cohorts = {
        "enriched": F.col("is_enriched"),
        "bulk_only": ~F.col("is_enriched"),
        "hash_sample": F.coalesce("in_sample", F.lit(False)),
        "register": F.lit(True),
    }
    aggs = []
    for name, member in cohorts.items():
        aggs += [F.count_if(member).alias(f"n_{name}"), F.count_if(member & overdue).alias(f"o_{name}")]
    one = marked.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(name).alias("cohort"), F.col(f"n_{name}").alias("companies"),
        F.col(f"o_{name}").alias("overdue"),
        F.try_divide(F.col(f"o_{name}").cast("double"), F.col(f"n_{name}").cast("double")).alias("rate"))
        for name in cohorts])
    return one.select(F.inline(rows))


def extraction_coverage(fact: DataFrame, extracted: DataFrame, latest: DataFrame,
                        pdfs: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Coverage of the enriched sample by reason and incorporation year."""
    base = fact.where("is_enriched").select("company_number")
    e = extracted.select("company_number", F.lit(True).alias("extracted"),
                         "going_concern", "auditor_resignation", "related_party")
    l_ = latest.select("company_number", F.lit(True).alias("has_latest"))
    p = pdfs.select("company_number", F.lit(True).alias("has_pdf"))
    d = dim_company.select("company_number", F.year("date_of_creation").alias("incorporation_year"))
    df = (base.join(e, "company_number", "left").join(l_, "company_number", "left")
          .join(p, "company_number", "left").join(d, "company_number", "left"))
    reason = (F.when(F.col("extracted"), F.lit("extracted"))
              .when(F.col("has_latest").isNull(), F.lit("no_accounts_document"))
              .when(F.col("has_pdf").isNull(), F.lit("no_readable_pdf"))
              .otherwise(F.lit("not_extracted")))
    return (df.withColumn("reason", reason)
            .groupBy("reason", F.col("incorporation_year").cast("int").alias("incorporation_year"))
            .agg(F.count(F.lit(1)).alias("companies"),
                 *[F.count_if(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in FLAGS]))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def extraction_metrics(extracted: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision, recall and F1 per flag and micro-averaged, with the release gates.

    Every label row is a case; a company without an extraction predicts false.
    """
    pred = extracted.select("company_number", *[F.col(f).alias(f"p_{f}") for f in FLAGS])
    cases = labels.join(pred, "company_number", "left")
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"{f}_true").alias("truth"),
                              F.coalesce(F.col(f"p_{f}"), F.lit(False)).alias("pred"))
                     for f in FLAGS])
    long = cases.select(F.inline(rows)).where(F.col("truth").isNotNull())
    t, p = F.col("truth"), F.col("pred")
    per_flag = long.groupBy("flag").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(t & p).alias("tp"),
        F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"))
    names = F.array(*[F.lit(f) for f in FLAGS])
    every_flag = per_flag.sparkSession.range(1).select(F.explode(names).alias("flag"))
    per_flag = every_flag.join(per_flag, "flag", "left").na.fill(0, ["cases", "tp", "fp", "fn"])
    micro = per_flag.agg(F.lit("micro").alias("flag"),
                         *[F.sum(c).cast("bigint").alias(c) for c in ("cases", "tp", "fp", "fn")])
    both = per_flag.unionByName(micro)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = both.withColumn("precision", precision).withColumn("recall", recall)
    pr_sum = F.col("precision") + F.col("recall")
    f1 = F.when(pr_sum == 0, F.lit(0.0)).otherwise(2 * F.col("precision") * F.col("recall") / pr_sum)
    return out.withColumn("f1", f1).select(
        "flag", "cases", "tp", "fp", "fn", "precision", "recall", "f1",
        ((F.col("recall") >= RECALL_GATE) & (F.col("precision") >= PRECISION_GATE)).alias("passes"))


def cost_summary(calls: DataFrame, in_rate: str = IN_RATE, out_rate: str = OUT_RATE) -> DataFrame:
    """Cost per call type and overall: mean, 95th percentile, total and count.

    Repeated log lines of one call count once. Costs are exact decimals. The
    95th percentile is the cost at zero-based index min(floor(0.95 n), n - 1)
    of the sorted costs, found with a running count over each group's cost
    histogram, so only distinct costs are ranked.
    """
    unique = calls.dropDuplicates(["call_id"])
    cost = (F.col("in_tokens").cast(TOKEN_TYPE) * F.lit(in_rate).cast(RATE_TYPE)
            + F.coalesce(F.col("out_tokens"), F.lit(0)).cast(TOKEN_TYPE) * F.lit(out_rate).cast(RATE_TYPE))
    by_type = (unique.select("query_type", cost.cast(COST_TYPE).alias("cost"))
               .groupBy("query_type", "cost").agg(F.count(F.lit(1)).alias("k")))
    overall = by_type.groupBy("cost").agg(F.sum("k").alias("k")).select(F.lit("all").alias("query_type"), "cost", "k")
    hist = by_type.unionByName(overall)
    w = Window.partitionBy("query_type").orderBy("cost").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("upto", F.sum("k").over(w))
    totals = hist.groupBy("query_type").agg(F.sum("k").alias("n"), F.sum(F.col("cost") * F.col("k").cast(TOKEN_TYPE)).alias("total"))
    hist = hist.join(totals, "query_type")
    index = F.floor(F.col("n") * F.lit(0.95).cast("decimal(3,2)")).cast("bigint")
    p95 = (hist.where(F.col("upto") > index)
           .groupBy("query_type").agg(F.min("cost").alias("p95")))
    out = totals.join(p95, "query_type")
    # Mean rounded half up at 5 decimals in integer arithmetic on the 10-decimal total.
    units = (F.col("total") * F.lit(10 ** 10)).cast("decimal(38,0)")
    scaled = F.col("n").cast("decimal(38,0)") * F.lit(10 ** 5)
    a = units * 2 + scaled
    b = scaled * 2
    mean_units = (a - F.pmod(a, b)) / b
    return out.select(
        "query_type", F.col("n").cast("bigint").alias("n"),
        (mean_units.cast("decimal(38,0)") / F.lit(10 ** 5)).cast("double").alias("mean_gbp"),
        F.round("p95", 5).cast("double").alias("p95_gbp"),
        F.round("total", 4).cast("double").alias("total_gbp"),
    ).orderBy("query_type")


def key_violations(keyed: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated key values per table; ``keyed`` maps a table name to a one-column key frame."""
    parts = []
    for name, df in keyed.items():
        key = df.columns[0]
        counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_sets(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare pairs of results as sets.

    A pair matches when both sides hold the same distinct rows, whatever the
    order or repetition. Both sides are tagged and grouped by every column in
    one aggregation, which counts rows found on one side only. One row per
    pair, plus ``accuracy``: the share of pairs that match, against the gate.
    """
    rows = []
    for name, (got, want) in pairs.items():
        cols = got.columns
        tagged = (got.select(*cols, F.lit(True).alias("_got"), F.lit(False).alias("_want"))
                  .unionByName(want.select(*cols, F.lit(False).alias("_got"), F.lit(True).alias("_want"))))
        distinct = tagged.groupBy(*cols).agg(F.bool_or("_got").alias("g"), F.bool_or("_want").alias("w"))
        g, w = F.col("g"), F.col("w")
        rows.append(distinct.agg(
            F.lit(name).alias("pair"), F.count_if(g).alias("got_rows"), F.count_if(w).alias("want_rows"),
            F.count_if(g & ~w).alias("extra"), F.count_if(w & ~g).alias("missing")))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    out = out.withColumn("match", (F.col("extra") == 0) & (F.col("missing") == 0))
    share = F.avg(F.col("match").cast("double"))
    summary = out.agg(F.lit("accuracy").alias("pair"),
                      *[F.sum(c).cast("bigint").alias(c) for c in ("got_rows", "want_rows", "extra", "missing")],
                      (share >= ACCURACY_GATE).alias("match"), share.alias("accuracy"))
    return out.withColumn("accuracy", F.col("match").cast("double")).unionByName(summary)


# Facts held by both the bulk register and the live profile, in report order.
# The live source wins where both are present; disagreement measures how far
# the monthly snapshot lags behind.
SOURCE_FIELDS = ("active", "accounts_overdue", "conf_stmt_overdue", "accounts_due_date",
                 "conf_stmt_due_date", "incorporation_date", "company_name")


def source_agreement(companies: DataFrame, company_live: DataFrame) -> DataFrame:
    """Per shared fact, how often the bulk register and the live profile agree.

    Companies on the register with a live profile are compared; a field is
    compared where both sources hold a value. Names compare without case and
    surrounding spaces. Both inputs are one row per company, so the join meets
    one row from each side per key, and one aggregate counts every field.
    """
    bulk = companies.select(
        "company_number",
        F.when(F.col("company_status").isNotNull(), F.col("company_status") == "Active").alias("b_active"),
        F.col("accounts_overdue").alias("b_accounts_overdue"),
        F.col("conf_stmt_overdue").alias("b_conf_stmt_overdue"),
        F.col("accounts_next_due").alias("b_accounts_due_date"),
        F.col("conf_stmt_next_due").alias("b_conf_stmt_due_date"),
        F.col("incorporation_date").alias("b_incorporation_date"),
        F.upper("company_name").alias("b_company_name"))
    live = company_live.select(
        "company_number",
        (F.col("live_status") == "active").alias("l_active"),
        F.col("accounts_overdue").alias("l_accounts_overdue"),
        F.col("conf_stmt_overdue").alias("l_conf_stmt_overdue"),
        F.col("accounts_due_on").alias("l_accounts_due_date"),
        F.col("conf_stmt_due").alias("l_conf_stmt_due_date"),
        F.col("date_of_creation").alias("l_incorporation_date"),
        F.upper(F.btrim(F.col("company_name"), F.lit(" "))).alias("l_company_name"))
    both = bulk.join(live, "company_number", "inner")
    aggs = []
    for field in SOURCE_FIELDS:
        b, l = F.col(f"b_{field}"), F.col(f"l_{field}")
        compared = b.isNotNull() & l.isNotNull()
        aggs += [F.count_if(compared).alias(f"c_{field}"), F.count_if(compared & (b == l)).alias(f"a_{field}")]
    one = both.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(position).alias("position"), F.lit(field).alias("field"),
        F.col(f"c_{field}").alias("compared"), F.col(f"a_{field}").alias("agree"),
        (F.col(f"c_{field}") - F.col(f"a_{field}")).alias("disagree"),
        F.try_divide((F.col(f"c_{field}") - F.col(f"a_{field}")).cast("double"),
                     F.col(f"c_{field}").cast("double")).alias("disagree_share"))
        for position, field in enumerate(SOURCE_FIELDS, start=1)])
    return one.select(F.inline(rows))
