"""Quality rules as a ledger of bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bit b is set when rule b fails. A policy is a versioned
set of rules, so applying one, comparing two or asking what a single rule
removes needs only bitwise arithmetic on the stored integer, never the texts.
All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name and the condition under which it fails, over the measurements; the position is the bit.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def removed_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``_m`` of measurements; a null text measures as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    out = docs.withColumn("_w", F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, "[ \\t-\\r]+", -1), lambda w: F.xxhash64(w))))
    # A window is known by the hash of its words' hashes, in order.
    out = out.withColumn("_g", F.when(F.size("_w") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice("_w", F.lit(1), F.greatest(F.size("_w") - WINDOW + 1, F.lit(0))),
                    lambda w, i: F.xxhash64(w, *[F.get("_w", i + k) for k in range(1, WINDOW)]))))
    # Only a text with a repeated window is sorted: equal windows then lie side by side.
    repeats = F.size(F.array_distinct("_g")) < F.size("_g")
    out = out.withColumn("_s", F.when(repeats, F.array_sort(
        F.transform("_g", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))
    found = F.filter("_s", lambda x, i: (x.g == F.get("_s", i + 1).g) | ((i > 0) & (x.g == F.get("_s", F.greatest(i - 1, F.lit(0))).g)))
    starts = F.array_sort(F.transform(found, lambda x: x.i))
    # Each start covers its window's words that the previous one has not covered.
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(x.alias("last"), (a.n + F.least(x - a.last, F.lit(WINDOW))).alias("n")),
        lambda a: a.n)
    # A generator keeps later filters above it; pushed below, they would measure again for each use.
    return out.withColumn("_l", lines).withColumn("_m", F.explode(F.array(F.struct(
        F.size("_w").cast("long").alias("n_words"),
        (F.char_length(body) - removed_chars(body, SPACE)).cast("long").alias("word_chars"),
        removed_chars(body, SYMBOLS).cast("long").alias("n_symbols"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))))).drop("_w", "_g", "_s", "_l")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the measurements and ``failed``, the rules' bits.

    A null, empty or blank text has no words and fails ``too_few_words``.
    Repeated rows are judged alike, an existing ``quality`` column is replaced,
    and an empty table stays empty.
    """
    bits = " + ".join(f"if({rule}, {1 << b}L, 0L)" for b, rule in enumerate(RULES.values()))
    for name in MEASURES:
        bits = bits.replace(name, f"_m.{name}")
    return measured(docs, text).withColumn("quality", F.struct("_m.*", F.expr(bits).alias("failed"))).drop("_m")


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << b for b, name in enumerate(RULES) if name in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("quality.failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those only it rejects.

    The documents are counted by their bits first, so the rest works on at most
    one row for each combination of failures.
    """
    bits = F.col("quality.failed").bitwiseAND(mask(POLICIES[policy]))
    counts = rows.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    return (counts.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.expr("bits & bit") != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this")))
