"""Which risk flags fire together, and how much more often than by chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.operators.scoring import FLAG_COLUMNS


def flag_combinations(fact: DataFrame, flags: tuple[str, ...] = FLAG_COLUMNS) -> DataFrame:
    """Every set of two or more flags that are all true at some company.

    ``companies`` counts those with all flags of the set, ``only_these`` those
    with no other, ``expected`` those to expect if flags fired independently.

    A company's flags become the bits of one number, so all companies are
    counted in a single aggregate with at most one row per combination. Each of
    these few rows then adds to every subset of its bits.
    """
    names = sorted(flags)
    bits = reduce(lambda a, b: a + b, [F.when(F.col(f), F.lit(1 << i)).otherwise(0) for i, f in enumerate(names)])
    exact = fact.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    subsets = F.filter(F.sequence(F.lit(0), F.col("bits")), lambda s: s.bitwiseAND(F.col("bits")) == s)
    sets = exact.select("bits", "n", F.explode(subsets).alias("set")).groupBy("set").agg(
        F.sum("n").alias("companies"), F.sum(F.when(F.col("bits") == F.col("set"), F.col("n")).otherwise(0)).alias("only_these"))
    # The empty set counts all companies and a single bit its flag's. One window holds
    # them all: there are at most two to the power of the number of flags.
    whole = Window.partitionBy(F.lit(0))

    def counted(value: int) -> F.Column:
        return F.max(F.when(F.col("set") == value, F.col("companies"))).over(whole)

    sets = sets.withColumn("total", counted(0)).withColumns({f"n_{f}": counted(1 << i) for i, f in enumerate(names)})
    fires = {f: F.col("set").bitwiseAND(1 << i) != 0 for i, f in enumerate(names)}
    share = reduce(lambda a, b: a * b, [F.when(fires[f], F.col(f"n_{f}") / F.col("total")).otherwise(1.0) for f in names])
    return sets.where(F.bit_count("set") > 1).select(
        F.concat_ws(",", *[F.when(fires[f], F.lit(f)) for f in names]).alias("flags"),
        "companies", "only_these", (F.col("total") * share).alias("expected"))
