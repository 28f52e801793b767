"""Whether the quotes that a model gives as evidence stand in the company's accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.functions.text import STRIP, WHITE_SPACE
from regwatch.operators.extraction import EVIDENCE_COLUMNS, FLAGS

# A quote may leave words out; what stands between the gaps must be found in order.
GAP = r"\.\.\.|…"


def _plain(text: Column) -> Column:
    """Lower case, with each run of white space as one space."""
    return F.lower(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def quote_parts(quote: Column) -> Column:
    """The parts of a quote between its gaps, stripped, without empty ones."""
    parts = F.transform(F.split(F.coalesce(quote, F.lit("")), GAP),
                        lambda p: _plain(F.regexp_replace(p, STRIP, "")))
    return F.filter(parts, lambda p: p != "")


def stands_in(parts: Column, text: Column) -> Column:
    """Whether all parts occur in ``text`` in order and without overlap.

    Each part is looked for from where the one before it ended; the first
    place found leaves most room for the rest.
    """
    def find(start: Column, part: Column) -> Column:
        at = F.position(part, text, start)
        return F.when((start > 0) & (at > 0), at + F.length(part)).otherwise(0)

    return (F.size(parts) > 0) & (F.aggregate(parts, F.lit(1), find) > 0)


def ground_quotes(extracted: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per company and flag that is true: does its quote stand in one of the company's texts?

    ``grounded`` is NULL for a company without a readable text. A company's
    quotes travel together, so each text is searched where it is joined.
    """
    raised = extracted.where(F.greatest(*[F.coalesce(f, F.lit(False)) for f in FLAGS]))
    quotes = raised.select("company_number", *[quote_parts(F.col(EVIDENCE_COLUMNS[f])).alias(f) for f in FLAGS])
    readable = texts.where(F.col("text") != "").select("company_number", _plain(F.col("text")).alias("text"))
    found = (readable.join(quotes, "company_number")
             .select("company_number", *[stands_in(F.col(f), F.col("text")).alias(f) for f in FLAGS])
             .groupBy("company_number").agg(*[F.bool_or(f).alias(f"{f}_found") for f in FLAGS]))
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(EVIDENCE_COLUMNS[f]).alias("evidence"),
                              F.col(f"{f}_found").alias("grounded"), F.col(f).alias("raised")) for f in FLAGS])
    return (raised.join(found, "company_number", "left").select("company_number", F.inline(rows))
            .where("raised").drop("raised"))


def invented_share(checked: DataFrame, most: float) -> DataFrame:
    """Of the quotes that could be checked, how many stand in no text, and whether that is few enough."""
    counts = checked.agg(F.count("grounded").alias("checked"), F.count_if(~F.col("grounded")).alias("invented"))
    share = F.try_divide("invented", "checked")
    return counts.select("*", share.alias("share"), F.coalesce(share <= most, F.lit(True)).alias("acceptable"))
