"""What a company's latest accounts say that its earlier ones did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.functions.text import STRIP, WHITE_SPACE

#: White space after a full stop, exclamation or question mark ends a statement.
STATEMENT_END = rf"(?<=[.!?]){WHITE_SPACE}+"
#: Digits with single commas or points between them.
NUMBER = r"[0-9]+(?:[.,][0-9]+)*"


def same_statement(statement: Column) -> Column:
    """What equal statements have in common: neither case, nor numbers, nor the kind of white space count."""
    spaced = F.regexp_replace(F.regexp_replace(statement, STRIP, ""), f"{WHITE_SPACE}+", " ")
    return F.lower(F.regexp_replace(spaced, NUMBER, "0"))


def statements(texts: DataFrame) -> DataFrame:
    """(company_number, same, statement): each company's distinct statements, the least spelling of each."""
    return (texts.select("company_number", F.explode(F.split("text", STATEMENT_END)).alias("statement"))
            .where("statement != ''")
            .groupBy("company_number", same_statement(F.col("statement")).alias("same"))
            .agg(F.min("statement").alias("statement")))


def new_statements(latest: DataFrame, earlier: DataFrame) -> DataFrame:
    """Statements in a company's latest texts that none of its earlier texts holds.

    Both inputs have company_number and text. Companies without an earlier text
    give no row, since all they say would be new, but they count among the
    ``companies`` whose latest texts hold the statement.
    """
    said = statements(latest.where(F.col("text").isNotNull()))
    earlier = earlier.where(F.col("text").isNotNull())
    spread = said.groupBy("same").agg(F.count(F.lit(1)).alias("companies"))
    fresh = (said.join(earlier.select("company_number"), "company_number", "left_semi")
             .join(statements(earlier).select("company_number", "same"), ["company_number", "same"], "left_anti"))
    return fresh.join(spread, "same").select("company_number", "statement", "companies")
