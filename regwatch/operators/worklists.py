"""Worklists for the outside fetcher, and the enrichment sample itself.

A worklist names work not yet done: anti-joins against what is stored make a
second run find nothing pending. None is capped; the fetcher paces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.operators.silver import active_human_officers, bulk_lines

SAMPLE_SEED = "sample-seed-v1"
SAMPLE_SIZE = 300


def sample_numbers(sample_targets: DataFrame) -> DataFrame:
    """Distinct sample company numbers with surrounding spaces removed."""
    return sample_targets.select(F.trim("company_number").alias("company_number")).distinct()


def register_numbers(register: DataFrame) -> DataFrame:
    """Distinct company numbers on bulk register lines, exactly as stored."""
    return bulk_lines(register).select(F.col("companynumber").alias("company_number")).distinct()


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("filing_date").desc_nulls_first(), F.asc("company_number"))


def pending_companies(register: DataFrame, sample_targets: DataFrame,
                      enrichment: DataFrame) -> DataFrame:
    """Sampled companies on the register that have no enrichment row yet."""
    return (sample_numbers(sample_targets)
            .join(register_numbers(register), "company_number", "left_semi")
            .join(enrichment.select("company_number"), "company_number", "left_anti")
            .orderBy("company_number"))


def pending_officers(officers: DataFrame, sample_targets: DataFrame,
                     histories: DataFrame) -> DataFrame:
    """Active human officers of sampled companies whose history is not stored yet."""
    kept = (active_human_officers(officers).where(F.col("officer_id").isNotNull())
            .join(sample_numbers(sample_targets), "company_number", "left_semi")
            .join(histories.select("officer_id"), "officer_id", "left_anti"))
    return (kept.groupBy("officer_id").agg(F.min("officer_name").alias("officer_name"))
            .orderBy("officer_id"))


def pending_documents(latest: DataFrame, fetched: DataFrame) -> DataFrame:
    """Latest accounts whose document is not stored yet; failed metadata counts as stored."""
    return newest_first(latest.join(fetched.select("company_number"), "company_number", "left_anti"))


def pending_pdfs(latest: DataFrame, sample_targets: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Latest accounts PDFs of sampled companies not downloaded yet."""
    return newest_first(latest.join(sample_numbers(sample_targets), "company_number", "left_semi")
                        .join(pdfs.select("company_number"), "company_number", "left_anti"))


def hash_sample(register: DataFrame, seed: str = SAMPLE_SEED, n: int = SAMPLE_SIZE) -> DataFrame:
    """A reproducible sample: the ``n`` register numbers with the smallest md5(number + seed).

    Repeated register lines do not change it. The distributed top-n runs
    first; the ranking window sees only ``n`` rows.
    """
    order = [F.asc("digest"), F.asc("company_number")]
    top = (register_numbers(register)
           .withColumn("digest", F.md5(F.concat(F.col("company_number"), F.lit(seed))))
           .orderBy(*order).limit(n))
    return top.select("company_number",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("sample_rank"))


def sample_rotation(sample: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Which companies to fetch, keep or drop when the sample is replaced."""
    new = sample.select("company_number", "sample_rank", F.lit(True).alias("in_sample"))
    enriched = enrichment.select("company_number", F.lit(True).alias("enriched")).distinct()
    df = new.join(enriched, "company_number", "full")
    action = (F.when(F.col("in_sample") & F.col("enriched"), F.lit("keep"))
              .when(F.col("in_sample"), F.lit("fetch"))
              .otherwise(F.lit("drop")))
    return df.select("company_number", action.alias("action"), "sample_rank")


def stale_rows(tables: dict[str, DataFrame], current: DataFrame) -> DataFrame:
    """(table_name, company_number) of stored rows whose company left the sample."""
    keys = current.select("company_number").distinct()
    parts = [df.select(F.lit(name).alias("table_name"), "company_number")
             .join(keys, "company_number", "left_anti").distinct()
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "company_number")


def drop_stale(table: DataFrame, current: DataFrame) -> DataFrame:
    """``table`` without the rows of companies outside the current sample."""
    return table.join(current.select("company_number").distinct(), "company_number", "left_semi")
