"""Evaluation jobs: sampling bias, accuracy of extraction and of generated queries, cost, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.operators import answers, extraction, quality, worklists
from regwatch.plans.common import pipeline
from regwatch.sources.raw import RawTables

GOLD = ("company_enrichment", "fact_risk_flag")


def sampling_bias_check(spark: SparkSession, root: str, n: int = worklists.SAMPLE_SIZE) -> DataFrame:
    p = pipeline(spark, root, "sampling-bias-check", store=GOLD)
    return quality.sampling_bias_check(p.fact, worklists.hash_sample(p.raw.register_rows, n=n))


def extraction_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "extraction-coverage", store=GOLD + ("ai_extracted_flags",))
    return quality.extraction_coverage(p.fact, p.extracted, p.latest_accounts, p.accounts_pdfs,
                                       p.dim_company)


def extraction_metrics(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root, "extraction-metrics")
    return quality.extraction_metrics(p.extracted, p.raw.extraction_labels)


def cost_summary(spark: SparkSession, root: str, in_rate: str = quality.IN_RATE,
                 out_rate: str = quality.OUT_RATE) -> DataFrame:
    return quality.cost_summary(RawTables(spark, root).model_calls, in_rate, out_rate)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated identifying values in the landing tables."""
    raw = RawTables(spark, root)
    return quality.key_violations({
        "register_rows": worklists.bulk_lines(raw.register_rows).select("companynumber"),
        "sample_targets": raw.sample_targets.select(F.trim("company_number").alias("company_number")),
        "model_calls": raw.model_calls.select(F.col("call_id").cast("string").alias("call_id")),
        "extraction_labels": raw.extraction_labels.select("company_number"),
    })


def compare_results(spark: SparkSession, root: str) -> DataFrame:
    """How often generated queries return what their reference queries return, against the release gate."""
    raw = RawTables(spark, root)
    return answers.judge_answers(raw.sql_runs, raw.sql_result_rows)


def reader_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the offline rules reader agrees with the model, judged as sets.

    For each flag and for the accounts kind, the companies the model reports
    (the reference) are compared with those the rules reader reports over the
    same companies' stored documents (the generated result).
    """
    p = pipeline(spark, root, "reader-agreement", store=("ai_extracted_flags",))
    docs = extraction.readable_documents(p.accounts_documents, p.accounts_pdfs)
    # Written once: every pair below reads the same reading of the documents.
    rules = p.warehouse.write("rules_flags", extraction.extract_with_rules(docs))
    model = p.extracted
    both = model.select("company_number").join(rules.select("company_number"), "company_number", "left_semi")
    rules = rules.join(both, "company_number", "left_semi")
    model = model.join(both, "company_number", "left_semi")
    pairs = {}
    for flag in extraction.FLAGS:
        pairs[flag] = (rules.where(F.col(flag)).select("company_number"),
                       model.where(F.col(flag)).select("company_number"))
    pairs["accounts_kind"] = (rules.select("company_number", "accounts_kind"),
                              model.select("company_number", "accounts_kind"))
    return quality.compare_sets(pairs)


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the bulk register and the live profiles agree on each shared fact."""
    p = pipeline(spark, root, "source-agreement")
    return quality.source_agreement(p.companies, p.company_live)
