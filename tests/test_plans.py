"""Plan checks: the scoring plan stays in the JVM, prunes its scans and never
builds a cartesian product or a single-partition exchange."""

from __future__ import annotations

import os
import re

import pytest

from regwatch.operators import calibration, quality, reports
from regwatch.plans.pipeline import Pipeline

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Pipeline(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("layer", ["fact", "directors", "network", "extracted", "officer_histories",
                                   "accounts_documents", "latest_accounts"])
def test_layers_run_without_python_or_cartesian_products(layers, capsys, layer):
    text = plan_text(getattr(layers, layer), capsys)
    for node in PYTHON_NODES + CARTESIAN_NODES:
        assert node not in text, node
    assert "SinglePartition" not in text


def test_report_plans_have_no_cartesian_products(layers, capsys):
    risk = reports.company_risk(layers.fact, layers.dim_company, layers.dim_sic)
    for df in (reports.kpis(risk), reports.export_checks(risk, reports.mask_directors(layers.directors, "s")),
               reports.flags_long(layers.fact)):
        text = plan_text(df, capsys)
        for node in CARTESIAN_NODES + PYTHON_NODES:
            assert node not in text, node


def test_register_scan_reads_only_the_columns_it_uses(layers, capsys):
    text = plan_text(layers.companies, capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert "uri" not in columns and "companycategory" not in columns
    assert {"companynumber", "source_file", "companyname"} <= columns


def test_latest_accounts_needs_no_shuffle_of_its_own(layers, capsys):
    # Enrichment is aggregated by company once; choosing the filing is per row,
    # and each payload is parsed once.
    text = plan_text(layers.latest_accounts, capsys, "simple")
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("from_json(") == 1


def test_replies_are_parsed_once(layers, capsys):
    text = plan_text(layers.extracted, capsys, "simple")
    assert text.count("try_parse_json(") + text.count("parse_json(") <= 2


def test_coverage_and_quality_reports_stay_in_the_jvm_without_cartesian_products(layers, capsys):
    for df in (calibration.director_coverage(layers.company_live, layers.officers, layers.network),
               calibration.officer_data_quality(layers.officers),
               quality.source_agreement(layers.companies, layers.company_live)):
        text = plan_text(df, capsys)
        for node in PYTHON_NODES + CARTESIAN_NODES:
            assert node not in text, node


def test_the_page_walk_shuffles_pages_by_page_not_by_officer(layers, capsys):
    # Raw pages are exchanged by (officer, start) only; the one per-officer
    # exchange carries the walk's page numbers, not the page bodies.
    text = plan_text(layers.walked_pages, capsys)
    assert "RepartitionByExpression" not in text
    blocks = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: (hashpartitioning\([^)]*\))",
                        text)
    by_officer = [cols for cols, part in blocks if re.fullmatch(r"hashpartitioning\(officer_id#\d+, \d+\)", part)]
    assert len(by_officer) == 1
    assert "body" not in by_officer[0]
