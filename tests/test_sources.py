"""Bulk CSV files and report CSVs, written and read back."""

from __future__ import annotations

import os

import pytest

from regwatch.schemas import COMPANY_RISK
from regwatch.sources.report_csv import export_report, read_report


def test_report_csv_round_trip(spark, tmp_folder):
    cols = [c.split()[0] for c in COMPANY_RISK.split(", ")]
    row = {c: None for c in cols} | {c: 1 for c in cols if c.startswith("flag_")}
    row.update(company_number="00000001", company_name='A "Q", LTD\nline two', company_status="",
               post_town="  PADDED ",
               risk_score=7, risk_tier="High", is_enriched=True, is_ai_extracted=False)
    df = spark.createDataFrame([row], COMPANY_RISK)
    path = os.path.join(tmp_folder, "report")
    export_report(df.coalesce(1), path)
    back = read_report(spark, path, COMPANY_RISK).first()
    assert back.company_name == 'A "Q", LTD\nline two' and back.company_status is None
    assert back.post_town == "  PADDED "
    assert back.risk_score == 7 and back.is_enriched is True and back.flag_dormant == 1


def test_large_report_is_written_in_files_of_bounded_size(spark, tmp_path):
    path = str(tmp_path / "large")
    export_report(spark.range(0, 1_000_001, 1, 1), path)
    back = read_report(spark, path, "id long")
    assert len(back.inputFiles()) == 2
    assert back.selectExpr("count(id)", "count(distinct id)").first()[:] == (1_000_001, 1_000_001)
