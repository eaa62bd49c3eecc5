"""Exports are one CSV file once their parts are joined, and are read back as they are."""

import csv
import io
from pathlib import Path

import pytest

from stockwise.plans import jobs


def _joined(folder):
    return "".join(p.read_bytes().decode() for p in sorted(Path(folder).glob("*.csv")))


def test_reconciliation_finds_a_changed_file(spark, scratch, sf0001):
    jobs.dashboard_export(spark, sf0001)
    before = {r.check_name: r.value for r in jobs.export_reconciliation(spark, sf0001).collect()}
    part = sorted(Path(jobs.export_dir(spark, sf0001), "dashboard_kpi_summary.csv").glob("part-*.csv"))[0]
    part.write_text("".join(part.read_text().splitlines(keepends=True)[1:]))
    part.with_name(f".{part.name}.crc").unlink()
    after = {r.check_name: r.value for r in jobs.export_reconciliation(spark, sf0001).collect()}
    assert after == before | {"kpi_rows": before["kpi_rows"] - 1}
