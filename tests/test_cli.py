"""The command-line entry runs plans by name and writes their results."""

from __future__ import annotations

import json
import glob

import pytest

from rowwatch import cli
from tests.conftest import data_dir


def test_lists_every_plan(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"daily_audit", "monthly_audit", "integrity_violations", "zone_count_export"} <= set(names)
    assert len(names) >= 70


def test_monthly_audit_to_json(spark, scratch):
    out = f"{scratch}/monthly.json"
    assert cli.main(["monthly", f"{data_dir()}/sf0.001", "--as-of", "1566324000", "--out", out], spark) == 0
    rows = [json.loads(line) for p in glob.glob(f"{out}/part-*") for line in open(p)]
    assert len(rows) == 1 and rows[0]["month"] == "2019-08-01"


def test_run_by_name_to_parquet(spark, scratch):
    out = f"{scratch}/zones"
    assert cli.main(["run", "sets_per_zone", f"{data_dir()}/sf0.001", "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir()}/sf0.001/rrset.parquet").select(
        "zone_id").distinct().count()


def test_unknown_plan_and_bad_option(spark):
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_plan", f"{data_dir()}/sf0.001"], spark)
    with pytest.raises(SystemExit):
        cli.main(["run", "sets_per_zone", f"{data_dir()}/sf0.001", "--as-of", "1"], spark)
