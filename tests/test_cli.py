"""The command-line runner lists every job and runs one into a new folder."""

from __future__ import annotations

import os

from tonnage import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("county_summary", "refresh_all", "validation_run", "county_share_totals"):
        assert name in out


def test_runs_a_job_into_a_new_folder(spark, data_root, scratch):
    target = f"{scratch}/out"
    assert cli.main(["recovery_rate", f"{data_root}/sf0.001", "--output", target]) == 0
    assert os.path.exists(f"{target}/_SUCCESS")
    assert spark.read.parquet(target).columns == ["data_year", "annual_recycling_uncontaminated_rate"]
