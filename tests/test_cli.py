"""Test the command-line interface."""

import pytest

from spendlab.cli import main
from spendlab.jobs import JOBS
from spendlab.sources.tables import RUNS
from tests.support import read_single_csv


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, sample_dir, tmp_path, capsys):
    main(
        ["volume_anomalies", sample_dir, "--out-dir", str(tmp_path), "--sigmas", "-100"]
    )
    assert "is_anomaly" in capsys.readouterr().out
    assert {row[-1] for row in read_single_csv(tmp_path / "volume_anomalies")[1:]} == {
        "1"
    }


def test_parses_json_settings_and_saves_results(spark, sample_dir, tmp_path):
    settings = '{"features": ["total_claims"], "fit_on": "none", "models": {"tree": {"depth": 1}}}'
    main(
        [
            "tree_rules",
            sample_dir,
            "--settings",
            settings,
            "--save",
            f"{tmp_path}/rules",
        ]
    )
    rules = (
        spark.read.parquet(f"{tmp_path}/rules").select("node_id", "feature").collect()
    )
    assert sorted(rules) == [(1, "total_claims"), (2, None), (3, None)]


def test_schema_mismatch_exits_with_clear_error(spark, sample_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["monthly_volume", RUNS.path(sample_dir)])
    assert "column hcpcs_code is missing" in capsys.readouterr().err
