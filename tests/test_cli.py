import inspect

import pandas as pd
import pytest

from riskloom import cli
from riskloom.models.settings import FULL_TRAINING
from riskloom.plans.evaluation.splits import TRIAL_ROWS
from tests.support.exports import read_export
from tests.support.odd_tables import read_rows
from tests.support.training import FAST_TRAINING_CONFIG


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "data_dir" in capsys.readouterr().out


def test_cli_defaults_to_full_training_unless_overridden(spark, folder, monkeypatch):
    configs = []
    FAST_TRAINING_CONFIG.save(folder)

    def stub_job(spark, data_dir, work_dir, *, training):
        """Record the settings."""
        configs.append(training)
        return spark.range(0)

    monkeypatch.setitem(cli.JOBS, "probe", stub_job)
    for options in (
        [],
        ["--settings", folder.path],
        ["--rounds", "7", "--patience", "2"],
    ):
        cli.main(["probe", "in", "out", *options])
    assert configs[:2] == [FULL_TRAINING, FAST_TRAINING_CONFIG]
    assert (configs[2].classifier.rounds, configs[2].classifier.patience) == (7, 2)


@pytest.mark.parametrize("job", cli.JOBS.values())
def test_python_api_defaults_to_full_training(job):
    training_param = inspect.signature(job).parameters.get("training")
    assert training_param is None or training_param.default is FULL_TRAINING


@pytest.mark.usefixtures("spark")
def test_output_option_writes_report(tiny_dir, tmp_path):
    cli.main(["check-coverage", tiny_dir, "--output", str(tmp_path / "report")])
    assert "bureau_balance" in set(pd.read_parquet(tmp_path / "report").table_name)


@pytest.mark.usefixtures("spark")
def test_rebuilds_only_with_force_flag(tiny_dir, tmp_path):
    version_counts = []
    for options in ([], [], ["--force"]):
        cli.main(["average-bureau-months", tiny_dir, str(tmp_path), *options])
        version_counts.append(len(list(tmp_path.glob("features/*/*"))))
    assert version_counts == [1, 1, 2]


@pytest.mark.usefixtures("spark")
def test_merge_is_idempotent_per_delivery_id(tiny_dir, tmp_path):
    for delivery_id in ("june", "june", "july"):
        cli.main(
            ["refresh-arrears", tiny_dir, str(tmp_path), "--delivery-id", delivery_id]
        )
    assert len(list(tmp_path.glob("arrears/totals/*"))) == 2


@pytest.mark.usefixtures("spark")
def test_ingests_directory_of_raw_csv_files(tmp_path):
    (tmp_path / "inbox").mkdir()
    # Synthetic test data: a header, a valid record and a truncated line.
    (tmp_path / "inbox" / "june.csv").write_text(
        "sk_id_bureau,...\n1,2" + "," * 13 + "\n3,4\n"
    )
    cli.main(["ingest-bureau", str(tmp_path / "inbox"), str(tmp_path), "--raw-files"])
    output_dir = tmp_path / "bureau_deliveries" / "000001" / "data"
    assert list(pd.read_parquet(output_dir / "outcome=records").sk_id_curr) == [2]
    assert list(pd.read_parquet(output_dir / "outcome=quarantine").line_text) == ["3,4"]


@pytest.mark.usefixtures("spark")
def test_trial_on_bucketed_store_scores_lowest_ids(odd_dir, tmp_path, monkeypatch):
    monkeypatch.setitem(TRIAL_ROWS, "test", 5)
    cli.main(
        ["build-features", odd_dir, str(tmp_path), "--rounds", "2", "--buckets", "2"]
    )
    cli.main(["prune-and-validate", odd_dir, str(tmp_path), "--rounds", "2", "--trial"])
    test_rows = read_rows(odd_dir, "application_test")
    valid_ids = sorted(
        row["sk_id_curr"] for row in test_rows if row["code_gender"] != "XNA"
    )
    assert sorted(read_export(tmp_path / "scores").sk_id_curr) == valid_ids[:5]


@pytest.mark.usefixtures("spark")
def test_trial_exports_importances_but_no_scores(odd_dir, tmp_path):
    options = [
        "--rounds",
        "2",
        "--folds",
        "2",
        "--trial",
        "--stratified",
        "--wide-installments",
    ]
    cli.main(["validate-pooled", odd_dir, str(tmp_path), *options])
    assert set(read_export(tmp_path / "top_importances").fold) == {1, 2}
    assert not (tmp_path / "scores").exists()
