"""Tests for the pipeline stages, resumable training run and CLI, using delimited text files."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.linalg import VectorUDT

from adclick import cli
from adclick.plans import stages
from adclick.plans.training_run import TrainingRun
from adclick.schema import LOOKUP_FIELDS
from adclick.sources.delimited import RawFiles, output_file_pattern
from tests.comparing import get_file_mtimes
from tests.tables import make_log_line


@pytest.fixture
def raw(tmp_path):
    """Write raw input files where ad 1 is always clicked, ad 2 never is, and ad 3 is rare."""
    lines = (
        [make_log_line(ad_id=1)] * 30
        + [make_log_line(ad_id=2, click=0)] * 20
        + [make_log_line(ad_id=3)]
    )
    (tmp_path / "log.txt").write_text("\n".join(lines))
    (tmp_path / "lookup.txt").write_text('1\t"2, 3\t4\n')
    return RawFiles(
        f"{tmp_path}/log.txt", dict.fromkeys(LOOKUP_FIELDS, f"{tmp_path}/lookup.txt")
    )


def test_stages_count_rows_and_reject_existing_output_dirs(spark, raw, tmp_path):
    enriched_dir = f"{tmp_path}/enriched"
    features_dir = f"{tmp_path}/features"
    stages.write_enriched_log(spark, raw, enriched_dir, n_pairs=2)
    assert (
        stages.write_feature_table(
            spark, output_file_pattern(enriched_dir), features_dir
        )
        == 50
    )
    assert (
        next(Path(enriched_dir).glob("*.csv"))
        .read_text()
        .startswith("click,impression,")
    )
    assert (
        next(Path(features_dir).glob("*.csv"))
        .read_text()
        .startswith("click\timpression\t")
    )

    with pytest.raises(FileExistsError):
        stages.write_enriched_log(spark, raw, enriched_dir)
    with pytest.raises(FileExistsError):
        stages.write_feature_table(
            spark, output_file_pattern(enriched_dir), features_dir
        )


def test_rerun_reuses_only_complete_and_up_to_date_outputs(spark, raw, tmp_path):
    class InterruptedTrainingRun(TrainingRun):
        def write_feature_table(self, output_dir):
            super().write_feature_table(output_dir)
            # Simulate a partial write by truncating the file mid-row.
            part_file = next(Path(output_dir).glob("*.csv"))
            part_file.write_text(part_file.read_text()[:900])
            raise InterruptedError

    run_dir = tmp_path / "run"
    with pytest.raises(InterruptedError):
        InterruptedTrainingRun(spark, raw, str(run_dir)).run()
    mtimes_before_resume = get_file_mtimes(run_dir / "enriched_log")

    resumed_run = TrainingRun(spark, raw, str(run_dir))
    outputs = resumed_run.run(until="training_set")
    assert get_file_mtimes(run_dir / "enriched_log") == mtimes_before_resume
    assert set(resumed_run.reconciliation().collect()) == {
        ("enriched_log", 51, None, True),
        ("feature_table", 51, 31.0, False),
        ("training_set", 51, 31.0, False),
    }
    schema = spark.read.parquet(f"{outputs['training_set'].folder}/examples").schema
    assert (schema.names, schema["features"].dataType) == (
        ["features", "label"],
        VectorUDT(),
    )

    assert resumed_run.vocabulary().table.filter("column_name = 'ad_id'").count() == 3

    one_pair_run = TrainingRun(spark, raw, str(run_dir), n_pairs=1)
    assert not any(
        output.reused for output in one_pair_run.run(until="feature_table").values()
    )
    assert one_pair_run.feature_table().count() == 30


def test_new_input_file_invalidates_previous_output(spark, raw, tmp_path):
    run = TrainingRun(
        spark, replace(raw, log=f"{tmp_path}/log*.txt"), f"{tmp_path}/run"
    )
    run.run(until="enriched_log")
    (tmp_path / "log-2.txt").write_text(make_log_line(ad_id=4))
    assert not run.run(until="enriched_log")["enriched_log"].reused
    assert run.enriched_log().count() == 52


def test_cli_trains_and_scores(spark, raw, tmp_path, capsys):
    lookup_args = [
        f"--{name.replace('_', '-')}={path}" for name, path in raw.lookups.items()
    ]
    # Only the depth-1 candidate model can distinguish the ads.
    grid_args = ["--depth", "0", "1"]
    cli.main(
        [
            "train",
            f"--log={raw.log}",
            *lookup_args,
            f"--output={tmp_path}/run",
            *grid_args,
        ]
    )
    train_summary = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )
    train_predictions_df = spark.read.parquet(train_summary["predictions"])

    model_dir = train_summary["model"]
    output_dir = f"{tmp_path}/scored"
    cli.main(
        [
            "score",
            f"--log={raw.log}",
            *lookup_args,
            f"--model={model_dir}",
            f"--output={output_dir}",
        ]
    )
    predictions = sorted(
        spark.read.parquet(output_dir).select("ad_id", "prediction").collect()
    )
    assert predictions == sorted(
        train_predictions_df.select("ad_id", "prediction").collect()
    )
    assert dict(predictions)["1"] > dict(predictions)["2"]


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "log_field_profile" in capsys.readouterr().out
    cli.main(["run", "log_field_profile", odd_dir, f"--output={tmp_path}/profile"])
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 12
