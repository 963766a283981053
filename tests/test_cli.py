import pandas as pd

from riskloom.cli import jobs, main
from tests.brute_force import pairwise_auc
from tests.helpers import table


def test_train_on_csv_export_and_score_with_best_model(spark, medium_dir, tmp_path):
    visits = (
        table(medium_dir, "core_visits")
        .drop(columns="row_id")
        .rename(columns=str.upper)
    )
    csv_path, run_dir, scores_dir = (
        str(tmp_path / name) for name in ("export.csv", "run", "scores")
    )
    visits.to_csv(csv_path, index=False)

    assert (
        main(
            [
                "train",
                csv_path,
                run_dir,
                "--models",
                "logistic_regression",
                "--approximate-neighbors",
            ]
        )
        == 0
    )
    assert list(pd.read_csv(f"{run_dir}/v000001/leaderboard.csv")["Model"]) == [
        "logistic_regression"
    ]
    assert (
        main(
            [
                "score",
                f"{run_dir}/v000001/logistic_regression_best_model",
                csv_path,
                f"{scores_dir}/named",
            ]
        )
        == 0
    )
    assert main(["score", run_dir, csv_path, f"{scores_dir}/current"]) == 0
    scored, scored_current = (
        pd.read_parquet(f"{scores_dir}/{name}").sort_values("row_id")
        for name in ("named", "current")
    )
    assert list(scored["score"]) == list(scored_current["score"])
    assert list(scored["row_id"]) == list(range(1, len(visits) + 1))
    assert pairwise_auc(visits["TARGET_2YR"], scored["score"]) > 0.55


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    (tmp_path / "export.csv").write_text("age\n70\n")
    assert main(["train", str(tmp_path / "export.csv"), str(tmp_path / "run")]) == 1
    assert "The input lacks target_2yr" in caplog.text


def test_run_job_by_name(spark, small_dir, tmp_path):
    assert (
        main(
            ["run", "feature_medians", small_dir, "--output", str(tmp_path / "medians")]
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "medians")) == 19


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )


def test_first_version_is_removable_after_loading_csv_twice(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text('site,age\n007,70\n"a\nb",71\n')
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    str(tmp_path / "export.csv"),
                    str(tmp_path / "visits"),
                    "--types",
                    "age int",
                ]
            )
            == 0
        )
    assert pd.read_parquet(tmp_path / "visits" / "v000002").dtypes["age"] == "int32"
    capsys.readouterr()
    assert main(["versions", str(tmp_path / "visits"), "--keep", "1"]) == 0
    listing = [line.split()[:2] for line in capsys.readouterr().out.splitlines()]
    assert listing == [
        ["removable", f"{tmp_path}/visits/v000001"],
        ["published", f"{tmp_path}/visits/v000002"],
    ]
