"""End-to-end CLI tests using text files on disk."""

import json
import re

import pytest

from stargauge.cli import main
from stargauge.plans.ratings_sql import BUSINESS_MEANS
from tests.comparing import assert_matches_sql
from tests.tastes import generate_preference_tables
from tests.test_item_cf import RATINGS, REQUESTS

SMALL_TREE_ARGS = ["--n-trees", "2", "--max-depth", "2"]


@pytest.fixture
def folder(tmp_path):
    tables = generate_preference_tables(n_ratings=600, n_requests=40)
    file_names = {
        "train": "site_train.csv",
        "test": "test.csv",
        "user": "user.json",
        "business": "business.json",
    }
    (tmp_path / "data").mkdir()
    for dataset, file_name in file_names.items():
        (tmp_path / "data" / file_name).write_text(
            "".join(f"{line}\n" for _, line in tables[f"{dataset}_lines"])
        )
    return tmp_path / "data"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def read_output_text(output):
    return "".join(part.read_text() for part in sorted(output.glob("part-*")))


def test_item_cf_and_rmse_end_to_end(run, tmp_path):
    train = tmp_path / "train.csv"
    test = tmp_path / "test.csv"
    output = tmp_path / "out"
    train.write_text(
        "".join(f"{user},{business},{stars}\n" for user, business, stars in RATINGS)
    )
    test.write_text(
        "".join(
            f"{u},{b},{stars}\n"
            for (u, b), stars in zip(REQUESTS, "5345413", strict=True)
        )
    )

    run("item-cf", train, test, output, "--strict")
    expected = [
        f"{u},{b},{stars}.0" for (u, b), stars in zip(REQUESTS, "4244433", strict=True)
    ]
    assert read_output_text(output).splitlines() == [
        "user_id,business_id,prediction",
        *expected,
    ]
    assert run("rmse", output, test) == [{"n": 7, "rmse": 1.0}]


def test_hybrid_reports_rmse_of_written_predictions(run, folder, tmp_path):
    (report,) = run(
        "hybrid",
        folder,
        folder / "test.csv",
        tmp_path / "out",
        *SMALL_TREE_ARGS,
        "--cf-weight",
        "0.5",
    )
    assert report["n"] > 40
    assert run("rmse", tmp_path / "out", folder / "test.csv") == [pytest.approx(report)]


def test_saved_model_scores_without_training_data_or_labels(run, folder, tmp_path):
    labelled = folder / "test.csv"
    unlabelled = tmp_path / "pairs.csv"
    unlabelled.write_text(
        "\n".join(
            ",".join(line.split(",")[:2]) for line in labelled.read_text().splitlines()
        )
    )
    run("model", folder, labelled, tmp_path / "direct", *SMALL_TREE_ARGS)
    run("train", folder, tmp_path / "models", *SMALL_TREE_ARGS)
    run(
        "score",
        tmp_path / "models",
        folder,
        unlabelled,
        tmp_path / "later",
        "--train-name",
        "missing.csv",
    )
    assert read_output_text(tmp_path / "later") == read_output_text(tmp_path / "direct")


@pytest.mark.parametrize("command", ["model", "hybrid"])
def test_holdout_labels_do_not_leak_into_predictions(run, folder, tmp_path, command):
    labelled = folder / "test.csv"
    relabelled = tmp_path / "one-star.csv"
    relabelled.write_text(re.sub(r",[\d.]+\n", ",1\n", labelled.read_text()))
    for test_file in (labelled, relabelled):
        run(command, folder, test_file, tmp_path / test_file.stem, *SMALL_TREE_ARGS)
    assert read_output_text(tmp_path / relabelled.stem) == read_output_text(
        tmp_path / labelled.stem
    )


def test_strict_load_fails_before_writing_tables(run, folder, tmp_path):
    run("load", folder, folder / "test.csv", tmp_path / "out", "--strict", status=1)
    assert not (tmp_path / "out").exists()
    counts = run("load", folder, folder / "test.csv", tmp_path / "out")
    assert {row["file_name"]: row["n_rejected"] for row in counts} == {
        "train": 1,
        "test": 1,
        "user": 0,
        "business": 0,
    }


def test_runs_predefined_query_by_name(spark, run, awkward_dir, tmp_path):
    run("query", "ratings.business_means", awkward_dir, tmp_path / "means")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "means")), BUSINESS_MEANS, awkward_dir
    )
    run("query", "ratings.business_means", awkward_dir, tmp_path / "means", status=1)


def test_missing_file_returns_error_status(run, tmp_path):
    run("rmse", tmp_path / "nothing.csv", tmp_path / "nothing.csv", status=1)


def test_invalid_setting_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["item-cf", "train.csv", "test.csv", "out", "--neighbors", "0"])
    assert "neighbors must be at least 1" in capsys.readouterr().err
