"""End-to-end CLI tests, from CSV ingestion to request scoring."""

import json
import shutil

import pytest

from tests.support import HEADER, assert_same_rows, csv_line, make_listing, collect_rows
from tierline.cli import main
from tierline.sources.sample_data import generate_sample_listings
from tierline.sources.schemas import LISTING_COLUMNS

TREE_ONLY_ARGS = ["--models", "decision_tree", "--no-cv"]


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory with two synthetic CSV files and the lake built from them by a full pipeline run."""
    home = tmp_path_factory.mktemp("home")
    (home / "csv").mkdir()
    for part in range(2):
        rows = [
            make_listing(n, year=2000 + n % 22, price=2500.0 * (1 + n % 22))
            for n in range(part, 300, 2)
        ]
        (home / "csv" / f"{part}.csv").write_text(
            "\n".join([HEADER, *map(csv_line, rows)]) + "\n"
        )
    assert (
        main(
            [
                "run",
                str(home / "lake"),
                "--csv",
                str(home / "csv"),
                "--sample",
                "200",
                *TREE_ONLY_ARGS,
            ]
        )
        == 0
    )
    return home


def report(base_dir, name):
    return json.loads((base_dir / "lake" / "reports" / f"{name}.json").read_text())


def test_run_writes_lineage_metrics_and_model(home, capsys):
    assert [record["rows_out"] for record in report(home, "lineage")] == [300] * 5
    assert report(home, "metrics")["provenance"]["n_rows"] == pytest.approx(200, abs=2)
    assert main(["status", str(home / "lake")]) == 0
    assert "decision_tree" in capsys.readouterr().out


def test_all_stages_and_models_run_on_sample_data(lake):
    assert main(["sample-data", lake.root, "--rows", "3000"]) == 0
    model_overrides = json.dumps(
        {
            "boosted.round_budget": 2,
            "boosted_tuned.round_budget": 2,
            "random_forest.n_trees": 10,
        }
    )
    assert (
        main(
            [
                "run",
                lake.root,
                "--csv",
                f"{lake.root}/sample_csv",
                "--no-cv",
                "--set",
                f"models={model_overrides}",
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_rows(lake.bronze.read().select(*LISTING_COLUMNS)),
        collect_rows(generate_sample_listings(lake.spark, 3000, seed=42)),
    )
    assert [
        record["pct_dropped"] for record in lake.read_report("lineage")
    ] == pytest.approx([0, 1, 5, 0, 0], abs=1)
    metrics = lake.read_report("metrics")
    assert len(metrics["models"]) == 8
    assert all(
        entry["macro_f1"] > metrics["baseline"]["macro_f1"] + 0.25
        for entry in metrics["models"]
    )


def test_setting_change_rebuilds_only_dependent_stages(home, tmp_path, capsys):
    lake_copy = shutil.copytree(home / "lake", tmp_path / "moved")
    options = [
        "--csv",
        str(home / "csv"),
        "--stages",
        "ingest,silver,gold",
        "--set",
        "features.age_old=12",
    ]
    assert main(["run", str(lake_copy), *options]) == 0
    assert "bronze reused silver reused gold built" in " ".join(
        capsys.readouterr().out.split()
    )


def test_ingest_validates_parquet_listings_against_declared_facts(
    lake, odd_dir, capsys
):
    command = [
        "run",
        lake.root,
        "--stages",
        "ingest",
        "--listings",
        f"{odd_dir}/listings.parquet",
    ]
    assert main([*command, "--facts", f"{odd_dir}/declared_facts.parquet"]) == 1
    assert (
        "declared facts do not hold" in capsys.readouterr().err
        and lake.bronze.manifest() is None
    )
    assert main(command) == 0
    assert lake.bronze.require()["statistics"]["duplicates_excluding_identity"] == 199


def test_diagnose_commands_write_reports(spark, home):
    assert main(["diagnose-load", str(home / "lake"), "--csv", str(home / "csv")]) == 0
    sections = report(home, "load_diagnosis")
    assert [
        spark.read.json(sections[name]).count() for name in ("files", "dialects")
    ] == [2, 6]
    assert main(["diagnose-row-loss", str(home / "lake")]) == 0
    assert report(home, "row_loss_diagnosis")["price_filter_rows"] == 300


def test_batch_and_streaming_predictions_match(spark, home, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    requests_path = shutil.copy(f"{odd_dir}/score_requests.parquet", tmp_path / "inbox")
    assert (
        main(
            [
                "score",
                str(home / "lake"),
                "--requests",
                requests_path,
                "--output",
                str(tmp_path / "batch"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "stream",
                str(home / "lake"),
                "--job",
                "score",
                "--inbox",
                str(tmp_path / "inbox"),
            ]
        )
        == 0
    )
    batch_rows = spark.read.parquet(str(tmp_path / "batch" / "predictions")).collect()
    stream_rows = spark.read.parquet(
        str(home / "lake" / "streams" / "score" / "predictions")
    ).collect()
    assert batch_rows and sorted(batch_rows) == sorted(stream_rows)


def test_query_result_is_written_to_reports(lake, tiny_dir, capsys):
    command = ["query", lake.root, "--name", "tier_distribution", "--tables", tiny_dir]
    assert main(command) == 0
    assert lake.spark.read.parquet(capsys.readouterr().out.split()[-1]).count() == 4
    assert main([*command, "--set", "seed=1"]) == 1
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "bootstrap_intervals: 95% intervals" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--stages", "polish"], "unknown stages polish"),
        (["--models", "guesswork"], "unknown models guesswork"),
        (["--stages", "train"], "run the 'gold' stage first"),
        (["--csv", "/no/such/folder"], "nothing to read"),
        (["--set", "seed"], "NAME=VALUE"),
    ],
)
def test_invalid_run_prints_error_and_exits_with_status_1(
    lake, capsys, options, message
):
    assert main(["run", lake.root, *options]) == 1
    assert message in capsys.readouterr().err
