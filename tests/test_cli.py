"""End-to-end tests for the command-line interface. All input data is synthetic."""

import json
from pathlib import Path

import pytest

from snapfold.catalog import discover_queries
from snapfold.cli import main
from snapfold.schema import SNAPSHOT_SCHEMA
from snapfold.sources.filesystem import write_folder
from snapfold.sources.literals import from_rows
from snapfold.sources.stores import StorePaths
from tests.helpers import bag, values_by_id, file_mtimes, may_date, write_day


@pytest.fixture
def paths(tmp_path) -> StorePaths:
    return StorePaths.under(str(tmp_path))


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_supports_missing_success_markers_and_custom_channels_column(
    spark, run, paths, tmp_path
):
    stores = paths.journal, paths.dimension, paths.snapshots
    flags = (
        "--trust-unmarked",
        "--channels-column",
        "numberOfChannels",
        "--tie-break",
        "seq",
    )
    run("publish-plans", paths.dimension, *flags)
    Path(paths.dimension, "_SUCCESS").unlink()
    row = {"id": 1, "subscription": "Gone", "number_of_channels": 7}
    existing_df = from_rows(spark, [row], SNAPSHOT_SCHEMA).select(
        *reversed(SNAPSHOT_SCHEMA.names)
    )
    existing_df = existing_df.withColumnRenamed(
        "number_of_channels", "numberOfChannels"
    )
    write_folder(existing_df, f"{paths.snapshots}/date={may_date(1)}", finished=False)
    original_mtimes = file_mtimes(paths.snapshots)
    for day in (2, 3):
        records = [
            {"id": day, "subscription": "Custom", "cost": seq, "seq": seq}
            for seq in (9, 1)
        ]
        write_day(paths.journal, may_date(day), records)

    assert main(["refresh", *stores]) == 1
    assert main(["show", paths.snapshots, "--trust-unmarked"]) == 1
    run("pending", *stores, *flags, "--output", tmp_path / "pending")
    pending_df = spark.read.parquet(str(tmp_path / "pending"))
    actions = bag(pending_df.select("cost", "numberOfChannels", "row_action"))
    assert actions == {(9, 150, "inserted"): 2, (1, 150, "superseded"): 2}

    run("ingest", *stores[:2], tmp_path / "table", tmp_path / "progress", *flags)
    ingested_df = spark.read.parquet(str(tmp_path / "table"))
    assert bag(ingested_df.select("numberOfChannels")) == {(150,): 4}

    run("backfill", *stores, may_date(2), *flags)
    run("refresh", *stores, *flags)
    snapshot_df = spark.read.parquet(f"{paths.snapshots}/date={may_date(3)}")
    assert values_by_id(snapshot_df, "numberOfChannels") == {1: 7, 2: 150, 3: 150}
    assert values_by_id(snapshot_df, "cost") == {1: None, 2: 9, 3: 9}
    assert original_mtimes.items() <= file_mtimes(paths.snapshots).items()


def test_publish_plans_fails_with_validation_error(spark, paths, tmp_path, capsys):
    source = tmp_path / "plans.json"
    source.write_text(json.dumps({"subscription": "Elm"}))
    assert main(["publish-plans", paths.dimension, "--source", str(source)]) == 1
    assert "without number_of_channels" in capsys.readouterr().err


def test_named_queries_are_listed(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_named_queries_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in guide


def test_named_query_accepts_parameters_as_flags(spark, run, odd_dir, tmp_path):
    stdout = run("query", "snapshot_version_read", odd_dir, "--day", "2025-02-21")
    assert "|2025-02-20   |\n" in stdout
    run("query", "account_history", odd_dir, "--path", tmp_path / "history")
    assert "valid_from" in spark.read.parquet(str(tmp_path / "history")).columns
