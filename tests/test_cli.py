"""Tests for the command-line interface."""

import pytest

from tablesync.cli import SECRET_ENV_VAR, main
from tablesync.sinks.table import Table
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, data_root, tmp_path):
    paths = {"LANDED": data_root / "sf0.001", "OUT": tmp_path}
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_replicate_list_unused_folders_and_export(run, spark, tmp_path, capsys):
    options = "--schema fleet --include zones --hint zones.zone_no=int --file-format json --buckets 2"
    assert run("mysql --landed {LANDED} --destination {OUT} " + options) == 0
    assert run("unused {OUT}/generation-1/tables/zones") == 0
    assert len(capsys.readouterr().out.split()) == 2
    assert run("read {OUT}/generation-1/tables/zones --output {OUT}/export") == 0
    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert ("zone_no", "int") in exported_df.dtypes
    assert not exported_df.filter(
        "shape LIKE '%Polygon%' AND _srid__shape > 0"
    ).isEmpty()


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "postgres --schema shop --include stock --no-snapshots --write-mode append-only",
            "generation-1/tables/stock",
        ),
        ("github --lookback-days 2", "tables/workflow_jobs__steps"),
        ("jira --start-date 2024-10-05", "tables/users"),
    ],
)
def test_jobs_load_landed_tables(run, spark, tmp_path, command, table):
    assert run(command + " --landed {LANDED} --destination {OUT}") == 0
    assert not Table(spark, f"{tmp_path}/{table}").read().isEmpty()


@pytest.mark.parametrize(
    "command",
    ["mysql-failover --schema fleet --include drivers", "refresh --schema shop"],
)
def test_publish_registers_existing_tables(run, spark, capsys, command):
    assert run(command + " --landed {LANDED} --destination {OUT}") == 0
    assert run("publish {OUT}/generation-1/tables --dataset published") == 0
    assert any(spark.table(name).count() for name in capsys.readouterr().out.split())


def test_fold_compacts_history_to_current_rows(run, spark, tmp_path):
    table_path = f"{tmp_path}/generation-1/tables/drivers"
    assert (
        run(
            "mysql --landed {LANDED} --destination {OUT} --schema fleet --include dr* --write-mode append-only"
        )
        == 0
    )
    assert run(f"read {table_path} --current --output {tmp_path}/current") == 0
    current_df = spark.read.parquet(f"{tmp_path}/current")
    assert 0 < current_df.count() < Table(spark, table_path).read().count()
    assert run(f"fold {table_path} --buckets 2") == 0
    assert_same_rows(Table(spark, table_path).read(), current_df)


def test_backoff_flags_configure_client(run, monkeypatch):
    clients = []
    # Dummy token, not a real credential.
    monkeypatch.setenv(SECRET_ENV_VAR, "token")
    monkeypatch.setattr(
        "tablesync.cli.pull_github",
        lambda spark, org, client, *_, **__: clients.append(client),
    )
    assert (
        run(
            "github --org example --destination {OUT} --initial-delay 2 --backoff-factor 5 --max-delay 20"
        )
        == 0
    )
    assert clients[0].delays == [0, 2, 10, 20]


def test_query_prints_result(run, capsys):
    assert run("query replica_reconcile --landed {LANDED}") == 0
    assert "differing_keys" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("postgres --landed {LANDED} --schema nowhere", "does not exist"),
        (
            "postgres --landed {LANDED} --schema shop --every 1 --end 0/1",
            "--end cannot",
        ),
        ("github --landed {LANDED} --start-date yesterday", "is not a date"),
        ("github --org example", SECRET_ENV_VAR),
        ("jira --subdomain example", "--email"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    run, monkeypatch, caplog, command, message
):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    assert run(command + " --destination {OUT}") == 1
    assert message in caplog.text
