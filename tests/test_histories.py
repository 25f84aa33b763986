"""Tests for reading the current rows of append-only tables and compacting their history."""

from random import Random

import pytest

from tablesync.errors import SelectionError
from tablesync.plans.histories import read_current_rows, fold_history
from tablesync.session import create_metadata_df
from tablesync.sinks.table import Table
from tests.brute_force.tables import UNCHANGED
from tests.builders import MySqlSource
from tests.compare import assert_same_rows

MERGE, APPEND = "merge", "append-only"
SOURCE_SCHEMA = "id int, email string"


def apply_random_change(rng: Random, rows: dict[int, str]) -> tuple:
    """Apply a random insert, update, key change or delete to `rows` and return its before and after images."""
    key = rng.randrange(8)
    value = f"value {rng.randrange(10**6)}"
    if key not in rows:
        rows[key] = value
        return None, (key, value)
    change_type = rng.choice(["give", "keep", "move", "move", "delete"])
    old_value = rows.pop(key)
    if change_type == "delete":
        return (key, None), None
    new_key = (
        rng.choice([k for k in range(8) if k not in rows])
        if change_type == "move"
        else key
    )
    rows[new_key] = value if change_type == "give" else old_value
    return (key, None), (new_key, value if change_type == "give" else UNCHANGED)


def test_fold_is_atomic_and_idempotent_and_preserves_position_and_history(
    spark, tmp_path, stopped_at
):
    source = MySqlSource(spark, tmp_path, rows=[(1, "a"), (2, "b"), (None, "no key")])
    source.commit(((1, "a"), (1, "new")), ((2, "b"), None), (None, (None, "no key")))
    table = source.replicate(write_mode=APPEND).table("customers")
    history = table.at(table.version)
    with stopped_at("customers"):
        fold_history(table)
    assert Table(spark, table.path).read().count() == 6

    for _ in range(2):
        fold_history(table)
        assert_same_rows(
            table.read(SOURCE_SCHEMA), [(1, "new"), (None, "no key"), (None, "no key")]
        )
    assert table.state == history.state and history.read().count() == 6
    assert source.replicate().table("customers").version == table.version


def test_fold_prefers_later_epoch_and_tombstone_suppresses_late_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    schema = "_row_key string, _op string, _epoch int, _lsn long, _seq long"
    table.append(
        create_metadata_df(
            spark,
            [("1", "I", None, 900, 0), ("1", "U", 1, 5, 0), ("2", "D", 1, 6, 0)],
            schema,
        )
    )
    fold_history(table)
    table.append(create_metadata_df(spark, [("2", "I", None, 901, 0)], schema))
    assert_same_rows(read_current_rows(table), [("1", "U", 1, 5, 0)])


def test_fold_skips_keyless_table_and_rejects_non_replicated_table(spark, tmp_path):
    keyless_table = Table(spark, f"{tmp_path}/keyless")
    rows = [(None, "I", 1, 0), (None, "D", 2, 0)]
    keyless_table.append(
        create_metadata_df(
            spark, rows, "_row_key string, _op string, _lsn long, _seq long"
        )
    )
    fold_history(keyless_table)
    assert keyless_table.version == 1
    assert_same_rows(read_current_rows(keyless_table), rows)
    with pytest.raises(SelectionError, match="No replication"):
        fold_history(Table(spark, f"{tmp_path}/absent"))
