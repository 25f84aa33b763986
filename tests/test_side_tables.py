"""Tests for the side tables that built-in jobs write alongside their main output."""

import pytest

from tablesync.queries import all_queries
from tablesync.sinks.table import Table
from tablesync.sources import gtid
from tests.compare import assert_same_rows, run_duckdb, to_tuples


@pytest.fixture
def run(spark, dataset, tmp_path):
    def get_result_and_side_table(query_name: str, table_name: str):
        result_df = all_queries()[query_name](spark, dataset, side_tables=str(tmp_path))
        return result_df, Table(spark, f"{tmp_path}/{table_name}").read()

    return get_result_and_side_table


def test_skipped_frames_are_counted(run, dataset):
    decoded_df, skipped_counts_df = run("pgoutput_decode", "passed-over-frames")
    ((frame_count,),) = to_tuples(
        run_duckdb("SELECT count(DISTINCT seq) FROM pg_frames", dataset)
    )
    assert (
        sum(row["count"] for row in skipped_counts_df.collect())
        == frame_count - decoded_df.count()
    )


def test_all_invalid_postgres_values_are_reported(run):
    typed_df, invalid_df = run("pg_typed_table", "unfit-cells")
    assert_same_rows(
        invalid_df.groupBy("seq").count(),
        typed_df.filter("unfit_count > 0").select("seq", "unfit_count"),
    )


def test_all_invalid_mysql_values_are_reported(run, dataset):
    zero_dates_sql = """
        WITH events AS (SELECT DISTINCT * EXCLUDE landed_at FROM binlog_events
            WHERE schema_name = 'fleet' AND table_name = 'trips' AND event_kind IN ('write', 'update', 'delete')),
        images AS (SELECT event_kind, column_defs, unnest(row_images) AS image FROM events),
        cells AS (SELECT unnest(column_defs).column_name AS name,
            unnest(if(event_kind = 'delete', image.before_cells, image.after_cells)) AS cell FROM images)
        FROM cells WHERE cell LIKE '0000-00-00%' AND name IS NOT NULL"""
    _, invalid_df = run("mysql_typed_table", "unfit-cells")
    assert_same_rows(
        invalid_df.select("column_name", "cell_text"),
        run_duckdb(zero_dates_sql, dataset),
    )


def test_repaired_replica_matches_source_snapshot(run, dataset):
    latest_rows_sql = """
        WITH keys AS (SELECT table_name, list(column_no ORDER BY key_no) AS slots FROM source_catalog
            WHERE db_kind = 'postgres' AND schema_name = 'shop' AND key_no > 0 GROUP BY ALL),
        keyed AS (SELECT *, list_select(cells, slots) AS key FROM snapshot_rows JOIN keys USING (table_name)
            WHERE db_kind = 'postgres' AND schema_name = 'shop')
        SELECT table_name, array_to_string(key, '|'), max_by(cells[:3], row_id)
        FROM keyed WHERE list_count(key) = len(slots) GROUP BY ALL"""
    repairs_df, replica_df = run("replica_repair", "repaired-mirror")
    assert sorted(
        to_tuples(replica_df.selectExpr("table_name", "row_key", "slice(cells, 1, 3)"))
    ) == sorted(to_tuples(run_duckdb(latest_rows_sql, dataset)))
    upserted_df = replica_df.filter("repair IS NOT NULL").select(
        "table_name", "row_key", "repair"
    )
    assert_same_rows(
        upserted_df,
        repairs_df.filter("source_row_id IS NOT NULL").select(
            "table_name", "row_key", "op"
        ),
    )


def test_executed_gtid_set_round_trips_to_ranges(spark, run):
    ranges_df, gtid_sets_df = run("gtid_executed_ranges", "executed-set")
    parsed_df = gtid.parse_gtid_set(
        spark, ",".join(row.gtid_set for row in gtid_sets_df.collect())
    )
    assert_same_rows(parsed_df, ranges_df.select(parsed_df.columns))
