"""Runs full refreshes from file extracts whose deliveries may be incomplete, duplicated or late.

A *delivery* is the set of files for one table, load and extract. It is *valid* if every file was closed and all its
rows have landed. A table is overwritten only by a valid delivery of a newer extract, so an interrupted export or a late
retry of an older one leaves it unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.sql import literal
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows, deduplicate
from tablesync.operators.routing import ROUTE, route, build_route_name
from tablesync.plans.replicas import Replicas
from tablesync.session import collect_metadata, create_metadata_df, run_concurrently
from tablesync.sinks.workspace import temporary_workspace
from tablesync.sources.snapshot import get_snapshot_types

DELIVERY_KEYS = ["table_name", "extract_no", "load_no"]


def validate_deliveries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Returns one row per delivery with an `is_sound` validity flag. Counts distinct row IDs and reads no cells."""
    landed_counts = rows.groupBy("file_id").agg(
        F.count_distinct("row_id").alias("landed")
    )
    is_complete = F.col("row_count").eqNullSafe(F.zeroifnull("landed"))
    return (
        files.join(landed_counts, "file_id", "left")
        .groupBy(DELIVERY_KEYS)
        .agg(F.every(is_complete).alias("is_sound"))
    )


def refresh_from_extracts(
    replicas: Replicas, files: DataFrame, rows: DataFrame
) -> list[str]:
    """Overwrites each table with the first valid delivery of its latest valid extract. Returns the tables written.

    Each table gets its typed source columns plus `_row_id`, `_extract_no` and `_load_no`. There is no primary key, so
    duplicate rows within an extract are preserved. An interrupted run is safe to retry, and a run that finds no newer
    extract is a no-op.
    """
    spark = replicas.spark
    schema = replicas.config.schema
    valid = validate_deliveries(
        files.filter(F.col("table_name").isin(*replicas.sources)), rows
    ).filter("is_sound")
    latest = get_latest_rows(
        valid, ["table_name"], ["extract_no", -F.col("load_no")]
    ).select(DELIVERY_KEYS)

    def is_newer(name: str, extract_no: int, _: int) -> bool:
        return extract_no > replicas.table(name).state.get("extract_no", extract_no - 1)

    def refresh_table(name: str, extract_no: int, load_no: int) -> None:
        types = get_snapshot_types(
            replicas.sources[name], replicas.dialect, replicas.config.hints.get(name)
        )
        table_rows = routed.filter(
            F.col(ROUTE) == build_route_name(literal(schema), literal(name))
        )
        typed = types.convert(
            table_rows,
            "row_id AS _row_id",
            f"{extract_no} AS _extract_no",
            f"{load_no} AS _load_no",
        )
        replicas.table(name).replace(typed, {"extract_no": extract_no})

    pending = [
        delivery
        for delivery in collect_metadata(latest, "tables")
        if is_newer(*delivery)
    ]
    if pending:
        pending_files = files.join(
            create_metadata_df(spark, pending, latest.schema.toDDL()), DELIVERY_KEYS
        ).select("file_id", "table_name")
        images = deduplicate(skew_join(rows, pending_files, ["file_id"]), ["row_id"])
        with temporary_workspace(spark):
            routed = route(
                images.withColumn("schema_name", F.lit(schema)),
                "extracts",
                len(pending),
            )
            run_concurrently(
                spark, [partial(refresh_table, *delivery) for delivery in pending]
            )
    replicas.publish()
    return sorted(delivery.table_name for delivery in pending)
