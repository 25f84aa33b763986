"""Change data capture for feeds that are fetched in full on every sync.

A full listing shows neither a record's previous name nor its deletion. Diffing consecutive listings
detects both renames and deletes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions import json_values as js
from tablesync.operators.cursors import summarize_fetch_outcomes
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows
from tablesync.sinks.workspace import stage
from tablesync.sources import responses
from tablesync.sources.feeds import Api

LISTING_KEYS = ["feed", "sync_no"]


def get_complete_listings(validated_records: DataFrame) -> DataFrame:
    """Return the syncs in which a feed was fetched without failures. Only these can be used to detect deletes."""
    return (
        summarize_fetch_outcomes(validated_records, LISTING_KEYS)
        .filter("NOT failed")
        .select(LISTING_KEYS)
    )


def diff_listings(pages: DataFrame, api: Api, name_expr: Column) -> DataFrame:
    """Compare each feed's consecutive complete listings and return one row per record change.

    `op` is I for a new or reappearing key, D for a missing key, and U if top-level fields differ as JSON values,
    in which case `changed_fields` lists them. Missing fields are treated as null. `name_expr` is an expression over
    `record`, reported for both the old and new versions. Records without a key are ignored.
    """
    record_keys = ["record_key", *LISTING_KEYS]
    json_fields = F.transform_values(
        js.object_to_map("record"), lambda _, value: F.to_json(value)
    )
    state = F.struct(
        name_expr.alias("name"),
        F.map_filter(json_fields, lambda _, text: text != "null").alias("members"),
    )
    validated_df = stage(
        responses.validate_and_extract_records(pages, api)
        .withColumn("state", state)
        .drop("record"),
        "listings",
    )
    next_sync = F.lead("sync_no").over(Window.partitionBy("feed").orderBy("sync_no"))
    listings = get_complete_listings(validated_df).withColumn("next_sync", next_sync)
    latest_df = get_latest_rows(
        validated_df.filter("record_key IS NOT NULL"),
        record_keys,
        responses.RECORD_ORDER,
    )
    current_df = stage(
        skew_join(latest_df, listings, LISTING_KEYS).select(
            *record_keys, "next_sync", "state"
        ),
        "listed",
    )
    previous_df = current_df.selectExpr(
        "record_key", "feed", "next_sync AS sync_no", "state AS old"
    ).dropna(subset="sync_no")

    old_fields = F.col("old.members")
    new_fields = F.col("new.members")
    changed_fields = F.filter(
        F.array_union(F.map_keys(old_fields), F.map_keys(new_fields)),
        lambda field: ~js.is_same_value(
            F.try_element_at(old_fields, field), F.try_element_at(new_fields, field)
        ),
    )
    return (
        previous_df.join(
            current_df.selectExpr(*record_keys, "state AS new"), record_keys, "full"
        )
        .withColumn("changed", changed_fields)
        .filter("old IS NULL OR new IS NULL OR size(changed) > 0")
        .selectExpr(
            "feed",
            "record_key",
            "sync_no",
            "CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END AS op",
            "array_join(sort_array(changed), ',') AS changed_fields",
            "old.name AS old_name",
            "new.name AS new_name",
        )
    )
