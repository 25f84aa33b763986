"""Approximate statistics for sizing and tuning loads. Tasks shuffle fixed-size sketches instead of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.sources.catalog import IS_BASE_TABLE, TABLE_ID

# 2^14 registers give a standard error of about 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# With this many counters, the count error is below 0.1 percent of the total row count.
_MAX_ITEMS_TRACKED = 4_096


def _distinct_sketch(value_col: str) -> Column:
    """Build a HyperLogLog sketch. Hashing first supports any type and keeps empty strings from being skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value_col), F.xxhash64(value_col)), _REGISTER_BITS
    )


def estimate_distinct_keys(df: DataFrame, load_col: str, key_col: str) -> DataFrame:
    """Return each load's row count, with approximate per-load and cumulative distinct key counts."""
    sketches = df.groupBy(load_col).agg(
        F.count("*").alias("row_count"), _distinct_sketch(key_col).alias("sketch")
    )
    # The unpartitioned window only processes one fixed-size sketch per load.
    cumulative = F.hll_union_agg("sketch").over(
        Window.orderBy(load_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        load_col,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("load_keys"),
        F.hll_sketch_estimate(cumulative).alias("keys_so_far"),
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's row count, named approximate quantiles (always observed values) and maximum."""
    summary = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            value_col, list(quantiles.values()), _PERCENTILE_ACCURACY
        ).alias("estimates"),
        F.max(value_col).alias("maximum"),
    )
    estimates = (
        F.get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select(group_col, "row_count", *estimates, "maximum")


def find_hot_keys(
    df: DataFrame, load_col: str, key_col: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find every key with at least `min_fraction` of its load's rows. Keys below half that fraction are excluded."""
    num_candidates = round(2 / min_fraction)
    num_counters = max(_MAX_ITEMS_TRACKED, 20 * num_candidates)
    top_k = F.call_function(
        "approx_top_k", key_col, F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        df.groupBy(load_col)
        .agg(F.count("*").alias("row_count"), top_k.alias("top"))
        .select(load_col, F.inline("top").alias(key_col, "estimated_rows"), "row_count")
        # The threshold is midway between the two bounds, leaving a margin well above the sketch error on each side.
        .filter(F.col("estimated_rows") >= F.col("row_count") * (0.75 * min_fraction))
    )


def profile_columns(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the null count, maximum length and approximate distinct count per column of each exported base table."""
    table_keys = ["db_kind", *TABLE_ID]
    profile = F.struct(
        F.count("cell").alias("filled"),
        F.max(F.length("cell")).alias("max_length"),
        F.hll_sketch_estimate(_distinct_sketch("cell")).alias("estimate"),
    )
    table_profiles = (
        snapshot.select(*table_keys, F.posexplode_outer("cells").alias("slot", "cell"))
        .groupBy(*table_keys, F.zeroifnull("slot").alias("slot"))
        .agg(F.count("*").alias("images"), profile.alias("profile"))
        .groupBy(table_keys)
        .agg(
            F.max("images").alias("row_count"),
            F.map_from_entries(F.collect_list(F.struct("slot", "profile"))).alias(
                "profiles"
            ),
        )
    )
    column_index = (
        F.row_number().over(Window.partitionBy(table_keys).orderBy("column_no")) - 1
    )
    column_profile = F.try_element_at("profiles", "slot")
    return (
        catalog.filter(IS_BASE_TABLE)
        .withColumn("slot", column_index)
        .join(table_profiles, table_keys)
        .select(
            *table_keys,
            "column_name",
            "row_count",
            (F.col("row_count") - F.zeroifnull(column_profile["filled"])).alias(
                "null_count"
            ),
            column_profile["max_length"].alias("max_length"),
            F.zeroifnull(column_profile["estimate"]).alias("distinct_estimate"),
        )
    )
