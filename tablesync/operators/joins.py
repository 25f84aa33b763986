"""A lookup join that preserves parallelism when join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.names import unique_column_name


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table of any size.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. A lookup table just aggregated by `keys` silently disables this
    optimization. Adding a hash of the keys to the join condition forces a dedicated shuffle on each side.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys must have the same type on both sides to hash alike: {mismatched_keys}"
        )
    hash_col = unique_column_name(df, "_key_hash", lookup_df)
    key_hash = F.xxhash64(*keys)
    left = df.withColumn(hash_col, key_hash)
    right = lookup_df.withColumn(hash_col, key_hash)
    return left.join(right, [hash_col, *keys], how).drop(hash_col)
