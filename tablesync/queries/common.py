"""Shared settings and helpers for the predefined jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sinks.table import Table, TableOptions
from tablesync.sinks.workspace import new_temp_path

SCRATCH_TABLES = ["tmp_*", "*_bak"]


def new_table(
    spark: SparkSession, name: str, options: TableOptions = TableOptions()
) -> Table:
    """Return a handle to a new table in the shared temporary directory."""
    return Table(spark, new_temp_path(spark, name), options)


def save(rows: DataFrame, name: str, side_tables: str | None = None) -> DataFrame:
    """Write rows to table `name` under `side_tables` (default: the shared temporary directory) and read it back."""
    spark = rows.sparkSession
    table = (
        Table(spark, f"{side_tables}/{name}") if side_tables else new_table(spark, name)
    )
    table.replace(rows)
    return table.read()


def strip_system_prefix(rows: DataFrame) -> DataFrame:
    """Strip the leading underscore that distinguishes system columns from source columns."""
    return rows.toDF(*(name.removeprefix("_") for name in rows.columns))


def cast_key_to_id(key_column: str, name: str | None = None) -> Column:
    """Cast a key column to bigint. The library treats keys as strings, but these sources use numeric IDs."""
    return F.col(key_column).try_cast("bigint").alias(name or key_column)
