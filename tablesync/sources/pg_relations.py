"""Derives table schema history from the Relation frames of a PostgreSQL log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.expressions import case_when
from tablesync.operators.drift import detect_layout_changes, with_versions
from tablesync.sinks.workspace import stage
from tablesync.sources import pgoutput
from tablesync.sources.catalog import TABLE_ID
from tablesync.sources.dialects import (
    PG_MODIFIER_OFFSET,
    PG_NO_MODIFIER,
    PG_TYPE_NAMES,
    PG_TYPES,
)


def read_relations(frames: DataFrame) -> DataFrame:
    """Decode and stage the Relation frames of a landed log, for jobs that need no other frames."""
    relations = pgoutput.tag_frames(frames).filter(pgoutput.has_tag("R")).distinct()
    return stage(pgoutput.decode_relations(relations), "relations")


def sightings(relations: DataFrame) -> DataFrame:
    """Return the log positions at which each layout occurs; see `tablesync.operators.drift`."""
    return relations.selectExpr(
        "relation_id",
        "relation.schema_name",
        "relation.table_name",
        "seq AS position",
        "layout_id",
    )


def get_distinct_layouts(relations: DataFrame) -> DataFrame:
    """Return one row per distinct Relation, with the `first_seq` at which it was sent."""
    layouts = relations.groupBy("layout_id", "relation_id", "relation").agg(
        F.min("seq").alias("first_seq")
    )
    return layouts.select("layout_id", "relation_id", "first_seq", "relation.*")


def column_types(relations: DataFrame) -> DataFrame:
    """Return each layout's column names and types, as input for `tablesync.operators.drift.list_schema_versions`."""

    def to_name_and_type(column: Column) -> Column:
        type_signature = F.concat_ws(":", column["type_oid"], column["typmod"])
        return F.struct(
            column["column_name"].alias("name"), type_signature.alias("type")
        )

    return get_distinct_layouts(relations).select(
        "layout_id", F.transform("columns", to_name_and_type).alias("columns")
    )


def build_column_catalog(relations: DataFrame) -> DataFrame:
    """Return one row per relation, version and column, with its logical type, precision and key flag."""
    layout_changes = detect_layout_changes(
        sightings(relations), get_distinct_layouts(relations), ["relation_id"]
    )
    typmod = F.nullif("entry.typmod", F.lit(PG_NO_MODIFIER))
    declared_modifier = F.try_subtract(typmod, F.lit(PG_MODIFIER_OFFSET))
    precisions = {
        "int2": 16,
        "int4": 32,
        "int8": 64,
        "time": typmod,
        "timestamptz": typmod,
        "varchar": declared_modifier,
        "numeric": F.shiftrightunsigned(declared_modifier, 16),
    }
    logical_types = {name: pg_type.logical for name, pg_type in PG_TYPES.items()}
    return (
        with_versions(layout_changes, ["relation_id"])
        .select("*", F.posexplode("columns").alias("slot", "entry"))
        .withColumn("type_name", case_when("entry.type_oid", PG_TYPE_NAMES))
        .select(
            "relation_id",
            "version",
            (F.col("slot") + 1).alias("column_no"),
            *TABLE_ID,
            "entry.column_name",
            (F.col("entry.flags") == 1).alias("key_flag"),
            case_when("type_name", logical_types, "text").alias("logical_type"),
            case_when("type_name", precisions).alias("num_precision"),
            case_when(
                "type_name", {"numeric": declared_modifier.bitwiseAND(0xFFFF)}
            ).alias("num_scale"),
            case_when("type_name", {"timestamptz": True, "timestamp": False}).alias(
                "has_zone"
            ),
        )
    )
