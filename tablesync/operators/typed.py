"""Converts text row images to typed columns across all of a table's layouts (schema versions)."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tablesync.errors import SelectionError
from tablesync.functions.column_types import GEOJSON, ColumnType
from tablesync.functions.expressions import case_when
from tablesync.functions.geometry import decode_geometry
from tablesync.functions.names import resolve_name_collisions
from tablesync.functions.sql import literal, quote
from tablesync.operators.evolve import evolve_schema
from tablesync.operators.joins import skew_join
from tablesync.session import create_metadata_df
from tablesync.sources.dialects import Dialect, Hints, Layout, LogLayouts

_LAYOUT_NO = "_layout_no"

# Metadata columns added by loads. A source column that collides with one of these is renamed.
SYSTEM_COLUMNS = """
    _row_key _op _lsn _seq _deleted_ts _load_id _row_id _gtid _epoch _server_uuid _removed
    _unchanged _moved _moved_from _given_at _earlier_keys _holder _stored
""".split()


@cache
def _spark_type(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


def resolve_column_names(
    names: Iterable[str], stored: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Maps source column names to target names, given the target's `stored` columns. Names rarely change."""
    return resolve_name_collisions(
        {name: name for name in names}, [*SYSTEM_COLUMNS, *reserved], stored
    )


class _SourceColumn:
    """A source column's index (-1 if absent) and type in each layout."""

    def __init__(self, name: str, layout_count: int):
        self.name = name
        self.slots = [-1] * layout_count
        self.layouts_by_type: dict[ColumnType, list[int]] = defaultdict(list)

    @property
    def is_unfit_sql(self) -> str:
        """SQL predicate that is true when a non-null cell cannot be cast to its type."""
        return f"{self._cell_sql} IS NOT NULL AND {self.value_sql(fill_tombstones=False)} IS NULL"

    @property
    def _slot_sql(self) -> str:
        if len(set(self.slots)) == 1:
            return str(self.slots[0])
        return f"array({', '.join(map(str, self.slots))})[{_LAYOUT_NO}]"

    @property
    def _cell_sql(self) -> str:
        return f"get(cells, {self._slot_sql})"

    def value_sql(self, fill_tombstones: bool) -> str:
        """Returns SQL that casts the cell according to its type in the row's layout."""

        def build_cast_sql(column_type: ColumnType) -> str:
            index, cell = self._slot_sql, self._cell_sql
            if not fill_tombstones:
                return column_type.value_sql(cell)
            is_null = f"{index} >= 0 AND {cell} IS NULL AND NOT array_contains(unchanged, {index})"
            return f"if(op = 'D' AND {is_null}, {column_type.placeholder_sql}, {column_type.value_sql(cell)})"

        if len(self.layouts_by_type) == 1:
            return build_cast_sql(*self.layouts_by_type)
        widest = self._widest_type().simpleString()
        branches = (
            f"WHEN {_LAYOUT_NO} IN ({', '.join(map(str, layouts))}) THEN cast({build_cast_sql(column_type)} AS {widest})"
            for column_type, layouts in self.layouts_by_type.items()
        )
        return f"CASE {' '.join(branches)} END"

    def _widest_type(self) -> DataType:
        """Returns the common type across all layouts; raises if the types are incompatible."""
        fields = (
            StructField(self.name, _spark_type(column_type.spark))
            for column_type in self.layouts_by_type
        )
        return reduce(evolve_schema, (StructType([field]) for field in fields))[
            0
        ].dataType


class TableTypes:
    """The typed columns of one table.

    `layouts` maps each `layout_id` of the table's rows to its columns, oldest first. Columns are matched by name
    across layouts, and all layouts are converted in one pass.
    """

    def __init__(self, layouts: Mapping[str, Layout]):
        self.layouts = layouts
        self._columns: dict[str, _SourceColumn] = {}
        for layout_index, layout in enumerate(layouts.values()):
            for column_index, (name, column_type) in enumerate(layout):
                if name:
                    column = self._columns.setdefault(
                        name, _SourceColumn(name, len(layouts))
                    )
                    column.slots[layout_index] = column_index
                    column.layouts_by_type[column_type].append(layout_index)

    @classmethod
    def of_log(
        cls,
        layouts: LogLayouts,
        dialect: Dialect,
        hints: Hints | None = None,
        known: Layout = (),
    ) -> "TableTypes":
        """Derives a table's types from its log layouts; raises if a hint names an unknown column.

        `known` is the table's layout in the catalog, used to resolve types that are ambiguous in the log.
        """
        typed_layouts = {
            layout_id: dialect.log_layout(columns, known)
            for layout_id, columns in layouts.items()
        }
        types = cls(
            {
                layout_id: dialect.with_hints(layout, hints)
                for layout_id, layout in typed_layouts.items()
            }
        )
        unknown_columns = set(hints or ()) - set(types.names) - set(dict(known))
        if unknown_columns and types.names:
            raise SelectionError(
                f"Hints name columns that the log doesn't have: {sorted(unknown_columns)}"
            )
        return types

    @property
    def names(self) -> list[str]:
        """The names of all columns, in order of appearance."""
        return list(self._columns)

    def convert(
        self,
        rows: DataFrame,
        *passthrough: str,
        fill_tombstones: bool = False,
        stored: Iterable[str] = (),
    ) -> DataFrame:
        """Selects the `passthrough` SQL expressions and typed columns. Null, missing and uncastable cells become null.

        With `fill_tombstones`, null cells in delete rows get their type's placeholder instead. Geometries are
        converted to GeoJSON, with the SRID in `_srid__<name>`; invalid geometries keep their raw text.
        `stored` lists the target table's existing columns; see `resolve_column_names`.
        """
        if len(self.layouts) > 1:
            layout_ids = ", ".join(map(literal, self.layouts))
            rows = rows.withColumn(
                _LAYOUT_NO,
                F.expr(f"int(array_position(array({layout_ids}), layout_id)) - 1"),
            )
        values = rows.selectExpr(
            *passthrough,
            *(column.value_sql(fill_tombstones) for column in self._columns.values()),
        )
        passthrough_names = values.columns[: len(passthrough)]
        target_names = resolve_column_names(self.names, stored, passthrough_names)
        typed = values.toDF(*passthrough_names, *map(target_names.get, self.names))
        for name in (
            target_names[name]
            for name, column in self._columns.items()
            if GEOJSON in column.layouts_by_type
        ):
            cell = F.col(quote(name))
            geometry = decode_geometry(cell)
            typed = typed.withColumns(
                {
                    name: F.coalesce(geometry["geojson"], cell),
                    f"_srid__{name}": geometry["srid"],
                }
            )
        return typed

    @property
    def unfit_count_sql(self) -> str:
        """SQL that counts a row's uncastable cells, for use as a passthrough expression in `convert`."""
        return " + ".join(
            ["0", *(f"int({column.is_unfit_sql})" for column in self._columns.values())]
        )


def find_uncastable_cells(rows: DataFrame, tables: Iterable[TableTypes]) -> DataFrame:
    """Returns each row image once per uncastable cell, with that cell's `column_name` and `cell_text`.

    Joins the images to a lookup of column types, so one scan and one small plan cover any number of tables.
    """
    type_ids: dict[ColumnType, int] = {}
    typed_columns = [
        (layout_id, column_index, name, type_ids.setdefault(column_type, len(type_ids)))
        for types in tables
        for layout_id, layout in types.layouts.items()
        for column_index, (name, column_type) in enumerate(layout)
        if column_type.can_be_unfit
    ]
    schema = "layout_id string, slot int, column_name string, type_no int"
    is_uncastable = {
        type_id: F.isnull(F.expr(column_type.value_sql("cell_text")))
        for column_type, type_id in type_ids.items()
    }
    return (
        skew_join(
            rows,
            create_metadata_df(rows.sparkSession, typed_columns, schema),
            ["layout_id"],
        )
        .withColumn("cell_text", F.get("cells", "slot"))
        .filter(F.isnotnull("cell_text") & case_when("type_no", is_uncastable, False))
        .drop("slot", "type_no")
    )
