"""Schema evolution: matching columns by name, appending new columns and widening numeric types."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tablesync.errors import SchemaConflictError
from tablesync.functions.column_types import MAX_DECIMAL_DIGITS
from tablesync.functions.sql import quote

# Decimal digits needed to hold every value of each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FITS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}


def _integer_digits_and_scale(data_type: DataType) -> tuple[int, int] | None:
    """Return the integer digits and scale of an exact numeric type, or None for other types."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return (_INTEGER_DIGITS[data_type], 0) if data_type in _INTEGER_DIGITS else None


def wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return a common type that both types widen to losslessly, or None if there is none."""
    if left.simpleString() == right.simpleString():
        return left
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    if _integer_digits_and_scale(left) and _integer_digits_and_scale(right):
        int_digits, scale = map(
            max, _integer_digits_and_scale(left), _integer_digits_and_scale(right)
        )
        return (
            DecimalType(int_digits + scale, scale)
            if int_digits + scale <= MAX_DECIMAL_DIGITS
            else None
        )
    return DoubleType() if {left, right} <= _FITS_DOUBLE else None


def evolve_schema(
    stored: StructType, load: StructType, conflicts_to_text: bool = False
) -> StructType:
    """Merge a load's schema into the stored schema, retaining dropped columns and appending new ones.

    Types with no lossless common type raise `SchemaConflictError`, or become strings if `conflicts_to_text` is set.
    """
    column_types = {field.name: field.dataType for field in stored}
    for field in load.toNullable():
        current_type = column_types.get(field.name, field.dataType)
        widened_type = wider_type(current_type, field.dataType)
        if widened_type is None and not conflicts_to_text:
            type_change = (
                f"from {current_type.simpleString()} to {field.dataType.simpleString()}"
            )
            raise SchemaConflictError(
                f"Column {field.name} cannot change {type_change} without loss"
            )
        column_types[field.name] = (
            StringType() if widened_type is None else widened_type
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match `schema` exactly. Missing columns and failed casts become null."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    source_types = df.dtypes
    if source_types == list(target_types.items()):
        return df
    mismatched_cols = [
        name
        for name, data_type in source_types
        if target_types.get(name, data_type) != data_type
    ]
    casts = {
        name: F.col(quote(name)).try_cast(target_types[name])
        for name in mismatched_cols
    }
    # Drop extra columns first, or Spark would match one that differs from a target column only by case.
    extra_cols = [name for name, _ in source_types if name not in target_types]
    return df.withColumns(casts).drop(*extra_cols).to(target_schema.toNullable())


def widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to its table's evolved schema.

    Trailing zeros are trimmed when casting a decimal to a string, so the result does not depend on any
    intermediate widening of the column.
    """
    string_casts = {
        field.name: F.expr(_decimal_to_string_sql(field.name))
        for field in df.schema
        if _should_trim_zeros(field.dataType, schema[field.name].dataType)
    }
    return conform_to_schema(
        df.withColumns(string_casts) if string_casts else df, schema
    )


def widening_sql(source_schema: StructType, target_schema: StructType) -> list[str]:
    """Build the SQL select list equivalent to `widen_to_schema`, for rows written with an earlier schema."""

    def build_cast_sql(field: StructField) -> str:
        in_source = field.name in source_schema.names
        if in_source and _should_trim_zeros(
            source_schema[field.name].dataType, field.dataType
        ):
            return _decimal_to_string_sql(field.name)
        type_ddl = (
            StructType([StructField("value", field.dataType)])
            .toDDL()
            .removeprefix("value ")
        )
        return f"try_cast({quote(field.name) if in_source else 'NULL'} AS {type_ddl})"

    return [
        f"{build_cast_sql(field)} AS {quote(field.name)}" for field in target_schema
    ]


def _should_trim_zeros(source_type: DataType, target_type: DataType) -> bool:
    return bool(getattr(source_type, "scale", 0)) and target_type == StringType()


def _decimal_to_string_sql(column_name: str) -> str:
    return f"regexp_replace(try_cast({quote(column_name)} AS string), '[.]?0+$', '')"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
