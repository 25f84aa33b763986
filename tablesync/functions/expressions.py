"""General-purpose expressions: typed nulls, collection literals, conditionals and binary search."""

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str

MIN_LONG = -(1 << 63)
MAX_LONG = (1 << 63) - 1


def typed_null(data_type: DataType | str) -> Column:
    """Return a null literal cast to `data_type`, so that it can be written to a file."""
    return F.lit(None).cast(data_type)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sending it to the JVM in one call instead of one per element as `lit` does."""
    return F.parse_json(F.lit(json.dumps(value))).cast(data_type)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike `/`, this avoids a conversion to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def case_when(
    value: ColumnOrName, cases: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map `value` to a column or literal using `cases`, falling back to `default`."""
    if not cases:
        return F.lit(default)
    case_args = (F.lit(item) for pair in cases.items() for item in pair)
    return F.call_function("decode", value, *case_args, F.lit(default))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and pass it to `func`. Spark would otherwise recompute it per reference."""
    return F.get(F.transform(F.array(value), func), 0)


def count_at_most(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements <= `value` by binary search in an ascending array of at most `max_size` elements."""
    steps = collection_literal(
        [1 << bit for bit in reversed(range(max_size.bit_length()))], "array<int>"
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return F.when(
                F.try_element_at(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return evaluate_once(value, binary_search)
