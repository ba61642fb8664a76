"""Column expressions for maps, arrays and structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_key(mapping: Column) -> Column:
    """Return the map's first key in document order, or null if the map is empty."""
    return F.get(F.map_keys(mapping), 0)


def first_value(mapping: Column) -> Column:
    """Return the map's first value in document order, or null if the map is empty."""
    return F.get(F.map_values(mapping), 0)


def named_struct(**fields: Column) -> Column:
    """Build a struct, using the keyword argument names as field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` reuses it."""
    return F.transform(F.array(value), func)[0]
