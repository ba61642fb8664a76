"""Column expressions for parsing and bucketing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_BUCKETS_PER_DOUBLING = 64


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse `text` as an integer, allowing a sign, leading zeros and surrounding spaces.

    Return null for any other input, or if the value overflows `data_type`.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def magnitude(number: Column) -> Column:
    """Map `number` to an order-preserving logarithmic bucket about one percent wide.

    All 64-bit numbers fit in about 8,000 buckets, so no scan is needed to compute the boundaries.
    """
    value = number.cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return number - F.pmod(number, F.lit(step))
