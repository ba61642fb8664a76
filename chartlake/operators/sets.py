"""Set operations on DataFrames. Unlike in a join, nulls compare as equal."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def difference(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `other`, comparing on the columns of `df`.

    Both sides go through a single aggregation, which deduplicates map-side before the shuffle.
    """
    flagged = df.withColumn("_known", F.lit(False)).union(
        other.select(*df.columns, F.lit(True))
    )
    return (
        flagged.groupBy(*df.columns)
        .agg(F.bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )
