"""Top-N rows per group.

Spark plans a filter on `row_number` as a window group limit before and after the shuffle. Each input
partition sends only its local top rows per group, so a skewed group is never sent whole to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based rank in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group by `order`. Null keys form their own group.

    `order` should break all relevant ties, otherwise a retried task may pick a different row.
    """
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def descending_nulls_last(*columns: str) -> list[Column]:
    """Return a descending, nulls-last sort expression for each column."""
    return [F.desc_nulls_last(column) for column in columns]
