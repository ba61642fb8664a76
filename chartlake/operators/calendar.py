"""Helpers for a table's run dates. There is at most one per day, so they are safe to collect."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.tables import INGESTION_DATE


def collect_run_dates(
    df: DataFrame, date_col: str | Column = INGESTION_DATE
) -> list[str]:
    """Return the distinct run dates in `df` in ascending order."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def filter_by_dates(df: DataFrame, dates: Collection[str] | None) -> DataFrame:
    """Return the rows ingested on `dates`, or all rows if `dates` is None."""
    return df if dates is None else df.filter(F.col(INGESTION_DATE).isin(*dates))


def date_array(dates: Sequence[str]) -> Column:
    """Return `dates` as a literal of type `array<string>`, even when empty."""
    return F.lit(list(dates)).cast("array<string>")


def run_number(date_col: Column, dates: Sequence[str]) -> Column:
    """Return the 1-based index of `date_col` in `dates`, numbering runs without calendar gaps."""
    return F.array_position(date_array(dates), date_col)
