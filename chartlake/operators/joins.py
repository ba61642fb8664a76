"""Equi-joins on same-named key columns. Keys appear once in the output, and nulls never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.arguments import check_choice
from chartlake.operators.sizes import fits_broadcast
from chartlake.operators.skew import SALT, HotKeys

JOIN_MODES = ("inner", "left", "right", "full", "semi", "anti")
LOOKUP_MODES = ("inner", "left", "semi", "anti")

_JOIN_MODE_ALIASES = {
    "leftouter": "left",
    "rightouter": "right",
    "outer": "full",
    "fullouter": "full",
    "leftsemi": "semi",
    "leftanti": "anti",
}


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using one of `JOIN_MODES` or any of its Spark aliases."""
    if not keys:
        raise ValueError("a join needs at least one key")
    normalized_how = how.lower().replace("_", "")
    mode = check_choice(
        "join mode", _JOIN_MODE_ALIASES.get(normalized_how, how), JOIN_MODES
    )
    return left.join(right, list(keys), mode)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key.

    `how` is one of `LOOKUP_MODES`. Rows match if their keys are equal and `where` is true.

    If either side is within the broadcast threshold, no salting is needed. Otherwise the hot keys
    of `df` are salted. Adaptive query execution cannot replace this: it does not split a skewed
    join whose other side comes directly from an aggregation on the key. Unless `hot` is provided,
    detecting hot keys costs an extra scan of `df`, so it should be materialized or cheap to compute.
    """
    how = check_choice("lookup mode", how, LOOKUP_MODES)
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    if hot is None and not fits_broadcast(lookup_df):
        hot = HotKeys.find(df, keys)
    if hot:
        df, lookup_df, keys = hot.salt(df), hot.repeat(lookup_df), [*keys, SALT]
    if where is None:
        return join_on_keys(df, lookup_df, keys, how).drop(SALT)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        *(F.col(key) == F.col(alias) for key, alias in aliases.items()),
        where,
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        SALT, *aliases.values()
    )


def find_missing_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `existing`, keeping duplicates and all null-key rows.

    If the keys of `df` are `unique`, only the null key can be hot, so hot key detection is skipped.
    """
    existing_keys = prefilter_by_batch_keys(
        existing.select(*keys).dropna(), df, keys
    ).distinct()
    hot = HotKeys.only_null(df, keys) if unique else None
    return lookup(df, existing_keys, keys, "anti", hot=hot).selectExpr(*df.columns)


def select_join_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys for a semi or anti join, allowing a broadcast only if the whole batch fits.

    The planner estimates a column's size as a fixed fraction of the compressed file size. This
    badly underestimates ID columns, which could reach the driver at many times the broadcast
    threshold.
    """
    batch_keys = batch.select(*keys)
    return batch_keys if fits_broadcast(batch) else batch_keys.hint("merge")


def is_small_batch(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the batch's keys are small enough to broadcast while `existing` is not."""
    return not fits_broadcast(existing) and fits_broadcast(batch.select(*keys))


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows whose key appears in the batch.

    For a small batch, unmatched rows are dropped during the scan to keep them out of later shuffles.
    """
    if is_small_batch(batch, existing, keys):
        return join_on_keys(existing, batch.select(*keys), keys, "semi")
    return existing


def with_group_size(df: DataFrame, key: str, output: str) -> DataFrame:
    """Add the row count per key. Unlike a window, this never moves a whole group to one task."""
    sizes = df.groupBy(key).agg(F.count("*").alias(output))
    return lookup(df, sizes, [key]).select(*df.columns, output)


def as_of_join(
    df: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    date_col: str,
    snapshot_date_col: str,
) -> DataFrame:
    """Join each row to its key's latest snapshot on or before `date_col`, or nulls if none exists.

    `snapshots` has one row per key and date, valid until the next snapshot. Validity intervals do
    not overlap, so the join never duplicates a row or needs to sort all of a key's rows together.
    """
    start = F.col(snapshot_date_col).cast("date")
    intervals = snapshots.withColumns(
        {
            "_from": start,
            "_until": F.lead(start).over(Window.partitionBy(*keys).orderBy(start)),
        }
    )
    row_date, end = F.col(date_col), F.col("_until")
    in_interval = (F.col("_from") <= row_date) & (end.isNull() | (row_date < end))
    return lookup(df, intervals, keys, where=in_interval).drop("_from", "_until")
