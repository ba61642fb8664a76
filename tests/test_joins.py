"""Test joins, set operators and merges against plain Python and native Spark joins."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from chartlake.operators.joins import (
    LOOKUP_MODES,
    as_of_join,
    join_on_keys,
    lookup,
    find_missing_rows,
)
from chartlake.operators.sets import difference, union_all
from chartlake.operators.skew import SALT, HotKeys
from tests.support import to_multiset, get_executed_plan, table, values


@pytest.fixture
def skewed(shuffling_spark):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return shuffling_spark.range(18_000, numPartitions=4).selectExpr(key_expr, "id")


@pytest.mark.parametrize(
    ("how", "keys"),
    [
        ("inner", [1, 1]),
        ("LEFT_OUTER", [1, 1, 2, None]),
        ("right", [1, 1, 3, None]),
        ("outer", [1, 1, 2, 3, None, None]),
        ("leftsemi", [1]),
        ("left_anti", [2, None]),
    ],
)
def test_join_returns_key_columns_once_and_never_matches_nulls(spark, how, keys):
    left_df = table(spark, key=[1, 2, None])
    right_df = table(spark, key=[1, 1, 3, None])
    assert values(join_on_keys(left_df, right_df, ["key"], how)) == to_multiset(*keys)


@pytest.mark.parametrize(("keys", "how"), [([], "inner"), (["key"], "cross")])
def test_join_rejects_cartesian_product(spark, keys, how):
    df = table(spark, key=[1])
    with pytest.raises(ValueError):
        join_on_keys(df, df, keys, how)


def test_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(table(spark, key=[1]), table(spark, key=["1"]), ["key"])


def test_salting_splits_hot_keys_into_buckets_smaller_than_a_partition(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    bucket_sizes = values(hot_keys.salt(skewed), "key", SALT)
    assert {key for key, salt in bucket_sizes if salt} == {0, None}
    assert max(bucket_sizes.values()) < 18_000 / 8


def test_salting_distributes_exact_duplicates(shuffling_spark):
    duplicates_df = shuffling_spark.range(16_000, numPartitions=16).select(
        F.lit("same").alias("key")
    )
    bucket_sizes = values(HotKeys.find(duplicates_df, ["key"]).salt(duplicates_df))
    assert max(bucket_sizes.values()) <= 16_000 / 4


def test_uniform_distribution_has_no_hot_keys(shuffling_spark):
    assert not HotKeys.find(
        shuffling_spark.range(18_000).selectExpr("id % 100 AS key"), ["key"]
    )


@pytest.mark.parametrize("how", LOOKUP_MODES)
def test_salted_lookup_matches_native_join(skewed, how):
    lookup_df = table(skewed.sparkSession, key=[0, 0, 1, -5, None], name=list("abcde"))
    salted_df = lookup(skewed, lookup_df, ["key"], how)
    assert SALT in get_executed_plan(salted_df)
    assert values(salted_df) == values(skewed.join(lookup_df, "key", how))


def test_salted_lookup_applies_extra_join_condition(skewed):
    lookup_df = table(skewed.sparkSession, key=[0, 1], below=[4, 1])
    joined_df = lookup(skewed, lookup_df, ["key"], where=F.col("id") < F.col("below"))
    assert values(joined_df, "below") == Counter({(4,): 2, (None,): 17_998})


def test_find_missing_rows_preserves_duplicates_and_null_keys(spark):
    incoming_df = table(spark, a=[1, 1, 1, None], b=["x", "y", "y", "x"])
    existing_df = table(spark, a=[1, 1, None], b=["x", "x", "x"])
    assert values(
        find_missing_rows(incoming_df, existing_df, ["a", "b"])
    ) == to_multiset((1, "y"), (1, "y"), (None, "x"))


def test_difference_is_distinct_and_null_safe(spark):
    df = table(spark, a=[1, 1, None, 2])
    assert values(
        difference(df, table(spark, other=[1, 1], a=[2, None]))
    ) == to_multiset(1)


def test_union_matches_columns_by_name_and_fills_missing_with_null(spark):
    dfs = [table(spark, a=[1], b=[2]), table(spark, B=[3], a=[4]), table(spark, a=[5])]
    assert values(union_all(dfs)) == to_multiset((1, 2), (4, 3), (5, None))


def test_as_of_join_matches_latest_snapshot_on_or_before_row_date(spark):
    days = [date(2026, 3, day) for day in (3, 4, 10, 11, 30)]
    df = table(
        spark, key=["a"] * 6 + ["b", None], day=[*days, None, days[-1], days[-1]]
    )
    snapshots_df = table(
        spark,
        key=["a", "a", None],
        taken=["2026-03-11", "2026-03-04", "2026-03-04"],
        n=[2, 1, 9],
    )
    expected = zip(df.collect(), [None, 1, 1, 2, 2, None, None, None])
    joined_df = as_of_join(df, snapshots_df, ["key"], "day", "taken")
    assert values(joined_df, "key", "day", "n") == to_multiset(
        *((*row, n) for row, n in expected)
    )


@pytest.fixture
def stored(spark):
    return table(spark, key=[1, 1, 2, 3, None], n=[10, 11, 20, 30, 40])


@pytest.fixture
def incoming(spark):
    return table(spark, key=[1, 2, 4, None, None], n=[None, 21, 5, 6, 7])


NON_CONFLICTING_ROWS = [(3, 30), (4, 5), (None, 40), (None, 6), (None, 7)]


def test_null_keys_are_salted_without_hot_key_detection(spark):
    df = spark.range(1000).selectExpr("if(id % 2 = 0, string(id), NULL) AS key", "id")
    salted_df = HotKeys.only_null(df, ["key"]).salt(df)
    assert len(values(salted_df.filter("key IS NULL"), SALT)) == 8
    assert set(values(salted_df.filter("key IS NOT NULL"), SALT)) == {(0,)}
