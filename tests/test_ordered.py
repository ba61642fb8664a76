"""Test bucketed ranks, running totals and medians against plain Python."""

import random
from collections import defaultdict
from datetime import date
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from chartlake.analytics.comments import sessionize_comments
from chartlake.functions.numbers import floor_to
from chartlake.operators import ordered
from chartlake.operators.ordered import (
    exact_median,
    with_lag,
    with_exclusive_running_sum,
)
from chartlake.operators.ranking import (
    first_row_per_group,
    descending_nulls_last,
    ascending_nulls_last,
    top_n_per_group,
)
from tests.support import to_multiset, get_executed_plan, table, values

RNG = random.Random(3)
GROUPS = {
    "large": sorted(RNG.sample(range(-500, 5000), 1500)),
    "odd": [1, 2, 900],
    "even": [-7, 10**12],
    "single": [5],
}


def create_groups_df(spark, groups):
    pairs = [(key, number) for key, numbers in groups.items() for number in numbers]
    keys, numbers = zip(*random.Random(4).sample(pairs, len(pairs)))
    return table(spark, key=keys, n=numbers)


def test_exclusive_running_sum_carries_across_buckets(spark):
    n = F.col("n")
    totals_df = with_exclusive_running_sum(
        create_groups_df(spark, GROUPS), "total", n, ["key"], [n], floor_to(n, 50)
    )
    assert values(totals_df) == to_multiset(
        *(
            (key, *pair)
            for key, numbers in GROUPS.items()
            for pair in zip(numbers, accumulate(numbers, initial=0))
        )
    )


@pytest.mark.parametrize("bucket_bits", [0, 3, 17])
def test_lag_crosses_bucket_boundaries(shuffling_spark, monkeypatch, bucket_bits):
    monkeypatch.setattr(ordered, "_ROWS_PER_BUCKET_BITS", bucket_bits)
    lagged_df = with_lag(
        create_groups_df(shuffling_spark, GROUPS), "previous", "n", ["key"], ["n"]
    )
    assert "_bucket" in get_executed_plan(lagged_df)
    assert values(lagged_df) == to_multiset(
        *(
            (key, *pair)
            for key, numbers in GROUPS.items()
            for pair in zip(numbers, [None, *numbers])
        )
    )


def test_median_is_exact_with_ties_and_even_counts(spark):
    groups = GROUPS | {
        "ties": [3, 3, 3, 8],
        "split ties": [3, 3, 8, 8],
        "close": [9000, 9001],
    }
    assert values(
        exact_median(create_groups_df(spark, groups), ["key"], "n")
    ) == to_multiset(
        *((key, len(numbers), median(numbers)) for key, numbers in groups.items())
    )


def test_ranking_sorts_nulls_last_and_groups_null_keys(spark):
    df = table(spark, key=["a", "a", "a", None, None], n=[None, 1, 2, 3, 4])
    assert values(
        first_row_per_group(df, ["key"], ascending_nulls_last("n"))
    ) == to_multiset(("a", 1), (None, 3))
    assert values(
        top_n_per_group(df, ["key"], descending_nulls_last("n"), 2, "rank")
    ) == to_multiset(("a", 2, 1), ("a", 1, 2), (None, 4, 1), (None, 3, 2))


def test_sessionization_of_high_volume_author_matches_sequential_scan(shuffling_spark):
    rng = random.Random(5)
    timestamps = defaultdict(list)
    for author, count in (("bot", 3000), ("ann", 60)):
        gaps = rng.choices([0, 1, 29, 30, 31, 59, 61], k=count)
        timestamps[author] = [ts % 86400 for ts in accumulate(gaps)]
    events = [(author, ts) for author in timestamps for ts in timestamps[author]]
    comments_df = table(
        shuffling_spark,
        author_display_name=[author for author, _ in events],
        published_date_utc=[date(1970, 1, 1)] * len(events),
        published_time_utc=[
            f"{ts // 3600:02}:{ts // 60 % 60:02}:{ts % 60:02}" for _, ts in events
        ],
        video_id=[f"v{ts % 3}" for _, ts in events],
    )

    expected = []
    for author in timestamps:
        sessions = []
        for ts in sorted(timestamps[author]):
            if not sessions or ts - sessions[-1][-1] > 30:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (author, s[0], s[-1], len(s), len({t % 3 for t in s})) for s in sessions
        ]

    sessions_df = sessionize_comments(comments_df, gap_seconds=30)
    assert "slot" in get_executed_plan(sessions_df)
    epoch_seconds_df = sessions_df.withColumns(
        {column: F.unix_seconds(column) for column in ("started_at", "ended_at")}
    )
    assert values(epoch_seconds_df) == to_multiset(*expected)
