"""Tests that compare approximate results with exact ones."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.analytics.estimates import CommenterSketches, estimate_frequent_words
from chartlake.operators.bloom import build_bloom_filter, screen
from chartlake.plans import estimates
from chartlake.tables import AUTHOR, COMMENTS, INGESTION_DATE, COMMENT_TEXT
from tests.support import WEEK_1, WEEK_2, to_multiset, create_df, fetch_sql_rows, values


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    """Provide a dataset that exceeds sketch capacity, or an edge-case one with nulls and ties."""
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_distinct_commenters_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT content_channel_id, {INGESTION_DATE}[:7] AS month, count(*), count(DISTINCT {AUTHOR})
        FROM lake_comments WHERE content_channel_id IS NOT NULL AND {AUTHOR} <> ''
        GROUP BY CUBE (content_channel_id, month)""",
    )
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_commenters(spark, data_dir).collect()
    }
    assert set(estimated) == {row[:3] for row in exact}
    assert all(
        estimated[row[:3]] == pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    )


def test_sketch_updates_are_incremental_and_idempotent(spark, place):
    def make_comments_df(date, *authors):
        rows = (
            {AUTHOR: author, "content_channel_id": "ch", INGESTION_DATE: date}
            for author in authors
        )
        return create_df(spark, COMMENTS, *rows)

    sketches = CommenterSketches(place)
    sketches.update(make_comments_df(WEEK_1, "ann", "bob"))
    week_1_files = sketches.table.read().inputFiles()
    for _ in range(2):
        sketches.update(make_comments_df(WEEK_2, "bob", "cy"))
    assert sketches.table.read([WEEK_1]).inputFiles() == week_1_files
    assert set(values(sketches.estimates(), "comment_count", "author_estimate")) == {
        (4, 3)
    }


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    sorted_views = dict(
        fetch_sql_rows(
            data_dir,
            """SELECT region_code, list(view_count ORDER BY view_count) FROM lake_videos
            WHERE view_count IS NOT NULL GROUP BY ALL""",
        )
    )
    estimated = sorted(estimates.approx_view_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [
        (r, p) for r in sorted(sorted_views) for p in (10, 50, 90, 99)
    ]
    assert estimated == sorted(
        estimated, key=lambda row: (row.region_code, row.view_estimate)
    )
    for region, percentile, count, estimate in estimated:
        views = sorted_views[region]
        rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(views, estimate) + 1
        max_rank = bisect_right(views, estimate)
        assert (
            count == len(views)
            and min_rank <= max_rank
            and min_rank - tolerance <= rank <= max_rank + tolerance
        )


def test_frequent_word_counts_and_top_k_are_within_error_bounds(spark, data_dir):
    exact = defaultdict(Counter)
    estimated = defaultdict(list)
    for month, word, count in fetch_sql_rows(
        data_dir,
        rf"""SELECT *, count(*) FROM (
            SELECT {INGESTION_DATE}[:7] AS month,
                unnest(regexp_extract_all(lower({COMMENT_TEXT}), '[\pL\pN]+')) AS word
            FROM lake_comments) GROUP BY ALL""",
    ):
        exact[month][word] = count
    for row in sorted(estimates.approx_frequent_words(spark, data_dir).collect()):
        estimated[row.ingestion_month].append(row)

    assert set(estimated) == set(exact)
    for month, rows in estimated.items():
        counts, total = exact[month], exact[month].total()
        assert [row.word_rank for row in rows] == list(
            range(1, min(20, len(counts)) + 1)
        )
        assert rows == sorted(rows, key=lambda row: (-row.count_estimate, row.word))
        assert all(row.total_words == total for row in rows)
        assert all(
            abs(row.count_estimate - counts[row.word]) <= 0.0005 * total for row in rows
        )
        min_top_k_count = min(counts.pop(row.word) for row in rows)
        assert max(counts.values(), default=0) <= min_top_k_count + 0.001 * total


def test_month_without_heavy_hitters_is_counted_exactly(spark):
    unique_words_df = spark.range(100_000, numPartitions=2).select(
        F.lit(WEEK_1).alias(INGESTION_DATE),
        F.format_string("w%05d", "id").alias(COMMENT_TEXT),
    )
    estimated_df = estimate_frequent_words(unique_words_df, count=3)
    assert values(estimated_df, "word", "count_estimate") == to_multiset(
        *((f"w0000{n}", 1) for n in range(3))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    is_stored_by_id = dict(
        fetch_sql_rows(
            data_dir,
            """SELECT comment_id, EXISTS (FROM dw_comments w WHERE w.comment_id = l.comment_id)
            FROM lake_comments l WHERE comment_id IS NOT NULL""",
        )
    )
    estimated = estimates.approx_known_comments(spark, data_dir).collect()
    confusion_matrix = Counter(
        (is_stored_by_id.pop(row.comment_id), row.maybe_stored) for row in estimated
    )
    assert not is_stored_by_id
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_bloom_filter_uses_12_bits_per_key_and_matches_nothing_when_empty(spark):
    keys_df = spark.range(10_000).selectExpr("string(id) AS key")
    assert build_bloom_filter(keys_df, "key").count() * 64 == pytest.approx(
        15_000, rel=0.01
    )
    empty_filter_df = build_bloom_filter(keys_df.filter("false"), "key")
    assert screen(keys_df, "key", empty_filter_df, "passes").filter("passes").isEmpty()
