"""Test reports and audits against hand-computed results. All data is synthetic."""

from datetime import date, timedelta

import pytest

from chartlake.analytics import channels, charts, comments, spam, videos
from chartlake.jobs.marts import build_video_history
from chartlake.quality import drift, join_modes, lake, raw
from chartlake.quality.compare import compare_tables
from chartlake.tables import (
    AUTHOR,
    COMMENTS,
    INGESTION_DATE,
    LAKE_VIDEOS,
    RAW_FILES,
    COMMENT_TEXT,
)
from tests.support import (
    to_multiset,
    comment_file,
    comment_item,
    create_df,
    values,
    video_file,
    video_item,
)

WEEKS = [str(date(2026, 1, 7) + timedelta(weeks=i)) for i in range(8)]


def rows(spark, spec, columns, *records):
    return create_df(spark, spec, *(dict(zip(columns, row)) for row in records))


def create_weekly_charts(spark, *weekly_video_ids):
    """Create one region's weekly charts, each from a string of single-letter video IDs."""
    entries = (
        (video, week) for week, chart in zip(WEEKS, weekly_video_ids) for video in chart
    )
    return rows(spark, LAKE_VIDEOS, ("video_id", INGESTION_DATE), *entries)


def test_streak_spans_missing_run_but_ends_when_video_leaves_chart(spark):
    result_df = charts.compute_streaks(
        create_weekly_charts(spark, "aa", "", "a", "b", "a")
    ).drop("region_code")
    assert values(result_df) == to_multiset(
        ("a", 1, WEEKS[0], WEEKS[2], 2, False),
        ("a", 2, WEEKS[4], WEEKS[4], 1, True),
        ("b", 1, WEEKS[3], WEEKS[3], 1, False),
    )


def test_turnover_distinguishes_returns_from_debuts(spark):
    result_df = charts.compute_turnover(create_weekly_charts(spark, "ab", "bc", "abd"))
    assert values(result_df, "stayed", "debuted", "returned", "dropped") == to_multiset(
        (0, 2, 0, 0), (1, 1, 0, 1), (1, 1, 1, 1)
    )


def test_cohort_retention_includes_zero_retention_periods(spark):
    result_df = videos.compute_cohort_retention(
        create_weekly_charts(spark, "ab", "c", "a")
    ).filter("cohort_size = 2")
    assert values(result_df, "days_after", "retention") == to_multiset(
        (0, 1.0), (7, 0.0), (14, 0.5)
    )


def test_chart_positions_follow_page_number_and_deduplicate_without_gaps(spark):
    def create_page(video_ids, week_index, page_number):
        return video_file(
            [video_item(video) for video in video_ids],
            WEEKS[week_index],
            number=page_number,
        )

    pages = [
        create_page("ca", 0, 10),
        create_page(["a", None, "b"], 0, 9),
        create_page("", 1, 1),
        create_page("cd", 2, 1),
    ]
    result_df = charts.compute_chart_positions(create_df(spark, RAW_FILES, *pages))
    assert values(result_df, "video_id", "chart_rank", "places_gained") == to_multiset(
        ("a", 1, None), ("b", 2, None), ("c", 3, None), ("c", 1, 2), ("d", 2, None)
    )


def test_view_concentration_for_three_channels(spark):
    entries = [
        ("a", "x", 1),
        ("b", "y", 1),
        ("c", "z", 5),
        ("c", "z", 4),
        ("d", "z", 3),
    ]
    videos_df = rows(
        spark, LAKE_VIDEOS, ("video_id", "channel_id", "view_count"), *entries
    )
    result_df = channels.compute_view_concentration(videos_df)
    assert result_df.first()[2:] == pytest.approx((3, 0.8, 0.66, 14 / 30))


def test_tied_channels_share_rank_and_next_rank_is_skipped(spark):
    entries = [("a", "x"), ("b", "x"), ("c", "y"), ("d", "y"), ("e", "z"), ("e", "z")]
    result_df = channels.build_leaderboard(
        rows(spark, LAKE_VIDEOS, ("video_id", "channel_id"), *entries)
    )
    assert values(result_df, "channel_id", "channel_rank") == to_multiset(
        ("x", 1), ("y", 1), ("z", 3)
    )


def test_video_history_creates_new_version_when_title_reverts(spark):
    snapshots = zip("vvvv", WEEKS, ["Old", "Old", None, "Old"])
    result_df = build_video_history(
        rows(
            spark, LAKE_VIDEOS, ("video_id", INGESTION_DATE, "video_title"), *snapshots
        )
    )
    assert values(
        result_df, "version", "video_title", "valid_from", "valid_to"
    ) == to_multiset(
        (1, "Old", WEEKS[0], WEEKS[2]),
        (2, None, WEEKS[2], WEEKS[3]),
        (3, "Old", WEEKS[3], None),
    )


def test_channel_specific_keywords_outrank_common_words(spark):
    comment_rows = [("x", "The oboe, the OBOE, the end"), ("y", "the " * 6)]
    result_df = comments.extract_channel_keywords(
        rows(spark, COMMENTS, ("content_channel_id", COMMENT_TEXT), *comment_rows)
    )
    assert values(result_df, "channel_id", "word_rank", "word", "score") == to_multiset(
        ("x", 1, "oboe", 2.0), ("x", 2, "the", 1.0), ("y", 1, "the", 4.0)
    )


def test_spam_rings_link_authors_transitively(spark):
    first_text = "visit my page for free gifts"
    second_text = "this message is pasted as well"
    comment_rows = [
        ("cy", first_text),
        ("bob", f" {first_text.upper()}\n"),
        ("bob", second_text),
        ("ann", second_text),
    ]
    result_df = spam.find_spam_rings(
        rows(
            spark,
            COMMENTS,
            (AUTHOR, COMMENT_TEXT),
            *comment_rows,
            ("ann", "nice"),
            ("dee", "nice"),
        )
    )
    assert values(result_df) == to_multiset(
        *((author, "ann", 3) for author in ("ann", "bob", "cy"))
    )


def test_volume_alert_baseline_uses_earlier_non_missing_charts(spark):
    result_df = lake.chart_volume_alerts(
        create_weekly_charts(spark, "abcdef", "abc", "", "ab", "ab")
    )
    assert values(result_df, "run_date", "alert", "usual_count") == to_multiset(
        (WEEKS[2], "missing", 4.5), (WEEKS[3], "short", 4.5)
    )


def test_decreasing_counts_compare_against_last_non_null_value(spark):
    snapshots = zip("vvvv", WEEKS, [10, None, 7, 7])
    result_df = lake.find_decreasing_counts(
        rows(spark, LAKE_VIDEOS, ("video_id", INGESTION_DATE, "like_count"), *snapshots)
    )
    assert values(result_df) == to_multiset(
        ("v", WEEKS[2], "like_count", 7, WEEKS[0], 10)
    )


def test_duplicate_keys_fan_out_except_in_semi_and_anti_joins(spark):
    columns = ("video_id", "view_count")
    left_df = rows(spark, LAKE_VIDEOS, columns, ("a", 1), ("a", 2), (None, 4))
    right_df = rows(spark, LAKE_VIDEOS, columns, *[("a", 10)] * 3, (None, 100))
    assert values(
        join_modes.join_mode_totals(left_df, right_df).drop(
            INGESTION_DATE, "region_code"
        )
    ) == to_multiset(
        ("inner", 6, 9, 60),
        ("left", 7, 13, 60),
        ("right", 7, 9, 160),
        ("full", 8, 13, 160),
        ("semi", 2, 3, None),
        ("anti", 1, 4, None),
    )


def test_compare_tables_uses_distinct_values_per_key(spark):
    columns = ("comment_id", COMMENT_TEXT)
    old_df = rows(
        spark,
        COMMENTS,
        columns,
        ("same", None),
        ("same", None),
        ("null", None),
        ("x", ""),
    )
    new_df = rows(
        spark, COMMENTS, columns, ("same", None), ("null", ""), ("y", ""), ("z", "")
    )
    result_df = compare_tables(
        {"old": old_df, "new": new_df}, ["comment_id"], [COMMENT_TEXT]
    ).drop(INGESTION_DATE)
    expected = {"only_old": 1, "only_new": 2, "equal_keys": 1, "different_keys": 1}
    assert result_df.first().asDict() == expected


def test_schema_drift_recurses_into_objects_but_not_arrays_or_ratings(spark):
    item = {
        "id": "v",
        "a": {
            "b": {"c": {"d": {"e": {"f": 0}}}},
            "empty": {},
            "null": None,
            "list": [{"x": 1}],
        },
        "contentDetails": {"contentRating": {}},
    }
    result_df = drift.detect_schema_drift(
        create_df(spark, RAW_FILES, video_file([item, {"id": "w"}]))
    )
    assert values(result_df, "field_path", "declared", "item_count") == to_multiset(
        ("id", True, 2),
        ("contentDetails.contentRating", True, 1),
        ("a.b.c.d.e.f", False, 1),
        ("a.list", False, 1),
    )


def test_unparseable_values_exclude_missing_values(spark):
    items = [
        video_item("a", "12x"),
        video_item("b", "12x"),
        video_item("c"),
        video_item("d", "7"),
    ]
    result_df = raw.find_unparseable_values(
        create_df(spark, RAW_FILES, video_file(items)), "videos"
    )
    assert values(result_df, "field_name", "raw_value", "item_count") == to_multiset(
        ("viewCount", "12x", 2)
    )


def test_video_fetched_for_three_regions_has_two_duplicate_fetches(spark):
    items = [comment_item("c1"), comment_item("c2")]
    files = [comment_file(items, region=region) for region in ("US", "DE", "GL")]
    files.append(comment_file([comment_item("c3", video_id="v2")], number=2))
    result_df = raw.count_duplicate_comment_fetches(create_df(spark, RAW_FILES, *files))
    assert result_df.first()[1:] == (4, 2, 3, 0.5)
