"""Test reports on small synthetic inputs against hand-computed results."""

from datetime import date

from tests.support import WEEK_1, WEEK_2, WEEK_3, to_multiset, rows_to_dicts, video_file

CATEGORY_COLUMNS = "category_key category_id category_title region_code"


def test_mart_keeps_facts_with_unmatched_dimensions(run_plan):
    assert run_plan(
        "video_stats_mart",
        dw_regions=rows_to_dicts(
            "region_code region_name", ("US", "States"), ("US", "America")
        ),
        dw_categories=rows_to_dicts(CATEGORY_COLUMNS, (1, 10, "Music", "DE")),
        dw_videos=rows_to_dicts(
            "video_id category_key video_title", ("a", None, "A"), ("a", 1, "Z")
        ),
        dw_video_stats=rows_to_dicts(
            "video_id region_code view_count like_count",
            ("a", "US", 5, 2),
            ("a", "US", 9, 1),
            ("b", "GL", None, None),
            (None, "US", 1, 1),
        ),
    ) == to_multiset(
        ("a", "US", WEEK_1, "America", "Z", None, "Music", 9, 2, None),
        ("b", "GL", WEEK_1, None, None, None, None, None, None, None),
    )


def test_top_videos_returns_ten_per_chart_and_breaks_ties_by_id(run_plan):
    chart_rows = [(f"v{n:02}", None, 5) for n in range(12)]
    chart_rows += [
        ("v11", "B", 9),
        ("v11", "A", 9),
        (None, None, 99),
        ("hidden", None, None),
    ]
    rows = rows_to_dicts("video_id video_title view_count", *chart_rows)
    result = run_plan("top_videos_per_chart", lake_videos=rows)
    assert result == to_multiset(
        (WEEK_1, "US", 1, "v11", "A", 9),
        *((WEEK_1, "US", n + 2, f"v{n:02}", None, 5) for n in range(9)),
    )


def test_category_share_groups_unparseable_categories_as_null(run_plan):
    chart_rows = [
        ("a", "010", 1),
        ("a", "20", 4),
        ("b", " 10", 2),
        ("c", "10", None),
        ("d", "", None),
    ]
    assert run_plan(
        "category_share",
        lake_videos=rows_to_dicts("video_id category_id view_count", *chart_rows),
        dw_categories=rows_to_dicts(
            CATEGORY_COLUMNS, (2, 10, "Songs", "US"), (1, 10, "Music", "US")
        ),
    ) == to_multiset(
        (WEEK_1, "US", 10, "Music", 3, 0.75, 6),
        (WEEK_1, "US", None, None, 1, 0.25, None),
    )


def test_blocked_regions_counts_videos_charting_where_blocked(run_plan):
    def create_item(video_id, *blocked_regions):
        return {
            "id": video_id,
            "contentDetails": {"regionRestriction": {"blocked": blocked_regions}},
        }

    files = [
        video_file(
            [
                create_item("a", "DE", "DE", None),
                create_item("b", "DE", "FR"),
                create_item(None, "JP"),
            ]
        ),
        video_file([create_item("a"), create_item("c"), create_item("d")], region="DE"),
    ]
    assert run_plan("blocked_regions", video_files=files) == to_multiset(
        (WEEK_1, "DE", 2, 0.5, 1), (WEEK_1, "FR", 1, 0.25, 0)
    )


def test_region_spread_does_not_count_global_chart_as_country(run_plan):
    chart_rows = [
        ("a", "GL", WEEK_1),
        ("a", "US", WEEK_2),
        ("a", "DE", WEEK_2),
        ("a", "DE", WEEK_3),
        ("a", "FR", WEEK_3),
        ("b", "US", WEEK_1),
        ("b", "US", WEEK_1),
        ("only worldwide", "GL", WEEK_1),
    ]
    rows = rows_to_dicts("video_id region_code ingestion_date_utc", *chart_rows)
    assert run_plan("video_region_spread", lake_videos=rows) == to_multiset(
        ("a", WEEK_2, "DE,US", 3, 2, WEEK_2, -7),
        ("b", WEEK_1, "US", 1, 1, WEEK_1, None),
    )


def test_engagement_cube_uses_latest_row_per_video(run_plan):
    chart_rows = rows_to_dicts(
        "video_id ingestion_date_utc view_count like_count content_duration_seconds",
        ("a", WEEK_1, 999, 1, 5000),
        ("a", WEEK_2, 10, 5, 60),
        ("b", WEEK_1, 30, 0, 61),
        ("no likes", WEEK_1, 7, None, 1),
    )
    bands = {
        "short": (1, 10, 5, 0.5),
        "medium": (1, 30, 0, 0.0),
        "all": (2, 40, 5, 0.125),
    }
    flag_values = ("unknown", "all")
    assert run_plan("engagement_cube", lake_videos=chart_rows) == to_multiset(
        *(
            (band, kids, paid, *bands[band])
            for band in bands
            for kids in flag_values
            for paid in flag_values
        )
    )


def test_time_to_chart_allows_negative_delays_and_uses_discrete_quantiles(run_plan):
    chart_rows = rows_to_dicts(
        "video_id published_date_utc ingestion_date_utc",
        ("a", date(2026, 3, 6), WEEK_1),
        ("b", date(2026, 3, 3), WEEK_1),
        ("b", date(2026, 3, 3), WEEK_2),
        ("c", date(2026, 3, 1), WEEK_1),
        ("d", date(2026, 3, 1), WEEK_2),
        ("undated", None, WEEK_1),
    )
    assert run_plan("time_to_chart", lake_videos=chart_rows) == to_multiset(
        ("US", 4, 3.0, 1, 10, 10)
    )


def test_publish_slots_group_by_language_weekday_and_hour(run_plan):
    sunday = date(2026, 3, 1)
    monday = date(2026, 3, 2)
    chart_rows = rows_to_dicts(
        "video_id default_audio_language published_date_utc published_time_utc view_count",
        ("a", "EN-us", sunday, "23:59:59", 1),
        ("b", "en", sunday, "23:00:00", 4),
        ("b", "de", monday, "05:00:00", 3),
        ("c", "en", monday, "00:00:00", 7),
        ("d", "en", monday, "00:30:00", 7),
        ("e", "", monday, "00:00:00", 2),
    )
    assert run_plan("publish_slots", lake_videos=chart_rows) == to_multiset(
        ("en", 7, 23, 2, 0.5, 2.5),
        ("en", 1, 0, 2, 0.5, 7.0),
        ("unknown", 1, 0, 1, 1.0, 2.0),
    )


def test_rising_hashtags_compare_against_previous_run(run_plan):
    chart_rows = rows_to_dicts(
        "video_id video_title ingestion_date_utc",
        ("a", "#steady #up", WEEK_1),
        ("a", "#Steady #UP #up", WEEK_3),
        ("b", "x#up#néw_1!", WEEK_3),
        ("c", "#up # nothing", WEEK_3),
    )
    assert run_plan("rising_hashtags", lake_videos=chart_rows) == to_multiset(
        (WEEK_3, 1, "up", 3, 1, 2), (WEEK_3, 2, "néw_1", 1, 0, 1)
    )


def test_top_comments_rank_by_likes_then_replies_then_id(run_plan):
    comment_rows = [
        ("a", None, 9),
        ("b", 5, None),
        ("d", 5, 1),
        ("c", 5, 1),
        (None, 99, 0),
    ]
    columns = "video_id comment_id like_count total_replies_count"
    rows = rows_to_dicts(columns, *(("v", *comment) for comment in comment_rows))
    assert run_plan("top_comments_per_video", lake_comments=rows) == to_multiset(
        ("v", 1, "c", None, None, 5, 1),
        ("v", 2, "d", None, None, 5, 1),
        ("v", 3, "b", None, None, 5, None),
    )


def test_duplicate_chart_rows_do_not_inflate_comment_counts(run_plan):
    comment_rows = [
        ("a", "ann", 1),
        ("a", "ann", None),
        ("a", "", 2),
        ("uncharted", "bo", 9),
    ]
    assert run_plan(
        "video_comment_summary",
        lake_videos=rows_to_dicts(
            "video_id comment_count", ("a", 1), ("a", 2), ("b", 0)
        ),
        lake_comments=rows_to_dicts(
            "video_id author_display_name like_count", *comment_rows
        ),
    ) == to_multiset(("a", 2, 3, 1, 3, 0, 1.5), ("b", 0, 0, 0, 0, 0, None))


def test_copied_comments_require_twenty_characters_and_three_videos(run_plan):
    # These comments are synthetic.
    copied_text = "visit my own channel"
    first_date = date(2026, 3, 1)
    last_date = date(2026, 3, 2)
    comment_rows = rows_to_dicts(
        "video_id author_display_name author_comment_original published_date_utc",
        ("a", "ann", " Visit my\n own\tchannel ", last_date),
        ("b", "Ann", copied_text, first_date),
        ("c", "", copied_text.upper(), None),
        (None, "ann", copied_text, None),
        *((video, "bo", copied_text[:19], first_date) for video in "abc"),
        *((video, "bo", copied_text + "s", first_date) for video in "aab"),
    )
    assert run_plan("copied_comments", lake_comments=comment_rows) == to_multiset(
        (copied_text, 4, 3, 2, first_date, last_date)
    )
