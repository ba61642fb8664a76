"""Audit tests on small synthetic datasets with hand-computed expected results."""

from datetime import timedelta

from tests.support import (
    START,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    to_multiset,
    category_file,
    comment_file,
    comment_item,
    make_raw_file,
    region_list,
    rows_to_dicts,
    video_file,
    video_item,
)


def test_malformed_region_list_reports_all_codes_as_dropped(run_plan):
    versions = [
        region_list("US", "DE", "DE"),
        region_list("DE", "FR", None, minute=1),
        make_raw_file("util/regions.json", "{cut off", minute=2),
    ]
    first, second, third = (START + timedelta(minutes=minute) for minute in range(3))
    assert run_plan("region_list_changes", region_files=versions) == to_multiset(
        (first, "US", "added"),
        (first, "DE", "added"),
        (second, "FR", "added"),
        (second, "US", "dropped"),
        (third, "DE", "dropped"),
        (third, "FR", "dropped"),
    )


def test_missing_category_files_uses_only_latest_region_list(run_plan):
    assert run_plan(
        "missing_category_files",
        region_files=[region_list("JP"), region_list("US", "DE", "FR", "FR", minute=1)],
        category_files=[
            category_file("US", "1"),
            make_raw_file("util/categories/DE.json", ""),
        ],
    ) == to_multiset(("FR", "util/categories/FR.json"))


def test_pending_batches_include_global_chart_for_started_runs(run_plan):
    assert run_plan(
        "pending_chart_batches",
        region_files=[region_list("JP"), region_list("US", minute=1)],
        video_files=[video_file("{cut off"), video_file([], WEEK_2, "GL")],
        comment_files=[comment_file([], WEEK_2), comment_file([], WEEK_3)],
    ) == to_multiset(
        (WEEK_1, "GL", f"raw/{WEEK_1}/GL"), (WEEK_2, "US", f"raw/{WEEK_2}/US")
    )


def test_fetch_gap_requires_reported_comments_and_no_file_in_same_batch(run_plan):
    counts = [
        ("here", "1"),
        ("abroad", "2"),
        ("abroad", " 07"),
        ("lost", "3"),
        ("none", "0"),
    ]
    chart = [
        {"id": video_id, "statistics": {"commentCount": count}}
        for video_id, count in counts
    ]
    assert run_plan(
        "comment_fetch_gaps",
        video_files=[video_file(chart)],
        comment_files=[
            comment_file([comment_item("c1", video_id="here")]),
            comment_file([comment_item("c2", video_id="abroad")], region="DE"),
            comment_file([comment_item("c3", video_id="lost")], WEEK_2),
        ],
    ) == to_multiset(
        (WEEK_1, "US", "abroad", 7, True), (WEEK_1, "US", "lost", 3, False)
    )


def test_required_fields_flags_absent_fields_but_not_empty_values(run_plan):
    empty_fields = dict.fromkeys(
        ["authorDisplayName", "channelId", "textOriginal", "publishedAt"], ""
    )
    videos = video_file([{}])
    comments = comment_file([comment_item("c1", 0, **empty_fields), {}])
    video_fields = (
        "categoryId,channelId,channelTitle,commentCount,defaultLanguage,definition,duration,id,"
        "likeCount,publishedAt,title,viewCount"
    )
    comment_fields = "authorDisplayName,channelId,id,likeCount,publishedAt,textOriginal,totalReplyCount,videoId"
    assert run_plan(
        "raw_required_fields", video_files=[videos], comment_files=[comments]
    ) == to_multiset(
        (videos["path"], 1, "videos", None, video_fields),
        (comments["path"], 1, "comments", "c1", "totalReplyCount"),
        (comments["path"], 2, "comments", None, comment_fields),
    )


def test_duplicate_merge_keys_report_row_and_version_counts(run_plan):
    video_views = [("a", 5), ("b", None), (None, 1)] * 2 + [("a", 9), ("c", 1)]
    rows = rows_to_dicts("video_id view_count", *video_views)
    assert run_plan("repeated_merge_keys", lake_videos=rows) == to_multiset(
        ("a", "US", WEEK_1, 3, 2, 5, 9), ("b", "US", WEEK_1, 2, 1, None, None)
    )


def test_column_profile_counts_nulls_blanks_and_most_frequent_value(run_plan):
    videos = rows_to_dicts(
        "video_title view_count", ("a", 0), ("a", 0), ("A", 0), ("", 1), (" ", None)
    )
    profile = {
        row[1]: row[2:] for row in run_plan("lake_column_profile", lake_videos=videos)
    }
    assert len(profile) == 21
    assert profile["video_title"] == (5, 0, 2, 4, 2)
    assert profile["view_count"] == (5, 1, 0, 2, 3)
    assert profile["channel_id"] == (5, 5, 0, 0, 0)


def test_merge_changes_compare_each_comment_with_its_previous_version(run_plan):
    columns = "comment_id like_count author_comment_original ingestion_date_utc"
    assert run_plan(
        "comment_merge_changes",
        lake_comments=rows_to_dicts(
            columns, ("old", 10, "same", WEEK_3), ("unseen", 1, "", WEEK_1)
        ),
        comment_files=[
            comment_file(
                [comment_item("old", 7, textOriginal="same"), comment_item("new", 1)]
            ),
            comment_file([comment_item("old", 8), comment_item("new")], WEEK_2),
        ],
    ) == to_multiset(
        (WEEK_1, "old", "update", WEEK_3, -3, False),
        (WEEK_2, "old", "update", WEEK_1, 1, True),
        (WEEK_1, "new", "insert", None, None, None),
        (WEEK_2, "new", "update", WEEK_1, None, False),
    )


def test_video_staleness_is_checked_against_latest_run_only(run_plan):
    assert run_plan(
        "warehouse_stale_videos",
        lake_videos=rows_to_dicts(
            "video_id video_title channel_name ingestion_date_utc",
            ("a", "First", "Renamed", WEEK_1),
            ("a", "Second", None, WEEK_2),
            ("b", "Same", "Named", WEEK_1),
            ("unloaded", "Any", None, WEEK_1),
        ),
        dw_videos=rows_to_dicts(
            "video_id video_title channel_name",
            ("a", "First", "Old"),
            ("b", "Same", None),
        ),
    ) == to_multiset(
        ("a", "video_title", "First", "Second", WEEK_2),
        ("b", "channel_name", None, "Named", WEEK_1),
    )


def test_null_foreign_keys_are_reported_as_orphans(run_plan):
    assert run_plan(
        "warehouse_orphans",
        dw_regions=rows_to_dicts("region_code", ("US",)),
        dw_categories=rows_to_dicts("category_key region_code", (1, "US"), (2, "FR")),
        dw_videos=rows_to_dicts(
            "video_id category_key", ("a", 1), ("b", 9), (None, None)
        ),
        dw_video_stats=rows_to_dicts(
            "video_id region_code", ("a", "GL"), ("A", "US"), ("A", "US")
        ),
        dw_comments=rows_to_dicts("video_id", ("a",), (None,)),
    ) == to_multiset(
        ("stats_video", "A", 2),
        ("stats_region", "GL", 1),
        ("comment_video", None, 1),
        ("video_category", "9", 1),
        ("video_category", None, 1),
        ("category_region", "FR", 1),
    )


def test_lake_reconciliation_covers_landed_dates_only(run_plan):
    chart = [
        video_item(*item) for item in (("a", "1"), ("a", "5"), ("b", "2"), ("raw", "1"))
    ]
    assert run_plan(
        "raw_lake_reconcile",
        video_files=[video_file(chart)],
        lake_videos=rows_to_dicts(
            "video_id view_count ingestion_date_utc",
            ("a", 5, WEEK_1),
            ("b", 3, WEEK_1),
            ("lake", 1, WEEK_1),
            ("lake too", 1, WEEK_1),
            ("later", 1, WEEK_2),
        ),
    ) == to_multiset((WEEK_1, 1, 2, 1, 1))


def test_schema_drift_traverses_deep_nesting_and_counts_each_item_once(run_plan):
    nested = 1
    for _ in range(13):
        nested = {"d": nested, "void": None}
    week_1_items = [{"id": "a", "x.y": 1, "x": {"y": [], "empty": {}}, "d": nested}]
    week_2_items = [
        {"id": None, "x": {"y": ""}, "contentDetails": {"contentRating": {}}},
        {},
    ]
    truncated = '{"items": [{"z": 1}'
    files = [
        video_file(week_1_items),
        video_file(week_2_items, WEEK_2),
        video_file(truncated, WEEK_3),
    ]
    assert run_plan("raw_schema_drift", video_files=files) == to_multiset(
        ("id", True, 1, WEEK_1, WEEK_1),
        ("x.y", False, 2, WEEK_1, WEEK_2),
        (".".join("d" * 14), False, 1, WEEK_1, WEEK_1),
        ("contentDetails.contentRating", True, 1, WEEK_2, WEEK_2),
    )
