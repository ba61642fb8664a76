"""Tests for flattening raw JSON into rows. All documents, valid or malformed, are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chartlake.jobs.flatten import flatten_categories, flatten_comments, video_rows
from chartlake.sources.documents import count_items, is_json, read_items
from chartlake.tables import COMMENTS, LAKE_CATEGORIES, LAKE_VIDEOS, RAW_FILES
from tests.support import (
    WEEK_1,
    WEEK_2,
    to_multiset,
    category_file,
    comment_file,
    comment_item,
    create_df,
    table,
    values,
    video_file,
    video_item,
)


def test_every_declared_video_field_maps_to_its_column(spark):
    item = {
        "id": "v1",
        "undeclared": {"is": ["ignored"]},
        "snippet": {
            "categoryId": "07",
            "publishedAt": "2026-03-01T01:00:00+05:30",
            "channelId": "ch1",
            "title": " A title ",
            "channelTitle": "A channel",
            "defaultLanguage": "de",
            "liveBroadcastContent": "none",
            "defaultAudioLanguage": "de-AT",
        },
        "contentDetails": {
            "duration": "PT1H2M3S",
            "definition": "hd",
            "contentRating": {"zRating": "12", "aRating": "16"},
        },
        "status": {"madeForKids": False},
        "statistics": {
            "viewCount": "5000000000",
            "likeCount": "9",
            "commentCount": "2",
        },
        "paidProductPlacementDetails": {"hasPaidProductPlacement": True},
    }
    files_df = create_df(spark, RAW_FILES, video_file([item], WEEK_2, "AT"))
    assert LAKE_VIDEOS.conform(video_rows(files_df, "01:02:03")).first().asDict() == {
        "video_id": "v1",
        "category_id": "07",
        "published_date_utc": date(2026, 2, 28),
        "published_time_utc": "19:30:00",
        "channel_id": "ch1",
        "video_title": " A title ",
        "channel_name": "A channel",
        "default_language": "de",
        "live_broadcast_content": "none",
        "default_audio_language": "de-AT",
        "content_definition": "hd",
        "content_made_for_kids": False,
        "view_count": 5_000_000_000,
        "like_count": 9,
        "comment_count": 2,
        "paid_product_placement": True,
        "rating_type": "zRating",
        "rating_value": "12",
        "region_code": "AT",
        "content_duration_seconds": 3723,
        "ingestion_date_utc": WEEK_2,
        "ingestion_time_utc": "01:02:03",
    }


def test_every_declared_comment_field_maps_to_its_column(spark):
    item = comment_item(
        "c1",
        likes=3,
        authorDisplayName="@@ann",
        channelId="ch1",
        textOriginal=' "hi"\n',
        publishedAt="2026-03-02T00:00:01Z",
    )
    item["snippet"]["totalReplyCount"] = 4
    comments_df = flatten_comments(
        create_df(spark, RAW_FILES, comment_file([item])), "01:02:03"
    )
    published_at = (date(2026, 3, 2), "00:00:01")
    assert values(COMMENTS.conform(comments_df)) == to_multiset(
        ("c1", "@ann", "ch1", ' "hi"\n', *published_at, 3, 4, "v1", WEEK_1, "01:02:03")
    )


def test_invalid_value_does_not_affect_other_fields_or_items(spark):
    items = [
        video_item("v1", views="12x", title="kept", publishedAt="junk"),
        {"id": "v2", "status": {"madeForKids": "no"}, "snippet": {"title": "kept too"}},
        {},
        video_item("v4", views="7"),
    ]
    videos_df = video_rows(create_df(spark, RAW_FILES, video_file(items)))
    assert values(
        videos_df, "position", "video_id", "video_title", "view_count"
    ) == to_multiset(
        (1, "v1", "kept", None),
        (2, "v2", "kept too", None),
        (3, None, None, None),
        (4, "v4", None, 7),
    )


def test_count_items_requires_single_valid_object_with_items_array(spark):
    cases = [
        ('{"items": [{}, {"a": 1}]}', True, 2),
        ('\n {"items": []}\r\n', True, 0),
        ('{"items": null}', True, None),
        ('{"items": {"id": "v1"}}', True, None),
        ('{"Items": [{}]}', True, None),
        ('[{"items": [{}]}]', True, None),
        ("null", True, None),
        ("", False, None),
        ('{"items": [{}, {"id"', False, None),
        ('{"items": [{}]} junk', False, None),
        ('{"items": [{}]},{"items": [{}]}', False, None),
        ("{'items': [{}]}", False, None),
    ]
    body = F.col("body")
    bodies_df = table(spark, body=[case[0] for case in cases])
    assert values(bodies_df, body, is_json(body), count_items(body)) == to_multiset(
        *cases
    )


def test_category_region_is_derived_from_file_name(spark):
    categories_df = flatten_categories(
        create_df(spark, RAW_FILES, category_file("DE", "010", "x", "010"))
    )
    assert values(LAKE_CATEGORIES.conform(categories_df)) == to_multiset(
        (10, "Title 010", "DE"), (10, "Title 010", "DE"), (None, "Title x", "DE")
    )


def test_unknown_document_kind_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown document kind"):
        read_items(create_df(spark, RAW_FILES), "playlists")


@pytest.mark.parametrize("marker", ['{"endOfBody":true}', '{"end_":true}', "{}"])
def test_injected_closing_brackets_do_not_bypass_json_validation(spark, marker):
    body = F.lit('{"items":[{}]},' + marker + "]} junk")
    assert tuple(spark.range(1).select(is_json(body), count_items(body)).first()) == (
        False,
        None,
    )
