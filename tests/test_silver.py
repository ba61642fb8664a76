"""Test the silver-layer lake job."""

import pytest
from chartlake.sources.lake import Lake
from chartlake.tables import COMMENTS, LAKE_TABLES
from tests.support import (
    category_file,
    comment_file,
    comment_item,
    create_df,
    region_list,
    values,
    video_file,
    video_item,
)

SINGLE_RUN_FILES = {
    "regions": region_list("US"),
    "categories": category_file("US", "1"),
    "videos": video_file([video_item("v1")]),
    "comments": comment_file([comment_item("c1")]),
}


@pytest.fixture
def lake(place):
    return Lake(place)


def list_existing_tables(lake):
    return [name for name in LAKE_TABLES if lake.exists(name)]


@pytest.mark.parametrize(
    ("name", "mode"), [("playlists", "append"), ("comments", "merge")]
)
def test_rejects_unknown_table_or_mode_before_writing(spark, lake, name, mode):
    with pytest.raises(ValueError):
        lake.write(name, create_df(spark, COMMENTS, {}), mode)
    assert not lake.location.exists()
