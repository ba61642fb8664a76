"""Tests for rebuild, backfill, deduplication and retention jobs, focusing on interrupted runs."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlake.jobs import bronze
from chartlake.jobs.backfilling import backfill_videos, parse_field
from chartlake.jobs.deduplication import deduplicate, get_quarantine_table
from chartlake.jobs.rebuilding import rebuild
from chartlake.jobs.retention import expire_comments
from chartlake.jobs.weekly import RetryPolicy
from chartlake.plans.upkeep import BACKFILLED_FIELDS
from chartlake.sources import snapshots
from chartlake.sources.documents import Field
from chartlake.sources.raw_folder import RawFolder, RawNames
from chartlake.sources.snapshots import MissingTableError, Snapshot
from chartlake.sources.storage import Location, OwnedFolders
from chartlake.sources.stores import Stores
from chartlake.tables import (
    COMMENTS,
    INGESTION_DATE,
    LAKE_VIDEOS,
    RAW_FILES,
    WAREHOUSE_TABLES,
)
from tests.support import (
    WEEK_1,
    WEEK_2,
    to_multiset,
    measure_driver_result_bytes,
    category_file,
    comment_file,
    comment_item,
    create_df,
    generate_long_ids,
    make_raw_file,
    region_list,
    responses,
    rows_to_dicts,
    values,
    video_file,
    video_item,
)


@pytest.fixture
def stores(place):
    stores = Stores.under(place, lake_names={"videos": "popular"})
    for name in WAREHOUSE_TABLES:
        stores.warehouse.create(name)
    return stores


@pytest.fixture
def outage(monkeypatch):
    """Return a context manager that fails commits to a table and asserts the error propagates."""

    @contextmanager
    def fail_commits(path_suffix):
        original_publish = Snapshot._publish

        def publish_or_fail(snapshot, *args):
            if snapshot.table.location.uri.endswith(path_suffix):
                raise ConnectionError(path_suffix)
            original_publish(snapshot, *args)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Snapshot, "_publish", publish_or_fail)
            yield

    return fail_commits


def test_rebuild_from_custom_layout_resumes_and_reports_skipped_files(
    spark, place, stores, outage
):
    layout = RawNames(
        "in", "lookup", "genres", "all.json", videos="top", comments="top_c"
    )
    archive = RawFolder(place / "archive", layout)
    bodies = {
        "lookup/all.json": region_list("US")["body"],
        "lookup/genres/US.json": category_file("US", "10")["body"],
        f"in/{WEEK_1}/US/top.json": [
            video_item("v1", "5", categoryId="10", title="first page")
        ],
        f"in/{WEEK_1}/US/top_2.json": [
            video_item("v1", "5", categoryId="10", title="second page")
        ],
        f"in/{WEEK_1}/US/top_3.json": "",
        f"in/{WEEK_1}/US/top_c_1.json": [comment_item("c1", 1)],
        f"in/{WEEK_2}/US/top_c_1.json": [comment_item("c1", 9)],
        f"in/{WEEK_2}/US/top_c_2.json": "{cut off",
        f"in/{WEEK_2}/US/videos_1.json": [video_item("unread")],
        "in/notes/US/top.json": [],
        "readme.txt": "",
    }
    archive.store(
        create_df(spark, RAW_FILES, *(make_raw_file(*file) for file in bodies.items()))
    )
    with outage("charts/comments"):
        rebuild(archive, stores.lake, stores.warehouse, retry=RetryPolicy(retries=0))
    assert values(rebuild(archive, stores.lake, stores.warehouse)) == to_multiset(
        (f"raw/{WEEK_1}/US/videos_3.json", "blank"),
        (f"raw/{WEEK_2}/US/comments_2.json", "malformed"),
        *((path, "unmatched") for path in list(bodies)[-3:]),
    )
    assert "popular" in stores.lake.location.names()
    videos_df = stores.warehouse.read("videos")
    assert values(videos_df, "video_title", "category_key") == to_multiset(
        ("first page", 1)
    )
    assert values(stores.warehouse.read("comments"), "like_count") == to_multiset(1)
    assert values(stores.lake.read("comments"), "like_count") == to_multiset(9)


def test_rebuild_driver_result_size_does_not_grow_with_file_count(spark, place):
    def measure_rebuild_bytes(count):
        archive = RawFolder(place / f"from {count}")
        stores = Stores.under(place / f"to {count}")
        for name in WAREHOUSE_TABLES:
            stores.warehouse.create(name)
        pages = [
            video_file("{cut off", region=f"R{n % 40}", number=n + 1)
            for n in range(count)
        ]
        archive.store(
            create_df(
                spark, RAW_FILES, region_list("US"), category_file("US", "1"), *pages
            )
        )

        def run_rebuild():
            assert rebuild(archive, stores.lake, stores.warehouse).count() == count

        return measure_driver_result_bytes(spark, run_rebuild)

    assert measure_rebuild_bytes(4000) < 1.2 * measure_rebuild_bytes(40)


def test_rebuild_driver_result_size_does_not_grow_with_comment_count(
    frugal_spark, tmp_path
):
    def measure_rebuild_bytes(count):
        location = Location(frugal_spark, str(tmp_path)) / str(count)
        ids = generate_long_ids(count)
        archive = RawFolder(location / "archive")
        stores = Stores.under(location / "rebuilt")
        for name in WAREHOUSE_TABLES:
            stores.warehouse.create(name)
        week_1_file = comment_file([comment_item(comment_id, 1) for comment_id in ids])
        week_2_file = comment_file(
            [comment_item(ids[0], 9), comment_item("new", 2)], WEEK_2
        )
        other_files = [
            region_list("US"),
            category_file("US", "1"),
            video_file([video_item("v1")]),
        ]
        archive.store(
            create_df(frugal_spark, RAW_FILES, week_1_file, week_2_file, *other_files)
        )
        result_bytes = measure_driver_result_bytes(
            frugal_spark, lambda: rebuild(archive, stores.lake, stores.warehouse)
        )
        assert values(stores.warehouse.read("comments"), "like_count") == to_multiset(
            *[1] * count, 2
        )
        return result_bytes

    assert measure_rebuild_bytes(30_000) < 1.2 * measure_rebuild_bytes(30)


def test_backfill_ignores_values_of_wrong_type(spark, stores, outage):
    items = [
        video_item("a", "1", description="fewer views"),
        video_item("a", "2", description="", tags=["x", None])
        | {"status": {"embeddable": False}},
        video_item("b", description=7, tags=["x", 1])
        | {"status": {"embeddable": "true"}},
        video_item("c", description={"a": 1}, tags=[]) | {"status": "gone"},
        video_item(None, description="no id"),
    ]
    raw = responses(spark, video_file(items))
    lake = stores.lake
    existing_rows = rows_to_dicts(
        "video_id view_count", *((video_id, 99) for video_id in [*"aabcd", None])
    )
    lake.write("videos", create_df(spark, LAKE_VIDEOS, *existing_rows), "error")
    rows_before = values(lake.read("videos"))
    with outage("popular"):
        backfill_videos(raw, lake, BACKFILLED_FIELDS)
    assert values(lake.read("videos")) == rows_before
    for _ in range(2):
        backfill_videos(raw, lake, BACKFILLED_FIELDS)
        assert values(lake.read("videos"), *LAKE_VIDEOS.columns) == rows_before
        select_exprs = ["video_id", "description", "string(tags)", "embeddable"]
        backfilled_df = lake.read("videos").selectExpr(*select_exprs)
        assert values(backfilled_df) == to_multiset(
            *[("a", "", "[x, null]", False)] * 2,
            ("c", None, "[]", None),
            *((video_id, None, None, None) for video_id in ("b", "d", None)),
        )


@pytest.mark.parametrize(
    "fields",
    [{"video_title": Field("x")}, {"a b": Field("x")}, {"all": Field("statistics")}],
)
def test_backfill_rejects_conflicting_or_invalid_fields(spark, stores, fields):
    with pytest.raises(ValueError):
        backfill_videos(responses(spark), stores.lake, fields)


@pytest.mark.parametrize(
    "stopped_at", ["quarantine/videos", "charts/videos", "charts/categories"]
)
def test_interrupted_deduplication_keeps_referential_integrity(
    spark, place, stores, outage, stopped_at
):
    tables = {
        "categories": rows_to_dicts(
            "category_key category_id", (1, 10), (2, 10), (3, None)
        ),
        "videos": rows_to_dicts(
            "video_id category_key", ("a", 2), ("a", 2), ("b", 3), (None, 1)
        ),
        "comments": rows_to_dicts(
            f"comment_id like_count {INGESTION_DATE}",
            ("c", 9, WEEK_1),
            ("c", 1, WEEK_2),
        ),
    }
    warehouse = stores.warehouse
    quarantine = place / "quarantine"
    for name, rows in tables.items():
        warehouse.write(name, create_df(spark, WAREHOUSE_TABLES[name], *rows), "append")
    with outage(stopped_at):
        deduplicate(warehouse, quarantine)
    categorized_df = warehouse.read("videos").dropna(subset=["category_key"])
    assert categorized_df.join(
        warehouse.read("categories"), "category_key", "anti"
    ).isEmpty()

    deduplicate(warehouse, quarantine)
    videos_df = warehouse.read("videos")
    assert values(videos_df, "video_id", "category_key") == to_multiset(
        ("a", 1), ("b", None)
    )
    assert values(warehouse.read("categories"), "category_key") == to_multiset(1)
    assert values(warehouse.read("comments"), "like_count") == to_multiset(9)
    reasons = {
        name: values(get_quarantine_table(quarantine, name).read(), "reason")
        for name in tables
    }
    assert reasons == {
        "categories": to_multiset("conflict", "null_key"),
        "videos": to_multiset("copy", "null_key"),
        "comments": to_multiset("conflict"),
    }
    versions = [warehouse.table(name).snapshot().version for name in tables]
    deduplicate(warehouse, quarantine)
    assert [warehouse.table(name).snapshot().version for name in tables] == versions


@pytest.fixture
def with_comments(spark, stores):
    files = [
        comment_file([comment_item("gone")]),
        comment_file([comment_item("raw")], WEEK_2),
    ]
    bronze.land_all(responses(spark, video_file([]), *files), stores.raw)
    week_1_rows = [(comment_id, WEEK_1) for comment_id in ("gone", "raw", "lake", None)]
    lake_rows = rows_to_dicts(
        f"comment_id {INGESTION_DATE}",
        *week_1_rows[:2],
        ("lake", WEEK_2),
        (None, WEEK_2),
    )
    stores.lake.write("comments", create_df(spark, COMMENTS, *lake_rows), "error")
    first_seen_df = create_df(
        spark, COMMENTS, *rows_to_dicts(f"comment_id {INGESTION_DATE}", *week_1_rows)
    )
    stores.warehouse.write("comments", first_seen_df, "append")
    stores.lake.first_sightings.write(first_seen_df, "error")
    return stores


def test_expired_comments_are_purged_from_all_files_and_versions(
    with_comments, place, outage
):
    stores = with_comments
    with outage("charts/comments"):
        expire_comments(stores, WEEK_2)
    assert stores.warehouse.row_count("comments") == 4
    for _ in range(2):
        assert expire_comments(stores, WEEK_2) == []
        assert stores.lake.table("comments").snapshot().version == 3
    assert values(stores.lake.read("comments"), "comment_id") == to_multiset(
        "raw", "lake", None
    )
    assert values(stores.warehouse.read("comments"), "comment_id") == to_multiset(
        "raw", "lake"
    )
    assert values(stores.raw.batches.read(), "kind", "run_date") == to_multiset(
        ("videos", WEEK_1), ("comments", WEEK_2)
    )
    for file in Path(place.uri).rglob("*.parquet"):
        assert "gone" not in str(pq.ParquetFile(file).read().to_pylist())
    with pytest.raises(MissingTableError, match="forgotten"):
        stores.lake.table("comments").snapshot(1)


def test_retention_reports_files_from_earlier_runs_without_deleting(
    with_comments, monkeypatch
):
    monkeypatch.setattr(snapshots, "_WRITTEN", OwnedFolders())
    remaining_dirs = expire_comments(with_comments, WEEK_2)
    assert len(remaining_dirs) == 4 and all(
        any(Path(path).rglob("*.parquet")) for path in remaining_dirs
    )


@pytest.mark.parametrize("cut_off", [None, "11 March"])
def test_retention_rejects_invalid_cutoff_date(stores, cut_off):
    with pytest.raises(ValueError):
        expire_comments(stores, cut_off)
