"""Tests for reading, landing and auditing raw files. Malformed bodies are synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from chartlake.jobs import bronze
from chartlake.jobs.flatten import video_rows
from chartlake.quality.raw import audit_files
from chartlake.sources import raw_folder
from chartlake.sources.raw import RawStore
from chartlake.sources.raw_folder import RawFolder, RawNames
from chartlake.sources.snapshots import SnapshotTable
from chartlake.tables import RAW_FILES
from tests.support import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    to_multiset,
    measure_driver_result_bytes,
    category_file,
    comment_file,
    create_df,
    make_raw_file,
    region_list,
    responses,
    values,
    video_file,
    video_item,
)


@pytest.fixture
def store(place):
    return RawStore(place)


def versions(store):
    return [
        table.snapshot().version
        for table in (store.regions, store.categories, store.batches)
    ]


def test_landing_partitions_by_date_and_region_and_is_idempotent(spark, store):
    source = responses(
        spark,
        region_list("US"),
        category_file("US", "1"),
        video_file('{"cut off é\r\n', region="NA"),
        comment_file(""),
        video_file([], WEEK_2),
    )
    bronze.land(source, store, WEEK_1)
    assert values(
        store.batches.read(), "run_date", "region_code", "kind", "body"
    ) == to_multiset(
        (WEEK_1, "NA", "videos", '{"cut off é\r\n'), (WEEK_1, "US", "comments", "")
    )
    partitions = {
        "/".join(file.split("/")[-3:-1]) for file in store.batch_files().inputFiles()
    }
    assert partitions == {
        f"run_date={WEEK_1}/region_code={code}" for code in ("NA", "US")
    }

    bronze.land(source, store, WEEK_1)
    assert versions(store) == [1, 1, 1]


def test_invalid_run_date_lands_nothing(spark, store):
    with pytest.raises(ValueError):
        bronze.land(responses(spark, region_list("US")), store, "last week")
    assert versions(store) == [0, 0, 0]


def test_landed_batch_is_skipped_unless_late_files_is_enabled(spark, store):
    bronze.land_batches(
        responses(spark, video_file("first")), store, [WEEK_1], late_files=False
    )
    refetched = responses(
        spark,
        video_file("changed"),
        comment_file("late"),
        video_file("new", region="DE"),
    )
    bronze.land_batches(refetched, store, [WEEK_1], late_files=False)
    assert values(store.batch_files(), "body") == to_multiset("first", "new")
    bronze.land_batches(refetched, store, [WEEK_1], late_files=True)
    assert values(store.batch_files(), "body") == to_multiset("first", "new", "late")


def test_pending_chart_lands_when_its_comments_already_landed(spark, store):
    initial_files = [
        region_list("DE"),
        video_file("chart", region="GL"),
        comment_file("kept", region="DE"),
    ]
    bronze.land(responses(spark, *initial_files), store, WEEK_1)

    def get_pending_batches():
        return bronze.pending_chart_batches(
            store.files("regions"), store.files("videos")
        )

    assert values(get_pending_batches(), "region_code") == to_multiset("DE")
    refetched = [
        video_file("late chart", region="DE"),
        comment_file("changed", region="DE"),
    ]
    bronze.land(responses(spark, *refetched), store, WEEK_1)
    assert get_pending_batches().isEmpty()
    assert values(store.batch_files(), "body") == to_multiset(
        "chart", "kept", "late chart"
    )


def test_zero_byte_file_lands_and_is_audited_as_blank(spark, place):
    folder = RawFolder(place / "fetched")
    store = RawStore(place / "raw")
    unmatched_file = make_raw_file(f"raw/{WEEK_1}/US/popular_videos.json", "[]")
    files = [
        video_file([{}]),
        video_file("", number=2),
        make_raw_file("util/categories/US.json", ""),
    ]
    folder.store(create_df(spark, RAW_FILES, *files, unmatched_file))
    bronze.land(folder, store, WEEK_1)
    audit_df = audit_files(store.batch_files(), SnapshotTable(place / "quarantine"))
    assert dict(audit_df.select("path", "status").collect()) == {
        files[0]["path"]: "ok",
        files[1]["path"]: "blank",
    }
    assert values(store.files("categories"), "body") == to_multiset("")
    assert values(folder.unmatched_files([WEEK_1])) == to_multiset(
        (unmatched_file["path"], 2)
    )


@pytest.mark.parametrize("name", ["", "_hidden", "a/b", "a b", "*"])
def test_layout_rejects_undiscoverable_file_names(name):
    with pytest.raises(ValueError):
        RawNames(videos=name)


def test_interrupted_landing_resumes_without_duplicates(spark, store, monkeypatch):
    source = responses(
        spark, region_list("US"), category_file("US", "1"), video_file("page")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(source, "batch_files", lambda dates: 1 / 0)
        bronze.land(source, store, WEEK_1)
    assert versions(store) == [1, 1, 0]
    bronze.land(source, store, WEEK_1)
    assert versions(store) == [1, 1, 1] and store.run_dates() == [WEEK_1]


def test_only_missing_category_files_are_landed(spark, store):
    existing = category_file("US", "1")
    added = category_file("DE", "3")
    bronze.land_categories(responses(spark, existing), store)
    bronze.land_categories(responses(spark, category_file("US", "2"), added), store)
    assert values(store.files("categories"), "body") == to_multiset(
        existing["body"], added["body"]
    )


def test_region_list_is_replaced_only_when_a_code_is_added(spark, store):
    initial = region_list("US", "DE")
    subset = region_list("US", None, minute=1)
    updated = region_list("FR", minute=2)
    for incoming, expected in (
        (initial, initial),
        (subset, initial),
        (updated, updated),
        (initial, updated),
    ):
        bronze.land_region_list(responses(spark, incoming), store)
        assert values(store.files("regions"), "body") == to_multiset(expected["body"])


def test_raw_folder_reads_files_by_kind_and_run_date(spark, place):
    files = [
        region_list("US"),
        category_file("US", "1"),
        video_file([video_item("é")], region="US"),
        video_file([video_item("v2")], region="DE"),
        video_file("{broken", number=2),
        video_file([video_item("later")], WEEK_2),
        comment_file([]),
    ]
    folder = RawFolder(place)
    folder.store(create_df(spark, RAW_FILES, *files))
    assert all(
        Path(place.uri, file["path"]).read_text() == file["body"] for file in files
    )

    assert folder.run_dates() == [WEEK_1, WEEK_2]
    videos_df = video_rows(folder.files("videos", [WEEK_1]))
    assert values(videos_df, "video_id", "region_code") == to_multiset(
        ("é", "US"), ("v2", "DE")
    )
    for kind, file in (
        ("regions", files[0]),
        ("categories", files[1]),
        ("comments", files[-1]),
    ):
        assert values(folder.files(kind), "path", "body") == to_multiset(
            (file["path"], file["body"])
        )
    assert folder.files("comments", [WEEK_2]).isEmpty()
    with pytest.raises(FileNotFoundError, match=WEEK_3):
        folder.files("videos", [WEEK_1, WEEK_3])


def test_reading_videos_does_not_open_comment_files(spark, place):
    folder = RawFolder(place)
    comments = comment_file([])
    folder.store(create_df(spark, RAW_FILES, video_file("page"), comments))
    video_files_df = folder.files("videos")
    Path(place.uri, comments["path"]).unlink()
    assert values(video_files_df, "body") == to_multiset("page")


def test_scan_driver_result_size_does_not_scale_with_file_count(spark, place):
    def measure_scan_result_bytes(pages):
        folder = RawFolder(place / str(pages))
        files = [
            video_file("x", region=f"R{n % 40}", number=n + 1)
            for n in range(40 * pages)
        ]
        folder.store(create_df(spark, RAW_FILES, *files))

        def scan():
            assert folder.batch_files().filter("body = 'x'").count() == len(files)

        return measure_driver_result_bytes(spark, scan)

    assert measure_scan_result_bytes(pages=100) < 1.2 * measure_scan_result_bytes(
        pages=1
    )


def test_scan_preserves_file_bytes_and_modification_time(spark, place):
    file = Path(place.uri, video_file("")["path"])
    body = b"\xef\xbb\xbf\xff\x00\r\n"
    file.parent.mkdir(parents=True)
    file.write_bytes(body)
    os.utime(file, ns=(0, 1_700_000_000_123_456_789))
    actual_df = (
        RawFolder(place)
        .files("videos")
        .selectExpr("hex(body)", "unix_micros(landed_at)")
    )
    assert values(actual_df) == to_multiset((body.hex().upper(), 1_700_000_000_123_000))


def test_large_files_are_read_in_size_limited_batches(tmp_path):
    (tmp_path / "large.json").write_bytes(b" " * (raw_folder._BYTES_PER_BATCH // 2))
    batches = raw_folder._make_file_reader(tmp_path.as_uri())(
        [pa.array(["large.json"] * 5)]
    )
    assert [len(batch) for batch in batches] == [2, 2, 1]


def test_raw_folder_rejects_path_traversal(spark, place):
    with pytest.raises(PythonException, match="leads out"):
        RawFolder(place).store(
            create_df(spark, RAW_FILES, make_raw_file("../outside.json", ""))
        )


def test_invalid_files_are_quarantined_once_with_their_bodies(spark, place):
    status_by_body = {
        " \n": "blank",
        '{"items": [{}': "malformed",
        '{"error": 403}': "no_items",
        '{"items": []}': "empty",
        '{"items": [{}]}': "ok",
    }
    pages = (
        video_file(body, number=number) for number, body in enumerate(status_by_body, 1)
    )
    files_df = responses(spark, *pages).batch_files()
    quarantine = SnapshotTable(place)
    for _ in range(2):
        assert values(audit_files(files_df, quarantine), "status") == to_multiset(
            *status_by_body.values()
        )
    assert values(quarantine.read(), "body", "status") == to_multiset(
        *list(status_by_body.items())[:3]
    )
