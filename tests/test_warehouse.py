"""Tests for the warehouse and its jobs, using Parquet and an embedded JDBC database."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartlake.jobs import maintenance
from chartlake.sources import jdbc
from chartlake.sources.datasets import LayerReader
from chartlake.sources.jdbc import JdbcSettings, JdbcWarehouse
from chartlake.sources.snapshots import TableExistsError
from chartlake.sources.warehouse import BranchWarehouse, FolderWarehouse
from chartlake.tables import (
    CATEGORY_DIMENSION,
    COMMENTS,
    INGESTION_DATE,
    LAKE_VIDEOS,
    RAW_FILES,
    REGIONS,
    COMMENT_TEXT,
    VIDEO_DIMENSION,
    WAREHOUSE_TABLES,
)
from tests.odd_tables import TEXTS
from tests.support import (
    WEEK_1,
    WEEK_2,
    to_multiset,
    category_file,
    comment_item,
    create_df,
    region_list,
    values,
    video_item,
    write_data_folder,
)


@pytest.fixture
def folder(place):
    return FolderWarehouse(place)


@pytest.fixture
def database(spark):
    warehouse = JdbcWarehouse(
        spark, JdbcSettings.for_trials(spark), f"t_{uuid.uuid4().hex[:8]}"
    )
    warehouse.create_database()
    return warehouse


@pytest.fixture(params=["folder", "database"])
def warehouse(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    video = {"video_id": "v1", "category_id": "07"}
    tables = {
        "lake_regions": [{"region_code": "US"}, {"region_code": "GL"}],
        "lake_categories": [{"category_id": 7}],
        "lake_videos": [
            video | {"region_code": "GL", "video_title": "worldwide"},
            video | {"video_title": "first"},
            video | {"video_title": "renamed", INGESTION_DATE: WEEK_2},
        ],
        "lake_comments": [
            {"comment_id": "c1"},
            {"comment_id": "c2", INGESTION_DATE: WEEK_2},
        ],
    }
    return LayerReader(
        spark, write_data_folder(tmp_path_factory.mktemp("dump"), tables), "lake"
    )


def regions(spark, *codes):
    return create_df(spark, REGIONS, *({"region_code": code} for code in codes))


def assert_write_modes(spark, warehouse):
    """Check each write mode. The regions table must initially contain only region `A`."""
    assert warehouse.write("regions", regions(spark, "B"), "ignore") == 0
    with pytest.raises(TableExistsError):
        warehouse.write("regions", regions(spark, "C"), "error")
    assert warehouse.write("regions", regions(spark, "A", "D"), "append") == 2
    assert values(warehouse.read("regions"), "region_code") == to_multiset(
        "A", "A", "D"
    )
    warehouse.write("regions", regions(spark, "E"), "overwrite")
    assert values(warehouse.read("regions"), "region_code") == to_multiset("E")


def test_write_modes(spark, warehouse):
    warehouse.write("regions", regions(spark, "A"), "error")
    assert_write_modes(spark, warehouse)


def test_branch_supports_write_modes_without_modifying_source(spark, folder, place):
    folder.write("regions", regions(spark, "A"), "error")
    branch = BranchWarehouse(place / "branch", {"regions": folder.read("regions")})
    assert branch.gained("regions").isEmpty() and not branch.exists("videos")
    assert_write_modes(spark, branch)
    assert values(folder.read("regions"), "region_code") == to_multiset("A")


@pytest.mark.parametrize(
    ("name", "mode"),
    [
        ("users", "append"),
        ("regions;", "append"),
        ("other.regions", "append"),
        ("regions", ""),
    ],
)
def test_write_rejects_unknown_table_database_or_mode(spark, warehouse, name, mode):
    with pytest.raises(ValueError, match="unknown"):
        warehouse.write(name, regions(spark, "A"), mode)
    assert not warehouse.exists(f"{warehouse.database}.regions")


def test_jdbc_round_trips_text_and_supports_date_filters_and_queries(spark, database):
    dates = [WEEK_1, WEEK_2]
    rows = (
        {COMMENT_TEXT: text, INGESTION_DATE: dates[n % 2], "like_count": n}
        for n, text in enumerate(TEXTS)
    )
    comments_df = create_df(spark, COMMENTS, *rows, {COMMENT_TEXT: "long " * 2000})
    database.write("comments", comments_df, "append")
    assert values(database.read("comments")) == values(comments_df)
    week_2_df = comments_df.filter(comments_df[INGESTION_DATE] == WEEK_2)
    assert values(database.read("comments", [WEEK_2])) == values(week_2_df)
    max_likes_query = (
        f'SELECT MAX("like_count") AS likes FROM {database.database}.comments'
    )
    assert values(database.query(max_likes_query)) == to_multiset(len(TEXTS) - 1)


def test_jdbc_read_partitions_are_balanced_despite_outlier_and_null_keys(
    spark, database
):
    keys = [*range(400), 10**15, *[None] * 20]
    videos_df = create_df(
        spark, VIDEO_DIMENSION, *({"category_key": key} for key in keys)
    )
    database.write("videos", videos_df, "append")
    assert values(database.read("videos"), "category_key") == to_multiset(*keys)
    rows_per_partition = values(database.read("videos"), F.spark_partition_id())
    assert (
        len(rows_per_partition) == 4
        and max(rows_per_partition.values()) < len(keys) / 2
    )


def test_jdbc_read_includes_externally_inserted_row_with_null_date(spark, database):
    database.write(
        "comments", create_df(spark, COMMENTS, {"comment_id": "c1"}), "append"
    )
    database._execute(
        f"""INSERT INTO {database.database}.comments ("comment_id") VALUES ('c2')"""
    )
    assert values(database.read("comments"), "comment_id") == to_multiset("c1", "c2")


def test_duplicates_from_task_retries_never_reach_target_table(
    spark, database, monkeypatch
):
    original_insert = database._insert
    retry_flags = iter([True, False, True, True, True])

    def insert_with_duplicates(name, df):
        original_insert(name, df)
        if not df.isEmpty() and next(retry_flags):
            original_insert(name, df)

    monkeypatch.setattr(database, "_insert", insert_with_duplicates)
    database.write("regions", regions(spark, "A"), "append")
    with pytest.raises(RuntimeError, match="2 rows were staged instead of 1"):
        database.write("regions", regions(spark, "B"), "overwrite")
    assert values(database.read("regions"), "region_code") == to_multiset("A")


def test_missing_tables_raises_for_unreachable_database(spark):
    with pytest.raises(Exception, match="not found"):
        JdbcWarehouse(spark, JdbcSettings("jdbc:derby:memory:absent")).missing_tables()


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "is_single_process", lambda session: False)
    with pytest.raises(RuntimeError, match=jdbc.TRIAL_DATABASE_SETTING):
        JdbcSettings.for_trials(spark)


def test_jdbc_settings_repr_omits_credentials():
    # Dummy password for this test only.
    settings = JdbcSettings(
        "jdbc:x://host?password=swordfish", {"password": "swordfish"}
    )
    assert repr(settings) == (
        "JdbcSettings(batch_size=5000, connections=4, stored_names={}, insert_only=False, "
        "assigns_keys=False)"
    )


def test_new_categories_are_appended_once_with_keys_above_existing_max(spark, folder):
    existing_row = {"category_key": 40, "category_id": 1, "category_title": "Old title"}
    folder.write(
        "categories", create_df(spark, CATEGORY_DIMENSION, existing_row), "error"
    )
    files_df = create_df(spark, RAW_FILES, category_file("US", "1", "02", "2", "x"))
    assert [
        maintenance.append_missing_categories(files_df, folder) for _ in range(2)
    ] == [1, 0]
    assert values(folder.read("categories")) == to_multiset(
        (40, 1, "Old title", "US"), (41, 2, "Title 02", "US")
    )


def test_repair_updates_only_null_and_orphaned_category_keys(spark, folder):
    categories = ({"category_key": key, "category_id": key * 10} for key in (1, 2))
    folder.write(
        "categories", create_df(spark, CATEGORY_DIMENSION, *categories), "error"
    )
    initial_rows = [("a", None), ("a", 2), ("b", 99), ("unknown", 99), (None, None)]
    videos = (
        {"video_id": v, "category_key": key, "video_title": "kept"}
        for v, key in initial_rows
    )
    folder.write("videos", create_df(spark, VIDEO_DIMENSION, *videos), "error")
    lake_rows = (
        {"video_id": video_id, "category_id": "10"} for video_id in ("a", "b", None)
    )

    report_df = maintenance.repair_category_keys(
        create_df(spark, LAKE_VIDEOS, *lake_rows), folder
    )
    assert values(report_df, "video_id", "category_key") == to_multiset(
        ("a", 1), ("b", 1), ("unknown", None)
    )
    expected_rows = [("a", 1), ("a", 2), ("b", 1), ("unknown", 99), (None, None)]
    assert values(
        folder.read("videos"), "video_id", "category_key", "video_title"
    ) == to_multiset(*((*row, "kept") for row in expected_rows))


def test_jdbc_has_rows_does_not_scan_table(spark, database, monkeypatch):
    database.create("comments")
    database.write("regions", create_df(spark, REGIONS, {}), "append")
    monkeypatch.delattr(JdbcWarehouse, "_scan")
    assert database.has_rows("regions") and not database.has_rows("comments")


@pytest.mark.parametrize(
    "names", [{"videos": "a; DROP"}, {"videos": "COMMENTS"}, {"users": "u"}]
)
def test_jdbc_rejects_unsafe_conflicting_or_unknown_table_names(spark, names):
    with pytest.raises(ValueError):
        JdbcWarehouse(
            spark, replace(JdbcSettings.for_trials(spark), stored_names=names)
        )


@pytest.mark.parametrize(
    ("name", "dates"), [("videos", None), ("comments", None), ("video_stats", [WEEK_1])]
)
def test_jdbc_read_is_partitioned_even_with_single_date_or_key(
    spark, database, name, dates
):
    rows = [
        {"video_title": "x" * n, COMMENT_TEXT: "x" * n, "view_count": n - 20}
        for n in range(40)
    ]
    input_df = create_df(spark, WAREHOUSE_TABLES[name], *rows, {})
    database.write(name, input_df, "append")
    result_df = database.read(name, dates)
    assert values(result_df) == values(input_df)
    assert (
        max(values(result_df.select(F.spark_partition_id().alias("task"))).values())
        <= 21
    )
