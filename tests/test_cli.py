"""End-to-end CLI tests, from a directory of JSON files to CSV exports and reports."""

import csv
from pathlib import Path

import pytest

from chartlake.cli import main
from chartlake.concurrency import map_concurrently
from chartlake.plans.catalog import all_plans
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.sources.stores import Stores
from chartlake.streaming.live import LIVE_STREAMS, start_live_stream
from tests.support import (
    WEEK_1,
    WEEK_2,
    to_multiset,
    category_file,
    comment_file,
    comment_item,
    region_list,
    table,
    values,
    video_file,
    video_item,
)

PUBLISHED_AT_SNIPPET = {"publishedAt": "2026-03-01T10:00:00Z"}
FETCHED_FILES = [
    region_list("US"),
    category_file("US", "10"),
    video_file([video_item("v1", "5", categoryId="10")], WEEK_1),
    video_file([video_item("v1", "12", categoryId="10")], WEEK_2),
    comment_file([comment_item("c1", likes=1, **PUBLISHED_AT_SNIPPET)], WEEK_1),
    comment_file([comment_item("c1", likes=8, **PUBLISHED_AT_SNIPPET)], WEEK_2),
]


def command(*args):
    main([str(arg) for arg in args])


def read_exported_rows(root, table_name, *columns):
    with open(
        root / "export" / f"{table_name}.csv", newline="", encoding="utf-8"
    ) as stream:
        return to_multiset(
            *(
                tuple(row[column] for column in columns)
                for row in csv.DictReader(stream)
            )
        )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return a data root with week 1 loaded by a full pipeline run and week 2 job by job."""
    source_dir = tmp_path_factory.mktemp("fetched")
    root = tmp_path_factory.mktemp("root")
    for file in FETCHED_FILES:
        Path(source_dir, file["path"]).parent.mkdir(parents=True, exist_ok=True)
        Path(source_dir, file["path"]).write_text(file["body"])
    command("init", "--root", root)
    command(
        "run",
        "--root",
        root,
        "--json-folder",
        source_dir,
        "--run-date",
        WEEK_1,
        "--pause",
        0,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("RUN_DATE", WEEK_2)
        command("land", "--root", root, "--json-folder", source_dir)
        for job in ("lake", "warehouse", "repair", "export-csv"):
            command(job, "--root", root)
    return root


def test_export_includes_both_weekly_runs(root):
    assert read_exported_rows(root, "regions", "region_code") == to_multiset("US", "GL")
    assert read_exported_rows(
        root, "videos", "video_id", "category_key"
    ) == to_multiset(("v1", "1"))
    assert read_exported_rows(root, "video_stats", "view_count") == to_multiset(
        "5", "12"
    )
    assert read_exported_rows(
        root, "comments", "like_count", "ingestion_date_utc"
    ) == to_multiset(("1", WEEK_1))


def test_run_with_custom_names_supports_late_files_and_maintenance(
    spark, tmp_path, caplog
):
    source_dir = tmp_path / "fetched"
    root = tmp_path / "root"
    store_args = ["--root", root, "--lake-table", "videos=popular"]
    source_args = ["--json-folder", source_dir, "--raw-name", "videos=popular_videos"]
    late_file = video_file([video_item("late", description="told later")], number=2)
    command("init", *store_args)
    for files in (
        FETCHED_FILES,
        [late_file, {"path": f"raw/{WEEK_1}/US/notes.txt", "body": ""}],
    ):
        for file in files:
            path = source_dir / file["path"].replace("videos_", "popular_videos_")
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(file["body"])
        command(
            "run",
            *store_args,
            *source_args,
            "--run-date",
            WEEK_1,
            "--late-files",
            "--pause",
            0,
        )
    assert read_exported_rows(root, "videos", "video_id") == to_multiset("v1", "late")
    assert "notes.txt" in caplog.text

    command("backfill", *store_args, "--field", "about=snippet.description")
    command("rebuild", *store_args, *source_args)
    command("deduplicate", *store_args)
    command("expire-comments", *store_args, "--cut-off", "2027-01-01")
    stores = Stores.under(Location(spark, str(root)), lake_names={"videos": "popular"})
    assert values(stores.lake.read("videos"), "about") == to_multiset(
        "told later", None, None
    )
    assert not stores.warehouse.has_rows("comments")


def test_warehouse_supports_jdbc_backend(root):
    jdbc_args = ["--root", root, "--jdbc-url", "jdbc:derby:memory:cli;create=true"]
    command("init", *jdbc_args, "--jdbc-option", "queryTimeout=60")
    command("warehouse", *jdbc_args, "--run-date", WEEK_1, WEEK_2, "--batch-size", 1)
    command("export-csv", *jdbc_args, "--run-date", WEEK_2, "--tables", "video_stats")
    assert read_exported_rows(root, "video_stats", "view_count") == to_multiset(
        "5", "12"
    )


def test_plan_reads_from_data_root(spark, root, tmp_path):
    command(
        "plan", "video_view_growth", "--data-dir", root, "--output", tmp_path / "growth"
    )
    assert values(
        spark.read.parquet(str(tmp_path / "growth")), "views_gained"
    ) == to_multiset(None, 7)


def test_stream_reads_from_data_root(spark, root):
    command("stream", "careers", "--root", root)
    output_table = SnapshotTable(Location(spark, str(root)) / "streams/careers/table")
    assert values(
        output_table.read(), "video_id", "run_count", "peak_views"
    ) == to_multiset(("v1", 2, 12))


def test_every_stream_reads_input_rows_from_data_root(spark, root, tmp_path):
    def count_input_rows(name):
        stores = Stores.under(Location(spark, str(root)))
        output_dir = Location(spark, str(tmp_path))
        query = start_live_stream(name, stores, output_dir / name)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert all(map_concurrently(spark, count_input_rows, LIVE_STREAMS))


def test_superseded_lists_directories_replaced_by_merge_and_repair(root, capsys):
    command("superseded", "--root", root)
    merged_dir, repaired_dir = capsys.readouterr().out.splitlines()
    assert "/lake/comments/" in merged_dir and merged_dir.endswith(WEEK_1)
    assert "/warehouse/charts/videos/" in repaired_dir


def test_import_table_matches_columns_case_insensitively(spark, tmp_path):
    table(spark, Region_Name=["Peru"], REGION_CODE=["PE"]).write.orc(
        str(tmp_path / "old")
    )
    command(
        "import-table",
        "regions",
        tmp_path / "old",
        "--format",
        "orc",
        "--root",
        tmp_path,
    )
    lake = Stores.under(Location(spark, str(tmp_path))).lake
    assert lake.read("regions").first().asDict() == {
        "region_code": "PE",
        "region_name": "Peru",
    }


def test_every_plan_is_listed_with_its_description(capsys):
    command("plans")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_plans())
    command("plans", "chart_streaks")
    assert capsys.readouterr().out.startswith(descriptions["chart_streaks"] + "\n\n")


@pytest.mark.parametrize("date_option", [[], ["--run-date", "04-03-2026"]])
def test_command_exits_on_missing_or_invalid_run_date(
    tmp_path, monkeypatch, date_option
):
    monkeypatch.delenv("RUN_DATE", raising=False)
    with pytest.raises(SystemExit):
        command("lake", "--root", tmp_path, *date_option)
