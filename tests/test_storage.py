"""Tests for storage locations, the scratch directory and snapshot tables, focusing on failures."""

import threading
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake import scratch
from chartlake.concurrency import wait_for_previous_commit, run_with_ordered_commits
from chartlake.sources.merging import merge_into
from chartlake.sources.snapshots import (
    ConcurrentWriteError,
    MissingTableError,
    SnapshotTable,
)
from chartlake.sources.storage import Location, join_uri
from tests.support import WEEK_1, WEEK_2, WEEK_3, to_multiset, table, values


@pytest.fixture
def stored(spark, place):
    """Create a table partitioned by week, with row `a` in week 1 and row `b` in week 2."""
    snapshot_table = SnapshotTable(place, ["week"])
    snapshot_table.write(table(spark, key=["a", "b"], week=[WEEK_1, WEEK_2]), "error")
    return snapshot_table


def test_join_uri_normalizes_slashes():
    base = "abfss://box@account.example/"
    assert (
        join_uri(base, "/raw\\2026/", "US") == "abfss://box@account.example/raw/2026/US"
    )
    with pytest.raises(ValueError):
        join_uri(base, "/")


def test_exists_raises_for_unreachable_location(spark):
    with pytest.raises(Exception, match="nowhere"):
        Location(spark, "nowhere://host/path").exists()


def test_has_files_ignores_empty_subdirectories(place):
    Path(place.uri, "a", "b").mkdir(parents=True)
    assert place.exists() and not place.has_files()
    (place / "c/d/file").write_text("é")
    assert place.has_files() and (place / "c/d/file").read_text() == "é"


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch.scratch_scope(spark):
        file, *_ = scratch.materialize(spark.range(3)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert scratch.materialize(spark.range(3)).count() == 3


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.scratch_root(spark).mounted_path
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="folder that all executors share"):
        scratch.scratch_root(spark)


def test_reading_missing_table_raises(place):
    with pytest.raises(MissingTableError):
        SnapshotTable(place).read()


def test_read_prunes_partitions_and_keeps_partition_values_as_strings(stored):
    week_2_df = stored.read([WEEK_2])
    assert values(week_2_df) == to_multiset(("b", WEEK_2))
    assert all(f"/week={WEEK_2}/" in file for file in week_2_df.inputFiles())


def test_overwriting_table_from_itself_preserves_snapshot_isolation(stored):
    original_df = stored.read()
    assert stored.write(original_df.filter("key = 'a'"), "overwrite") == 1
    assert stored.snapshot().partitions == [WEEK_1]
    assert original_df.count() == 2
    assert len(stored.superseded_folders()) == 2


def test_rejected_write_directory_is_listed_as_superseded(stored):
    stale_snapshot = stored.snapshot()
    stored.write(stored.read(), "append")
    assert stored.superseded_folders() == []
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.append(stale_snapshot.read())
    [rejected_dir] = {
        Path(folder).parent.name for folder in stored.superseded_folders()
    }
    assert not any(rejected_dir in file for file in stored.read().inputFiles())


def test_empty_append_writes_no_files(stored):
    files_before = sorted(Path(stored.location.uri).rglob("*"))
    assert stored.write(stored.read().filter("key = 'none'"), "append") == 0
    assert sorted(Path(stored.location.uri).rglob("*")) == files_before


def test_append_rejects_schema_mismatch(spark, stored):
    with pytest.raises(ValueError, match="does not fit"):
        stored.write(table(spark, key=[1], week=[WEEK_1]), "append")


def test_write_from_stale_snapshot_fails_and_leaves_table_unchanged(spark, stored):
    stale_snapshot = stored.snapshot()
    stored.write(table(spark, key=["c"], week=[WEEK_3]), "append")
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.append(table(spark, key=["d"], week=[WEEK_3]))
    assert values(stored.read(), "key") == to_multiset("a", "b", "c")


def test_merge_moves_row_without_rewriting_unaffected_partitions(spark, stored):
    week_2_files = stored.read([WEEK_2]).inputFiles()
    merge_into(stored, table(spark, key=["a"], week=[WEEK_3]), ["key"])
    assert values(stored.read()) == to_multiset(("a", WEEK_3), ("b", WEEK_2))
    assert stored.snapshot().partitions == [WEEK_2, WEEK_3]
    assert stored.read([WEEK_2]).inputFiles() == week_2_files


def test_merge_failure_during_write_leaves_table_unchanged(spark, stored):
    def failing_merge(current, incoming, keys):
        return current.withColumn(
            "key", F.raise_error(F.concat("key", F.lit("!"))).cast("string")
        )

    with pytest.raises(PySparkException):
        merge_into(
            stored, table(spark, key=["a"], week=[WEEK_3]), ["key"], failing_merge
        )
    assert values(stored.read()) == to_multiset(("a", WEEK_1), ("b", WEEK_2))
    assert sorted(path.name for path in Path(stored.location.uri).iterdir()) == [
        "data",
        "versions",
    ]


def test_loads_run_concurrently_and_commit_in_order(spark):
    second_load_ready, commits = threading.Event(), []

    def first_load():
        assert second_load_ready.wait(30)
        wait_for_previous_commit()
        commits.append("first")

    def second_load():
        second_load_ready.set()
        wait_for_previous_commit()
        commits.append("second")

    run_with_ordered_commits(
        spark, first_load, lambda: "nothing to commit", second_load
    )
    assert commits == ["first", "second"]


def test_failed_load_prevents_later_commits(spark, stored):
    with pytest.raises(ZeroDivisionError):
        run_with_ordered_commits(
            spark,
            lambda: 1 / 0,
            lambda: None,
            lambda: stored.write(stored.read(), "append"),
        )
    assert stored.snapshot().version == 1
