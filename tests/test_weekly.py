"""The weekly run: a backlog, week by week, and with stops must all leave the same tables."""

import pytest

from chartlake.concurrency import map_concurrently
from chartlake.jobs.bronze import land
from chartlake.jobs.drill import run_restart_drill
from chartlake.jobs.weekly import RetryPolicy, run_weekly
from chartlake.plans.trials import (
    LAKE_ID_COLUMNS,
    RUN_TIME_OF_DAY,
    WAREHOUSE_ID_COLUMNS,
)
from chartlake.sources.datasets import raw_files, restore_stores
from chartlake.sources.snapshots import MissingTableError
from chartlake.sources.storage import Location
from chartlake.sources.stores import Stores
from chartlake.tables import WAREHOUSE_TABLES
from tests.odd_tables import RUN_DATES
from tests.support import (
    category_file,
    comment_item,
    region_list,
    responses,
    values,
)

NO_DELAY_RETRY_POLICY = RetryPolicy(pause_seconds=0)
TABLES = [
    *(("lake", name, key) for name, key in LAKE_ID_COLUMNS.items()),
    *(("warehouse", name, key) for name, key in WAREHOUSE_ID_COLUMNS.items()),
]


@pytest.fixture(scope="module")
def installations(spark, odd_dir, tmp_path_factory):
    responses = raw_files(spark, odd_dir)
    root = Location(spark, str(tmp_path_factory.mktemp("installations")))

    def week_by_week(stores):
        for date in RUN_DATES:
            run_weekly(responses, stores, date, RUN_TIME_OF_DAY, NO_DELAY_RETRY_POLICY)

    def backlog(stores):
        run_weekly(
            responses,
            stores,
            reversed(RUN_DATES),
            RUN_TIME_OF_DAY,
            NO_DELAY_RETRY_POLICY,
        )

    def with_stops(stores):
        land(responses, stores.raw, RUN_DATES)
        run_restart_drill(
            stores.raw, stores.lake, stores.warehouse, RUN_DATES, RUN_TIME_OF_DAY
        )

    def install(run):
        stores = Stores.under(root / run.__name__)
        restore_stores(spark, odd_dir, stores)
        run(stores)
        return run.__name__, stores

    return dict(map_concurrently(spark, install, [week_by_week, backlog, with_stops]))


@pytest.mark.parametrize(("layer", "name", "key"), TABLES)
def test_rows_with_ids_are_the_same_however_the_weeks_were_run(
    installations, layer, name, key
):
    week_by_week, backlog, with_stops = (
        values(getattr(stores, layer).read(name).dropna(subset=[key]))
        for stores in installations.values()
    )
    assert week_by_week and backlog == week_by_week and with_stops == week_by_week


@pytest.mark.parametrize(
    ("layer", "name", "key"), [t for t in TABLES if t[1] != "regions"]
)
def test_a_backlog_also_leaves_the_same_rows_without_id(
    installations, layer, name, key
):
    week_by_week, backlog = (
        values(getattr(installations[run], layer).read(name).filter(f"{key} IS NULL"))
        for run in ("week_by_week", "backlog")
    )
    assert backlog == week_by_week


def test_a_run_leaves_the_raw_store_and_five_files(installations):
    stores = installations["backlog"]
    assert stores.raw.run_dates() == RUN_DATES
    assert stores.export_folder.names() == sorted(
        f"{name}.csv" for name in WAREHOUSE_TABLES
    )


def test_one_bad_date_stops_the_run_before_any_write(spark, odd_dir, place):
    with pytest.raises(ValueError):
        run_weekly(
            raw_files(spark, odd_dir), Stores.under(place), [RUN_DATES[0], "2026-13-01"]
        )
    assert not place.exists()


def test_a_failed_stage_stops_the_later_ones(spark, odd_dir, place):
    with pytest.raises(MissingTableError, match="warehouse lacks"):
        run_weekly(raw_files(spark, odd_dir), Stores.under(place), RUN_DATES[0])
    assert place.names() == ["lake", "raw"]


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 4), (ValueError, 1)])
def test_a_stage_is_retried_three_times_unless_waiting_cannot_help(error, attempts):
    calls = []

    def stage():
        calls.append(error)
        raise error

    with pytest.raises(error):
        NO_DELAY_RETRY_POLICY.run(stage)
    assert len(calls) == attempts
