import pytest

from chartlake.arguments import (
    check_choice,
    check_clock,
    check_run_dates,
    check_write_mode,
)


def test_run_dates_are_sorted_and_deduplicated():
    assert check_run_dates("2026-03-04") == ["2026-03-04"]
    dates = ["2026-03-11", "2024-02-29", "2026-03-11"]
    assert check_run_dates(dates) == ["2024-02-29", "2026-03-11"]


@pytest.mark.parametrize(
    "dates",
    [
        None,
        [],
        "",
        "04-03-2026",
        "2026-3-4",
        "20260304",
        "2026-02-30",
        "2026-W10-3",
        [None],
    ],
)
def test_rejects_missing_or_malformed_run_dates(dates):
    with pytest.raises(ValueError, match="run date"):
        check_run_dates(dates)


def test_clock_accepts_valid_time_and_defaults_to_now():
    assert check_clock("02:30:00") == "02:30:00"
    assert check_clock(check_clock(None))


@pytest.mark.parametrize(
    "clock", ["2:30:00", "02:30", "24:00:00", "02:30:00+01:00", ""]
)
def test_clock_rejects_malformed_time(clock):
    with pytest.raises(ValueError, match="clock"):
        check_clock(clock)


def test_choice_normalizes_input_and_lists_options_on_error():
    assert check_choice("table", " Videos ", ["videos"]) == "videos"
    with pytest.raises(
        ValueError, match="unknown table 'users'; expected one of: a, b"
    ):
        check_choice("table", "users", ["a", "b"])


def test_write_mode_accepts_errorifexists_as_alias_for_error():
    assert check_write_mode("ErrorIfExists") == check_write_mode("error") == "error"
