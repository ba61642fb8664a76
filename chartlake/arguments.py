"""Argument validation, so jobs fail fast before writing any data."""

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, time, timezone

RunDates = str | Iterable[str]

WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def check_choice(label: str, value: str, choices: Collection[str]) -> str:
    """Return `value` trimmed and lowercased, validating that it is one of `choices`."""
    normalized = str(value).strip().lower()
    if normalized not in choices:
        raise ValueError(
            f"unknown {label} {value!r}; expected one of: {', '.join(choices)}"
        )
    return normalized


def check_identifier(label: str, name: str) -> str:
    """Validate and return an identifier that needs no quoting in SQL or in a path."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain {label} name")
    return name


def check_stored_names(
    overrides: Mapping[str, str] | None, tables: Collection[str]
) -> dict[str, str]:
    """Validate `overrides` and map each table to a unique stored name, defaulting to its own."""
    stored_names = dict(zip(tables, tables))
    for table, name in (overrides or {}).items():
        stored_names[check_choice("table", table, tables)] = check_identifier(
            "table", name
        )
    if len({name.lower() for name in stored_names.values()}) < len(stored_names):
        raise ValueError(f"two tables cannot be stored under one name: {stored_names}")
    return stored_names


def check_write_mode(mode: str) -> str:
    """Validate and return the write mode, normalizing `errorifexists` to `error`."""
    mode = check_choice("write mode", mode, WRITE_MODES)
    return "error" if mode == "errorifexists" else mode


def is_run_date(text: str) -> bool:
    """Return whether `text` is a valid yyyy-MM-dd date."""
    return _is_canonical(text, date)


def check_run_date(text: str) -> str:
    """Validate and return a yyyy-MM-dd run date."""
    if not is_run_date(text):
        raise ValueError(f"run date {text!r} is not a valid yyyy-MM-dd date")
    return text


def check_run_dates(run_dates: RunDates | None) -> list[str]:
    """Validate one or more run dates and return them deduplicated, in ascending order."""
    dates = [run_dates] if isinstance(run_dates, str) else list(run_dates or ())
    if not dates:
        raise ValueError("a run date is required")
    return sorted(set(map(check_run_date, dates)))


def check_clock(clock: str | None) -> str:
    """Validate and return the HH:mm:ss load time, defaulting to the current UTC time."""
    if clock is None:
        return datetime.now(timezone.utc).strftime("%H:%M:%S")
    if not _is_canonical(clock, time) or len(clock) != len("HH:mm:ss"):
        raise ValueError(f"clock {clock!r} is not a valid HH:mm:ss time")
    return clock


def _is_canonical(text: str, temporal_type: type[date] | type[time]) -> bool:
    try:
        return temporal_type.fromisoformat(text).isoformat() == text
    except (TypeError, ValueError):
        return False
