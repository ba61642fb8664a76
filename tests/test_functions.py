from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.functions import hashes, nested, numbers, paths, text, times
from tests.support import table


def apply(spark, function, inputs):
    return [
        row[0]
        for row in table(spark, x=list(inputs)).select(function(F.col("x"))).collect()
    ]


def assert_maps(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def batches_of(strategy):
    return st.lists(strategy, min_size=50, max_size=50)


def date_and_clock(instant_text):
    instant = times.parse_instant(instant_text)
    return F.struct(times.utc_date(instant), times.utc_time_of_day(instant))


def test_duration_sums_integer_days_hours_minutes_and_seconds(spark):
    cases = {
        "PT45S": 45,
        "PT10M": 600,
        "PT1H2M3S": 3723,
        "P1DT2H": 93600,
        "pt1h1s": 3601,
        "PT2M7.25S": 120,
        "P30000DT0S": 2_592_000_000,
        "PT2147483647S": 2_147_483_647,
        "PT1M2147483648S": 60,
        **dict.fromkeys(["P2W", "P1M", "PT1.5S", "PT٣S", "", None], 0),
    }
    assert_maps(spark, times.duration_seconds, cases)


@given(batches_of(st.integers(0, 10**12)))
def test_iso_durations_round_trip(spark, seconds):
    durations = [
        f"P{s // 86400}DT{s // 3600 % 24}H{s // 60 % 60}M{s % 60}S" for s in seconds
    ]
    assert apply(spark, times.duration_seconds, durations) == seconds


def test_instants_split_into_utc_date_and_time_or_null_if_invalid(spark):
    invalid = [
        "2026-02-30T10:00:00Z",
        "2026-03-01T10:00:00",
        "2026-03-01",
        "now",
        "",
        None,
    ]
    cases = {
        "2026-03-01T01:00:00+05:30": (date(2026, 2, 28), "19:30:00"),
        "2026-03-08T05:59:59.999Z": (date(2026, 3, 8), "05:59:59"),
        "1969-12-31T23:59:59.5Z": (date(1969, 12, 31), "23:59:59"),
        **dict.fromkeys(invalid, (None, None)),
    }
    assert_maps(spark, date_and_clock, cases)


OFFSETS = st.integers(-720, 840).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@given(
    batches_of(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=OFFSETS)
    )
)
def test_utc_date_and_time_match_python_datetime(spark, instants):
    utc_instants = [instant.astimezone(timezone.utc) for instant in instants]
    expected = [(instant.date(), f"{instant:%H:%M:%S}") for instant in utc_instants]
    assert apply(spark, date_and_clock, map(datetime.isoformat, instants)) == expected


def test_hour_start_truncates_in_utc_despite_half_hour_timezone_offset(spark):
    def get_hour_start_seconds(instant):
        return F.unix_seconds(times.utc_hour_start(times.parse_instant(instant)))

    assert_maps(
        spark,
        get_hour_start_seconds,
        {"1970-01-01T01:59:59Z": 3600, "1969-12-31T23:00:01Z": -3600},
    )


def test_integer_parsing_allows_only_sign_leading_zeros_and_surrounding_spaces(spark):
    invalid = ["12x", "1.0", "1e3", "1 2", "\t7", "7\n", "", "+", str(2**63), None]
    cases = {" +007 ": 7, "-3": -3, str(2**63 - 1): 2**63 - 1, **dict.fromkeys(invalid)}
    assert_maps(spark, numbers.whole_number, cases)
    int32_cases = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert_maps(spark, lambda column: numbers.whole_number(column, "int"), int32_cases)


@given(batches_of(st.integers(-(2**63), 2**63 - 1)))
def test_magnitude_is_non_decreasing(spark, values):
    buckets = apply(spark, numbers.magnitude, sorted(values))
    assert buckets == sorted(buckets)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            paths.region_folder,
            {"s3a://b/x/raw/2026-03-04/US/videos_1.json": "US", "a.json": None},
        ),
        (
            paths.run_date_folder,
            {"raw/2026-03-04/US/videos_1.json": "2026-03-04", "a/b": None},
        ),
        (paths.file_stem, {"util/categories/DE.old.json": "DE", "plain": "plain"}),
        (
            paths.file_number,
            {"raw/d/US/videos_12.json": 12, "raw/d/US/videos.json": None},
        ),
        (
            text.strip_handle_sign,
            {"@ann": "ann", "@@ann": "@ann", "a@b": "a@b", "@": ""},
        ),
        (
            text.plain_text,
            {" Buy\tTHIS \r\n now ": "buy this now", "a\u00a0b": "a\u00a0b"},
        ),
        (
            text.words,
            {"It's 2 ÜBER_cool, да!": ["it", "s", "2", "über", "cool", "да"], "…": []},
        ),
        (text.hashtags, {"#Fun #fun a#b_1 # ##Да": ["fun", "b_1", "да"], None: None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_and_path_functions(spark, function, cases):
    assert_maps(spark, function, cases)


def test_words_below_minimum_length_are_filtered_out(spark):
    assert_maps(
        spark, lambda column: text.words(column, 3), {"an old song": ["old", "song"]}
    )


def test_first_map_entry_follows_document_order(spark):
    def get_first_entry(document):
        ratings = F.from_json(document, "map<string,string>")
        return F.struct(nested.first_key(ratings), nested.first_value(ratings))

    assert_maps(
        spark,
        get_first_entry,
        {'{"z": "12", "a": "16"}': ("z", "12"), "{}": (None, None)},
    )


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    df = table(
        spark,
        a=pa.array(["x", None, "xy", "x", "", None, "x"]),
        b=pa.array([None, "x", "", "y", "", None, "y"]),
    )
    assert len(set(df.select(*hashes.fingerprint("a", "b")).collect())) == 6
