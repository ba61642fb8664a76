"""Tests that CSV exports round-trip every value. The edge-case strings are synthetic."""

import csv
import os
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.jobs.export import export_tables
from chartlake.sources.csv_file import write_csv_file
from chartlake.sources.datasets import LayerReader
from chartlake.sources.storage import Location
from chartlake.tables import COMMENTS, COMMENT_TEXT, WAREHOUSE_TABLES
from tests.odd_tables import TEXTS
from tests.support import WEEK_1, to_multiset, create_df, table, values

CSV_EDGE_CASES = [
    *TEXTS,
    None,
    '"',
    "\\",
    '\\"',
    '"\\',
    ",",
    "#",
    "\r",
    "\n",
    "\t",
    "x" * 10_000,
]


def comments(spark, texts):
    """Build a comments DataFrame with each text in the first, a middle and the last column."""
    text_columns = ("comment_id", COMMENT_TEXT, "ingestion_time_utc")
    rows = (dict.fromkeys(text_columns, text) for text in texts)
    return create_df(
        spark,
        COMMENTS,
        *rows,
        {"published_date_utc": date(2026, 3, 4), "like_count": -1},
    )


def assert_readers_return_rows(file, expected_df):
    """Assert that the library's parallel reader and Spark's CSV reader return the expected rows."""
    assert file.read().select(F.spark_partition_id()).distinct().count() > 1
    assert values(file.read()) == values(expected_df)
    options = {
        "escape": file.escape,
        "charToEscapeQuoteEscaping": file.escape,
        "lineSep": "\n",
    }
    spark_csv_df = expected_df.sparkSession.read.options(
        header=True, multiLine=True, **options
    ).csv(file.location.pattern, file.schema, nullValue="no text equals this")
    assert values(spark_csv_df) == values(expected_df)


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_edge_case_values_round_trip_with_either_escape(spark, place, escape):
    df = comments(spark, CSV_EDGE_CASES)
    assert_readers_return_rows(write_csv_file(df, place, "comments.csv", escape), df)
    assert os.listdir(place.uri) == ["comments.csv"]


@given(
    texts=st.lists(
        st.text('a,"\\\r\n\t #\x00\ufeff😀', max_size=6), min_size=150, max_size=150
    ),
    escape=st.sampled_from('"\\'),
)
def test_arbitrary_text_round_trips(spark, place, texts, escape):
    df = comments(spark, texts)
    assert_readers_return_rows(write_csv_file(df, place, "comments.csv", escape), df)


def test_text_round_trips_through_stdlib_csv_reader(spark, place):
    file = write_csv_file(comments(spark, TEXTS), place, "comments.csv")
    with open(file.location.uri, newline="", encoding="utf-8") as stream:
        records = list(csv.DictReader(stream))
    assert sorted(record[COMMENT_TEXT] for record in records) == sorted([*TEXTS, ""])
    assert max(record["published_date_utc"] for record in records) == "2026-03-04"


@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
@pytest.mark.parametrize("escape", ['"', "\\"])
def test_export_to_unmounted_storage_round_trips(
    spark, place, monkeypatch, file_system, escape
):
    """Of the two file systems, only RawLocalFileSystem supports concat, as HDFS does."""
    spark = spark.newSession()
    spark.conf.set("fs.file.impl", f"org.apache.hadoop.fs.{file_system}")
    spark.conf.set("fs.file.impl.disable.cache", "true")
    place = Location(spark, place.uri)
    monkeypatch.setattr(Location, "mounted_path", None)
    write_csv_file(comments(spark, ["earlier"]), place, "comments.csv")
    df = comments(spark, CSV_EDGE_CASES)
    assert_readers_return_rows(write_csv_file(df, place, "comments.csv", escape), df)
    assert place.names() == ["comments.csv"]


def test_extreme_dates_and_single_column_null_round_trip(spark, place):
    days = ["+10000-01-01", "0001-01-01", "-0044-03-15", None]
    df = table(spark, day=days).selectExpr("date(day) AS day")
    actual_df = write_csv_file(df, place, "days.csv").read()
    assert values(actual_df.selectExpr("string(day)")) == to_multiset(*days)


def test_second_export_overwrites_files_and_empty_tables_keep_header(
    spark, place, odd_dir, empty_dir
):
    export_tables(LayerReader(spark, odd_dir, "dw"), place, WEEK_1)
    export_tables(LayerReader(spark, empty_dir, "dw"), place, WEEK_1)
    assert {name: (place / name).read_text() for name in os.listdir(place.uri)} == {
        f"{name}.csv": ",".join(spec.columns) + "\n"
        for name, spec in WAREHOUSE_TABLES.items()
    }


@pytest.mark.parametrize(
    "arguments",
    [
        {"run_date": None},
        {"run_date": "4 March"},
        {"run_date": WEEK_1, "tables": ["videos", "users"]},
        {"run_date": WEEK_1, "escape": ","},
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(
    spark, place, odd_dir, arguments
):
    with pytest.raises(ValueError):
        export_tables(LayerReader(spark, odd_dir, "dw"), place, **arguments)
    assert not place.exists()
