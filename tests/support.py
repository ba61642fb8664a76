"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import hashlib
import io
import json
import math
import uuid
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartlake.sources.datasets import FILE_TABLES, TABLES
from chartlake.sources.raw import FileTables
from chartlake.tables import INGESTION_TIME, INGESTION_DATE, RAW_FILES

WEEK_1 = "2026-03-04"
WEEK_2 = "2026-03-11"
WEEK_3 = "2026-03-18"
START = datetime(2026, 3, 4, 2, 30, tzinfo=timezone.utc)

_DEFAULTS = {
    INGESTION_DATE: WEEK_1,
    INGESTION_TIME: "02:30:00",
    "region_code": "US",
    "content_duration_seconds": 0,
}


def video_item(video_id, views=None, **snippet):
    return {"id": video_id, "snippet": snippet, "statistics": {"viewCount": views}}


def comment_item(comment_id, likes=None, video_id="v1", **snippet):
    comment = {"id": comment_id, "snippet": {"likeCount": likes, **snippet}}
    return {"snippet": {"topLevelComment": comment, "videoId": video_id}}


def generate_long_ids(count):
    """Return distinct 64-character IDs that compress poorly, like real IDs."""
    return [hashlib.sha256(str(number).encode()).hexdigest() for number in range(count)]


def make_raw_file(path, content, minute=0):
    """Build a raw file record from a list of items or a literal body string."""
    body = (
        content
        if isinstance(content, str)
        else json.dumps({"items": content}, indent=1)
    )
    return {"path": path, "landed_at": START + timedelta(minutes=minute), "body": body}


def video_file(content, date=WEEK_1, region="US", number=1, minute=0):
    return make_raw_file(f"raw/{date}/{region}/videos_{number}.json", content, minute)


def comment_file(content, date=WEEK_1, region="US", number=1, minute=0):
    return make_raw_file(f"raw/{date}/{region}/comments_{number}.json", content, minute)


def region_list(*codes, minute=0):
    items = [
        {"id": code, "snippet": {"gl": code, "name": f"Land {code}"}} for code in codes
    ]
    return make_raw_file("util/regions.json", items, minute)


def category_file(region, *ids):
    items = [
        {"id": category_id, "snippet": {"title": f"Title {category_id}"}}
        for category_id in ids
    ]
    return make_raw_file(f"util/categories/{region}.json", items)


def rows_to_dicts(columns, *rows):
    """Convert tuples to dicts keyed by the whitespace-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_arrow_table(spec, rows):
    """Build an Arrow table from dicts, filling missing columns with their default or null."""
    return pa.Table.from_pylist(
        [_DEFAULTS | row for row in rows], to_arrow_schema(spec.schema)
    )


def create_df(spark, spec, *rows):
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def responses(spark, *files):
    """Build a raw source from file records, grouped by the file kind in each path."""
    return FileTables(
        {
            kind: create_df(
                spark, RAW_FILES, *(file for file in files if kind in file["path"])
            )
            for kind in FILE_TABLES
        }
    )


def write_data_folder(folder, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[name], rows), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in TABLES:
                connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return the rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def table(spark, **columns):
    """Create a DataFrame from equal-length lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def measure_driver_result_bytes(spark, action):
    """Run `action` and return the total size in bytes of task results sent to the driver."""
    return sum(stage.resultSize() for stage in _run_and_get_stages(spark, action))


def count_shuffled_and_written_rows(spark, action):
    """Run `action` and return the total number of shuffle write and output records."""
    stages = _run_and_get_stages(spark, action)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def _run_and_get_stages(spark, action):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict skipped stages first. They ran no tasks, so they are safe to omit.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def values(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def to_multiset(*rows):
    """Build a multiset to compare with `values`, treating non-tuples as single-column rows."""
    return Counter(row if isinstance(row, tuple) else (row,) for row in rows)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _get_schema_signature(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table):
    columns = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
