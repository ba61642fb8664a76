"""Data quality checks for raw files."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.functions.numbers import whole_number
from chartlake.functions.times import (
    days_between,
    duration_seconds,
    parse_instant,
    utc_date,
)
from chartlake.operators.joins import find_missing_rows
from chartlake.operators.sets import union_all
from chartlake.operators.sizes import repartition_for_parsing
from chartlake.scratch import materialize
from chartlake.sources.documents import (
    BATCH_COLUMNS,
    count_items,
    declared_fields,
    is_json,
    read_batch_items,
    read_items,
    with_batch_columns,
)
from chartlake.sources.snapshots import SnapshotTable

UNUSABLE_STATUSES = ("blank", "malformed", "no_items")

# Parsers for the string fields that loads or reports convert to other types.
_CONVERSIONS = {
    "videos": {
        "category_id": partial(whole_number, data_type="int"),
        "published_at": parse_instant,
        "view_count": whole_number,
        "like_count": whole_number,
        "comment_count": whole_number,
    },
    "comments": {"published_at": parse_instant},
}


def file_status(body: Column, item_count: Column) -> Column:
    """Return `ok`, `empty` or one of `UNUSABLE_STATUSES` for a body and its `count_items` value."""
    return (
        F.when(item_count > 0, "ok")
        .when(item_count == 0, "empty")
        .when(body.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(is_json(body), "no_items")
        .otherwise("malformed")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add batch columns, `status`, `item_count` and `days_late` to each video or comment file."""
    body = F.col("body")
    item_count = F.col("item_count")
    return (
        with_batch_columns(repartition_for_parsing(files))
        .withColumn("item_count", count_items(body))
        .withColumns(
            {
                "status": file_status(body, item_count),
                "item_count": F.coalesce(item_count, F.lit(0)),
                "days_late": days_between(
                    F.col("run_date"), utc_date(F.col("landed_at"))
                ),
            }
        )
    )


def audit_files(files: DataFrame, quarantine: SnapshotTable) -> DataFrame:
    """Classify files tagged with a `kind` and idempotently append unusable ones to `quarantine`."""
    audit_columns = (
        "path",
        "kind",
        *BATCH_COLUMNS,
        "status",
        "item_count",
        "days_late",
    )
    is_unusable = F.col("status").isin(*UNUSABLE_STATUSES)
    audit = materialize(
        classify_files(files).select(
            *audit_columns, F.when(is_unusable, F.col("body")).alias("body")
        )
    )
    to_quarantine = audit.filter(is_unusable).select("path", "body", "status")
    if quarantine.exists():
        to_quarantine = find_missing_rows(to_quarantine, quarantine.read(), ["path"])
    quarantine.write(to_quarantine.hint("rebalance"), "append")
    return audit.select(*audit_columns)


def batch_inventory(files: DataFrame, kind: str) -> DataFrame:
    """Count files with items, total items and distinct ids per run date and region."""
    return (
        read_batch_items(files, kind, ["id"])
        .groupBy(F.lit(kind).alias("kind"), *BATCH_COLUMNS)
        .agg(
            F.count_if(F.col("position") == 1).alias("file_count"),
            F.count("*").alias("item_count"),
            F.count_distinct("id").alias("id_count"),
        )
    )


def find_missing_required_fields(files: DataFrame, kind: str) -> DataFrame:
    """Return items with missing or null required fields, along with the names of those fields."""
    required = sorted(
        (field.name, column)
        for column, field in declared_fields(kind).items()
        if field.required
    )
    missing = F.concat_ws(
        ",", *(F.when(F.isnull(column), name) for name, column in required)
    )
    return (
        read_items(files, kind, [column for _, column in required])
        .select(
            "path",
            F.col("position").alias("item_position"),
            F.lit(kind).alias("kind"),
            F.col("id").alias("item_id"),
            missing.alias("missing_fields"),
        )
        .filter(F.col("missing_fields") != "")
    )


def find_unparseable_values(files: DataFrame, kind: str) -> DataFrame:
    """Return non-null raw values that parse to null, with their item counts and run date ranges.

    In the lake these look like hidden counts or missing dates, so upstream format changes can
    only be detected in the raw files.
    """
    conversions = _CONVERSIONS[kind]
    fields = declared_fields(kind, list(conversions))
    parse_checks = (
        named_struct(
            field_name=F.lit(fields[name].name),
            raw_value=F.when(convert(F.col(name)).isNull(), F.col(name)),
        )
        for name, convert in conversions.items()
    )
    return (
        read_batch_items(files, kind, list(conversions))
        .select("run_date", F.inline(F.array(*parse_checks)))
        .dropna(subset=["raw_value"])
        .groupBy(F.lit(kind).alias("kind"), "field_name", "raw_value")
        .agg(
            F.count("*").alias("item_count"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
        )
    )


def summarise_parsed_durations(video_files: DataFrame) -> DataFrame:
    """Return each distinct duration string with its parsed value in seconds and its item count."""
    return (
        read_items(video_files, "videos", ["duration"])
        .groupBy("duration")
        .agg(
            duration_seconds(F.col("duration")).alias("seconds"),
            F.count("*").alias("item_count"),
        )
    )


def comment_fetch_gaps(video_files: DataFrame, comment_files: DataFrame) -> DataFrame:
    """Find charted videos with a positive comment count but no comments landed in their batch.

    A restarted fetch skips batches that already have a chart, so it never backfills these gaps.
    """
    charted = read_batch_items(video_files, "videos", ["id", "comment_count"]).select(
        *BATCH_COLUMNS,
        F.col("id").alias("video_id"),
        whole_number(F.col("comment_count")).alias("comment_count"),
        F.lit(False).alias("landed"),
    )
    landed_comments = read_batch_items(comment_files, "comments", ["video_id"]).select(
        *BATCH_COLUMNS, "video_id", F.lit(True).alias("landed")
    )
    landed_in_any_region = F.bool_or("landed").over(
        Window.partitionBy("run_date", "video_id")
    )
    return (
        union_all([charted, landed_comments])
        .dropna(subset=["video_id"])
        .groupBy(*BATCH_COLUMNS, "video_id")
        .agg(
            F.max("comment_count").alias("comment_count"),
            F.bool_or("landed").alias("landed"),
        )
        .withColumn("landed_elsewhere", landed_in_any_region)
        .filter((F.col("comment_count") > 0) & ~F.col("landed"))
        .drop("landed")
    )


def count_duplicate_comment_fetches(comment_files: DataFrame) -> DataFrame:
    """Summarise duplicate comment requests for the same video in each run.

    Comments are the same in every region, but are fetched for each chart that lists the video.
    `repeat_share` is the fraction of the request quota that deduplicating fetches would save.
    """
    fetch_count = F.sum("fetches")
    video_count = F.count("*")
    return (
        read_batch_items(comment_files, "comments", ["video_id"])
        .dropna(subset=["video_id"])
        .groupBy("run_date", "video_id")
        .agg(F.count_distinct("path").alias("fetches"))
        .groupBy("run_date")
        .agg(
            fetch_count.alias("fetch_count"),
            video_count.alias("video_count"),
            F.max("fetches").alias("most_per_video"),
            ((fetch_count - video_count) / fetch_count).alias("repeat_share"),
        )
    )
