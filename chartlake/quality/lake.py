"""Data quality checks for lake tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.hashes import fingerprint
from chartlake.functions.nested import named_struct
from chartlake.functions.paths import run_date_folder
from chartlake.jobs.silver import comments_per_run, videos_per_chart
from chartlake.operators.calendar import collect_run_dates, filter_by_dates
from chartlake.operators.joins import prefilter_by_batch_keys
from chartlake.quality.compare import compare_tables
from chartlake.scratch import materialize
from chartlake.tables import (
    CHART_ENTRY_KEY,
    COUNT_COLUMNS,
    INGESTION_DATE,
    COMMENT_TEXT,
)

RUN_WEEKDAY = "Wednesday"

_BASELINE_CHART_COUNT = 4


def repeated_merge_keys(videos: DataFrame) -> DataFrame:
    """Find duplicate merge keys in the video table and count their distinct row versions."""
    return (
        videos.dropna(subset=["video_id"])
        .groupBy(*CHART_ENTRY_KEY, "view_count", *fingerprint(*videos.columns))
        .count()
        .groupBy(*CHART_ENTRY_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("view_count").alias("min_views"),
            F.max("view_count").alias("max_views"),
        )
        .filter(F.col("row_count") > 1)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, blank, distinct and top-value counts per ingestion date and column."""
    columns = [name for name in df.columns if name != INGESTION_DATE]
    frequencies = (
        df.selectExpr(
            INGESTION_DATE, *(f"CAST({name} AS string) AS {name}" for name in columns)
        )
        .unpivot(INGESTION_DATE, columns, "column_name", "value")
        .groupBy(INGESTION_DATE, "column_name", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    return frequencies.groupBy(INGESTION_DATE, "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def chart_volume_alerts(videos: DataFrame) -> DataFrame:
    """Flag weekly charts that are missing or under half the median size of a region's last four."""
    sizes = videos.groupBy(
        "region_code", F.col(INGESTION_DATE).cast("date").alias("day")
    ).agg(F.count_distinct("video_id").alias("size"))
    regions = sizes.groupBy("region_code").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "size"))).alias("sizes"),
        F.next_day(F.min("day") - 1, RUN_WEEKDAY).alias("first_due"),
    )
    scheduled_dates = F.sequence("first_due", "last_day", F.expr("INTERVAL 7 DAYS"))
    expected = (
        regions.withColumn(
            "last_day", videos.select(F.max(INGESTION_DATE).cast("date")).scalar()
        )
        .filter(F.col("first_due") <= F.col("last_day"))
        .withColumn("day", F.explode(scheduled_dates))
        .select(
            "region_code",
            F.col("day").cast("string").alias("run_date"),
            F.coalesce(F.try_element_at("sizes", "day"), F.lit(0)).alias("video_count"),
        )
    )
    size = F.col("video_count")
    history_window = (
        Window.partitionBy("region_code")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_first = F.reverse(
        F.collect_list(F.when(size > 0, size)).over(history_window)
    )
    lower, upper = (
        F.get("recent", F.shiftright(F.size("recent") - offset, 1)) for offset in (1, 0)
    )
    alert = F.when(size == 0, "missing").when(size < F.col("usual_count") / 2, "short")
    return (
        expected.withColumn(
            "recent", F.sort_array(F.slice(latest_first, 1, _BASELINE_CHART_COUNT))
        )
        .withColumn("usual_count", (lower + upper) / 2)
        .select(
            "region_code",
            "run_date",
            alert.alias("alert"),
            "video_count",
            "usual_count",
        )
        .dropna(subset=["alert"])
    )


def comment_merge_changes(comment_files: DataFrame, comments: DataFrame) -> DataFrame:
    """Preview each run's inserts and updates from merging the files into `comments` (dry run)."""
    state = F.struct(INGESTION_DATE, "like_count", COMMENT_TEXT)
    comment_window = Window.partitionBy("comment_id").orderBy(INGESTION_DATE)
    incoming = materialize(
        comments_per_run(comment_files)
        .dropna(subset=["comment_id"])
        .select(
            "comment_id",
            state.alias("new"),
            F.lag(state).over(comment_window).alias("merged"),
        )
    )
    existing = prefilter_by_batch_keys(comments, incoming, ["comment_id"])
    stored = existing.select("comment_id", state.alias("stored"))
    new = F.col("new")
    old = F.coalesce("merged", "stored")
    return incoming.join(stored, "comment_id", "left").select(
        new[INGESTION_DATE].alias("run_date"),
        "comment_id",
        F.when(old.isNull(), "insert").otherwise("update").alias("action"),
        old[INGESTION_DATE].alias("previous_date"),
        (new["like_count"].cast("bigint") - old["like_count"]).alias("like_change"),
        F.when(old.isNotNull(), ~new[COMMENT_TEXT].eqNullSafe(old[COMMENT_TEXT])).alias(
            "text_changed"
        ),
    )


def find_decreasing_counts(videos: DataFrame) -> DataFrame:
    """Find cumulative view, like or comment counts below their previous non-null value.

    Counts decrease when the platform removes purchased views or spam, which shows up as negative
    growth in reports.
    """
    history_window = (
        Window.partitionBy("video_id")
        .orderBy(INGESTION_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_change_struct(column: str) -> Column:
        observed_date = F.when(F.col(column).isNotNull(), F.col(INGESTION_DATE))
        return named_struct(
            count_name=F.lit(column),
            total=F.col(column),
            previous_date=F.last(observed_date, ignorenulls=True).over(history_window),
            previous_total=F.last(column, ignorenulls=True).over(history_window),
        )

    return (
        videos.dropna(subset=["video_id"])
        .groupBy("video_id", INGESTION_DATE)
        .agg(*(F.max(column).alias(column) for column in COUNT_COLUMNS))
        .withColumn("changes", F.array(*map(build_change_struct, COUNT_COLUMNS)))
        .select("video_id", INGESTION_DATE, F.inline("changes"))
        .filter(F.col("total") < F.col("previous_total"))
    )


def reconcile_with_raw(video_files: DataFrame, videos: DataFrame) -> DataFrame:
    """Count raw-only, lake-only, equal and differing entries per run date with raw chart pages.

    A date with raw-only entries or mismatched counts needs to be loaded into the lake.
    """
    landed_dates = collect_run_dates(video_files, run_date_folder(F.col("path")))
    tables = {
        "raw": videos_per_chart(video_files),
        "lake": filter_by_dates(videos, landed_dates),
    }
    return compare_tables(tables, CHART_ENTRY_KEY, COUNT_COLUMNS)
