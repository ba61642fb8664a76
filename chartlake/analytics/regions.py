"""Reports that compare regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.operators.overlap import compute_pairwise_overlaps
from chartlake.sources.documents import read_batch_items
from chartlake.tables import INGESTION_DATE


def compute_chart_similarity(videos: DataFrame) -> DataFrame:
    """Compute video overlap per region pair, and how often each charted a shared video first."""
    first_appearances = (
        videos.dropna(subset=["video_id"])
        .groupBy(
            F.col("region_code").alias("set_id"), F.col("video_id").alias("member")
        )
        .agg(F.min(F.unix_date(F.col(INGESTION_DATE).cast("date"))).alias("since"))
    )
    shared_count = F.col("shared")
    set_size = F.max(F.when(F.col("set_a") == F.col("set_b"), shared_count))
    size_a, size_b = (
        set_size.over(Window.partitionBy(set_col)) for set_col in ("set_a", "set_b")
    )
    return (
        compute_pairwise_overlaps(first_appearances)
        .select(
            F.col("set_a").alias("region_a"),
            F.col("set_b").alias("region_b"),
            shared_count.alias("shared_videos"),
            (shared_count / (size_a + size_b - shared_count)).alias("jaccard"),
            "a_first",
            "b_first",
        )
        .filter(F.col("region_a") != F.col("region_b"))
    )


def blocked_videos(video_files: DataFrame) -> DataFrame:
    """Count the charted videos blocked in each region per run, and how many still chart there."""
    items = read_batch_items(video_files, "videos", ["id", "blocked"]).dropna(
        subset=["id"]
    )
    # Each item emits a row for its own region, each blocked region and null (all regions),
    # so the run total is computed in the same scan of the files.
    charted_regions = F.array(F.col("region_code"), F.lit(None))
    region_flags = F.concat(
        F.transform(
            charted_regions, lambda code: named_struct(code=code, blocks=F.lit(False))
        ),
        F.transform(
            F.array_compact(F.coalesce("blocked", F.array())),
            lambda code: named_struct(code=code, blocks=F.lit(True)),
        ),
    )
    region_counts = (
        items.select("run_date", "id", F.inline(region_flags))
        .groupBy("run_date", "code", "id")
        .agg(
            F.bool_or("blocks").alias("blocked"),
            F.bool_or(~F.col("blocks")).alias("charted"),
        )
        .groupBy("run_date", "code")
        .agg(
            F.count("*").alias("videos"),
            F.count_if("blocked").alias("blocked_videos"),
            F.count_if(F.col("blocked") & F.col("charted")).alias("charting_anyway"),
        )
    )
    total_videos = F.max("videos").over(Window.partitionBy("run_date"))
    return region_counts.select(
        "run_date",
        F.col("code").alias("blocked_region"),
        "blocked_videos",
        (F.col("blocked_videos") / total_videos).alias("blocked_share"),
        "charting_anyway",
    ).filter(F.col("blocked_videos") > 0)
