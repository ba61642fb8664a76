"""Reports on charts, regions and channels."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import channels, charts, regions
from chartlake.plans.sql_parts import items_sql, whole_number_sql
from chartlake.sources.datasets import read_table, read_tables


def top_videos_per_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos per region and run date.

    Videos are deduplicated within each chart, keeping the highest view count. Videos with a null
    view count are excluded, and ties are broken by ascending video ID.
    """
    return charts.get_top_videos(read_table(spark, data_dir, "lake_videos"))


TOP_VIDEOS_PER_CHART_SQL = """
SELECT ingestion_date_utc, region_code, (row_number() OVER (
        PARTITION BY ingestion_date_utc, region_code ORDER BY view_count DESC, video_id))::INT
    AS view_rank, video_id, video_title, view_count
FROM (
    FROM lake_videos WHERE video_id IS NOT NULL AND view_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_date_utc, region_code, video_id
        ORDER BY view_count DESC, video_title) = 1)
QUALIFY view_rank <= 10
"""


def chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's chart rank and its rank change since the previous chart.

    Reads the raw files because the lake does not preserve chart order. `places_gained` is positive
    when a video moves up, and null if it was absent from the region's previous chart.
    """
    return charts.compute_chart_positions(read_table(spark, data_dir, "video_files"))


CHART_POSITIONS_SQL = rf"""
WITH ranks AS (
    SELECT run_date, region_code, item->>'id' AS video_id,
        dense_rank() OVER (PARTITION BY region_code ORDER BY run_date) AS chart,
        row_number() OVER (PARTITION BY run_date, region_code
            ORDER BY min([regexp_extract(path, '_(\d+)\.json', 1)::BIGINT, pos])) AS chart_rank
    FROM {items_sql("video_files")} WHERE video_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT r.* EXCLUDE (chart), p.chart_rank AS previous_rank,
    p.chart_rank - r.chart_rank AS places_gained
FROM ranks r LEFT JOIN ranks p
    ON p.region_code = r.region_code AND p.video_id = r.video_id AND p.chart = r.chart - 1
"""

_ENTRIES_SQL = """(
    SELECT DISTINCT video_id, region_code, ingestion_date_utc,
        dense_rank() OVER (PARTITION BY region_code ORDER BY ingestion_date_utc) AS chart,
        max(ingestion_date_utc) OVER (PARTITION BY region_code) AS latest_date
    FROM lake_videos WHERE video_id IS NOT NULL)"""


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks of consecutive chart appearances per region.

    There is one row per video, region and streak; a `streak_number` above 1 indicates a re-entry.
    A streak is `ongoing` if it includes the region's latest chart.
    """
    return charts.compute_streaks(read_table(spark, data_dir, "lake_videos"))


CHART_STREAKS_SQL = f"""
SELECT video_id, region_code, streak_number, min(ingestion_date_utc) AS first_date,
    max(ingestion_date_utc) AS last_date, count(*)::INT AS chart_count,
    bool_or(ingestion_date_utc = latest_date) AS ongoing
FROM (
    SELECT *,
        (count(*) FILTER (opens) OVER (PARTITION BY video_id, region_code ORDER BY chart))::INT
            AS streak_number
    FROM (
        SELECT *, chart - 1 IS DISTINCT FROM
            lag(chart) OVER (PARTITION BY video_id, region_code ORDER BY chart) AS opens
        FROM {_ENTRIES_SQL}))
GROUP BY ALL
"""


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and dropped videos for each chart.

    Each chart is compared with the region's previous chart. `stayed`, `debuted` and `returned`
    sum to the chart size, and their proportions indicate how volatile the chart is.
    """
    return charts.compute_turnover(read_table(spark, data_dir, "lake_videos"))


CHART_TURNOVER_SQL = f"""
SELECT region_code, ingestion_date_utc, len(ids) AS video_count,
    len(list_intersect(ids, previous)) AS stayed,
    len(ids) - len(list_intersect(ids, earlier)) AS debuted,
    video_count - stayed - debuted AS returned, len(previous) - stayed AS dropped
FROM (
    SELECT *, coalesce(lag(ids) OVER w, []) AS previous,
        coalesce(flatten(list(ids) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
            AS earlier
    FROM (
        SELECT region_code, ingestion_date_utc, list(video_id) AS ids FROM {_ENTRIES_SQL}
        GROUP BY ALL)
    WINDOW w AS (PARTITION BY region_code ORDER BY ingestion_date_utc))
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of the videos in each chart.

    Videos with a missing or unparseable category are grouped under null, so each chart's shares
    sum to 1. The global chart has no category titles.
    """
    return charts.category_share(
        *read_tables(spark, data_dir, "lake_videos", "dw_categories")
    )


CATEGORY_SHARE_SQL = f"""
WITH totals AS (
    SELECT ingestion_date_utc, region_code, category AS category_id, count(*) AS video_count,
        sum(views)::BIGINT AS total_views
    FROM (
        SELECT ingestion_date_utc, region_code, video_id, max(view_count) AS views,
            min({whole_number_sql("category_id", "INT")}) AS category
        FROM lake_videos WHERE video_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), titles AS (
    FROM dw_categories
    QUALIFY row_number() OVER (PARTITION BY category_id, region_code ORDER BY category_key) = 1
)
SELECT ingestion_date_utc, region_code, category_id, category_title, video_count,
    video_count / sum(video_count) OVER (PARTITION BY ingestion_date_utc, region_code)
        AS video_share,
    total_views
FROM totals LEFT JOIN titles USING (category_id, region_code)
"""


def region_chart_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chart overlap of each region pair and which region charts shared videos first.

    Returns one row per pair of regions that have ever charted the same video. `jaccard` measures
    their similarity, and comparing `a_first` with `b_first` shows which region tends to lead.
    """
    return regions.compute_chart_similarity(read_table(spark, data_dir, "lake_videos"))


REGION_CHART_SIMILARITY_SQL = """
WITH debuts AS (
    SELECT region_code, video_id, min(ingestion_date_utc) AS debut,
        count(*) OVER (PARTITION BY region_code) AS videos
    FROM lake_videos WHERE video_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.region_code AS region_a, b.region_code AS region_b, count(*) AS shared_videos,
    count(*) / (max(a.videos + b.videos) - count(*)) AS jaccard,
    count(*) FILTER (a.debut < b.debut) AS a_first, count(*) FILTER (b.debut < a.debut) AS b_first
FROM debuts a JOIN debuts b ON a.video_id = b.video_id AND a.region_code < b.region_code
GROUP BY ALL
"""


def blocked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charted videos that are blocked in each region.

    Block lists are only available in the raw pages. Returns one row per run and region with at
    least one blocked video; `charting_anyway` counts those that still appear in the region's chart.
    """
    return regions.blocked_videos(read_table(spark, data_dir, "video_files"))


BLOCKED_REGIONS_SQL = f"""
WITH charted AS (
    SELECT *, item->>'id' AS id FROM {items_sql("video_files")} WHERE id IS NOT NULL
), blocks AS (
    SELECT run_date, id,
        unnest(item->>'$.contentDetails.regionRestriction.blocked[*]') AS region_code
    FROM charted
)
SELECT run_date, region_code AS blocked_region, count(DISTINCT b.id) AS blocked_videos,
    count(DISTINCT b.id) / max(videos) AS blocked_share, count(DISTINCT c.id) AS charting_anyway
FROM blocks b LEFT JOIN charted c USING (run_date, region_code, id)
JOIN (SELECT run_date, count(DISTINCT id) AS videos FROM charted GROUP BY ALL) USING (run_date)
WHERE region_code IS NOT NULL
GROUP BY ALL
"""


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by their number of chart entries per month.

    An entry is a distinct combination of video, region and date. View counts are cumulative, so
    each video contributes only its monthly maximum.
    """
    return channels.build_leaderboard(read_table(spark, data_dir, "lake_videos"))


CHANNEL_LEADERBOARD_SQL = """
SELECT chart_month, channel_id,
    first(channel_name ORDER BY channel_name IS NULL, ingestion_date_utc DESC, channel_name)
        AS channel_name,
    count(DISTINCT (video_id, region_code, ingestion_date_utc)) AS chart_entries,
    count(DISTINCT video_id) AS video_count, count(DISTINCT region_code)::INT AS region_count,
    (sum(view_count) FILTER (by_views = 1))::BIGINT AS total_views,
    rank() OVER (PARTITION BY chart_month ORDER BY chart_entries DESC) AS channel_rank
FROM (
    SELECT *, left(ingestion_date_utc, 7) AS chart_month, row_number() OVER (
        PARTITION BY chart_month, channel_id, video_id ORDER BY view_count DESC) AS by_views
    FROM lake_videos WHERE video_id IS NOT NULL AND channel_id IS NOT NULL)
GROUP BY 1, 2
"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of views across channels in each chart.

    `top_share` is the largest channel's share of views and `hhi` is the sum of squared shares.
    `gini` is 0 when all channels have equal views and approaches 1 when one channel dominates.
    """
    return channels.compute_view_concentration(
        read_table(spark, data_dir, "lake_videos")
    )


VIEW_CONCENTRATION_SQL = """
WITH channels AS (
    SELECT ingestion_date_utc, region_code, channel_id, sum(views) AS views
    FROM (
        SELECT ingestion_date_utc, region_code, channel_id, video_id, max(view_count) AS views
        FROM lake_videos WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND view_count > 0
        GROUP BY ALL)
    GROUP BY ALL
), leads AS (
    SELECT a.*, sum(greatest(a.views - b.views, 0)) AS ahead
    FROM channels a JOIN channels b USING (ingestion_date_utc, region_code) GROUP BY ALL
)
SELECT ingestion_date_utc, region_code, count(*) AS channel_count,
    max(views) / sum(views) AS top_share, sum(views ** 2) / sum(views) ** 2 AS hhi,
    sum(ahead) / (count(*) * sum(views)) AS gini
FROM leads GROUP BY ALL
"""
