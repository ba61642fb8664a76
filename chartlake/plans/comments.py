"""Reports on comments."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import comments, spam
from chartlake.sources.datasets import read_table, read_tables


def top_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most liked comments for each video.

    Ties are broken by reply count, then by comment ID. Null like counts sort last.
    """
    return comments.get_top_comments(read_table(spark, data_dir, "lake_comments"))


TOP_COMMENTS_PER_VIDEO_SQL = """
SELECT video_id, (row_number() OVER (
        PARTITION BY video_id ORDER BY like_count DESC, total_replies_count DESC, comment_id))::INT
    AS like_rank,
    comment_id, author_display_name, author_comment_original, like_count, total_replies_count
FROM lake_comments WHERE video_id IS NOT NULL AND comment_id IS NOT NULL QUALIFY like_rank <= 3
"""


def video_comment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the collected comments and their coverage for each charted video.

    Only top comments are fetched, so `coverage` (collected / reported comments) indicates how
    representative they are. Videos with no collected comments are included.
    """
    return comments.summarize_video_comments(
        *read_tables(spark, data_dir, "lake_videos", "lake_comments")
    )


VIDEO_COMMENT_SUMMARY_SQL = """
SELECT video_id, reported_comments, count(c.video_id) AS collected_comments,
    count(DISTINCT nullif(author_display_name, '')) AS author_count,
    coalesce(sum(like_count), 0)::BIGINT AS total_likes,
    coalesce(sum(total_replies_count), 0)::BIGINT AS total_replies,
    CASE WHEN reported_comments > 0 THEN count(c.video_id) / reported_comments END AS coverage
FROM (
    SELECT video_id, max(comment_count) AS reported_comments FROM lake_videos
    WHERE video_id IS NOT NULL GROUP BY ALL)
LEFT JOIN lake_comments c USING (video_id) GROUP BY 1, 2
"""


def comment_views_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its video's latest view count as of the comment's publication date.

    The as-of join separates early comments from those posted after a video became popular, without
    look-ahead bias. Comments that predate the video's first snapshot have a null view count.
    """
    return comments.join_views_as_of(
        *read_tables(spark, data_dir, "lake_comments", "lake_videos")
    )


COMMENT_VIEWS_AS_OF_SQL = """
WITH snapshots AS (
    SELECT video_id, ingestion_date_utc::DATE AS day, max(view_count) AS view_count
    FROM lake_videos WHERE view_count IS NOT NULL GROUP BY ALL
)
SELECT comment_id, c.video_id, published_date_utc, day::VARCHAR AS snapshot_date, view_count,
    (published_date_utc - day)::INT AS snapshot_age_days
FROM lake_comments c LEFT JOIN snapshots s ON s.video_id = c.video_id AND day <= published_date_utc
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY day DESC) = 1
"""


def commenter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's comments into sessions.

    A session ends after more than 30 minutes of inactivity. Many comments across many videos in a
    single session suggest a bot.
    """
    return comments.sessionize_comments(read_table(spark, data_dir, "lake_comments"))


TIMED_COMMENTS_SQL = """(
    SELECT *, published_date_utc + published_time_utc::TIME AS instant FROM lake_comments
    WHERE author_display_name <> '' AND instant IS NOT NULL)"""

COMMENTER_SESSIONS_SQL = f"""
SELECT author_display_name, timezone('UTC', min(instant)) AS started_at,
    timezone('UTC', max(instant)) AS ended_at, count(*) AS comment_count,
    count(DISTINCT video_id) AS video_count
FROM (
    SELECT *, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY author_display_name ORDER BY instant) AS burst
    FROM (
        SELECT *, epoch(instant)
            - lag(epoch(instant)) OVER (PARTITION BY author_display_name ORDER BY instant) AS pause
        FROM {TIMED_COMMENTS_SQL}))
GROUP BY author_display_name, burst
"""


def channel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive keywords in each channel's comments.

    A word's score is its frequency in the channel multiplied by the channel's share of its total
    occurrences. Words that occur only once in a channel are excluded.
    """
    return comments.extract_channel_keywords(
        read_table(spark, data_dir, "lake_comments")
    )


CHANNEL_KEYWORDS_SQL = r"""
SELECT channel_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, word))::INT AS word_rank,
    word, word_count, total_count, score
FROM (
    SELECT channel_id, word, count(*) AS word_count,
        (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS total_count,
        word_count * word_count / total_count AS score
    FROM (
        SELECT content_channel_id AS channel_id,
            unnest(regexp_extract_all(lower(author_comment_original), '[\p{L}\p{N}]+')) AS word
        FROM lake_comments WHERE content_channel_id IS NOT NULL)
    GROUP BY 1, 2)
WHERE word_count >= 2 QUALIFY word_rank <= 5
"""


def copied_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comment texts that are duplicated across videos.

    After normalizing case and whitespace, a text must have at least 20 characters and appear on at
    least three videos. A low author count suggests a single spammer; a high one, a campaign.
    """
    return spam.copied_comments(read_table(spark, data_dir, "lake_comments"))


_LONG_TEXTS_SQL = r"""(
    SELECT *, trim(regexp_replace(lower(author_comment_original), '[ \t\r\n]+', ' ', 'g'), ' ')
        AS plain_text
    FROM lake_comments WHERE length(plain_text) >= 20)"""

COPIED_COMMENTS_SQL = f"""
SELECT plain_text, count(*) AS comment_count, count(DISTINCT video_id) AS video_count,
    count(DISTINCT nullif(author_display_name, '')) AS author_count,
    min(published_date_utc) AS first_date, max(published_date_utc) AS last_date
FROM {_LONG_TEXTS_SQL} GROUP BY plain_text HAVING video_count >= 3
"""


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spam rings of accounts linked by duplicate comment texts.

    Two authors are linked if both posted the same text of at least 20 characters. A ring is a
    connected component of that graph, identified by its lexicographically smallest author name.
    """
    return spam.find_spam_rings(read_table(spark, data_dir, "lake_comments"))


COPY_RINGS_SQL = f"""
WITH RECURSIVE postings AS (
    SELECT author_display_name AS author, min(author) OVER (PARTITION BY plain_text) AS other
    FROM {_LONG_TEXTS_SQL} WHERE author_display_name <> ''
), links AS (
    FROM (FROM postings UNION SELECT other, author FROM postings) WHERE author <> other
), reached AS (
    SELECT author, author AS origin FROM links GROUP BY author HAVING author < min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (author) WHERE origin < other
)
SELECT author AS author_display_name, min(origin) AS ring_id,
    count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached GROUP BY author
"""
