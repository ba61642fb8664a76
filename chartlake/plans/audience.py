"""Reports on how channels are connected through shared commenters."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import audience
from chartlake.plans.comments import TIMED_COMMENTS_SQL
from chartlake.sources.datasets import read_table

_AUDIENCES_SQL = """(
    SELECT DISTINCT author_display_name AS author, content_channel_id AS channel
    FROM lake_comments WHERE author_display_name <> '' AND content_channel_id IS NOT NULL)"""

_STEPS_SQL = f"""(
    SELECT content_channel_id AS channel, lag(content_channel_id)
        OVER (PARTITION BY author_display_name ORDER BY instant, comment_id) AS previous
    FROM {TIMED_COMMENTS_SQL} WHERE comment_id IS NOT NULL AND content_channel_id IS NOT NULL)"""


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs with substantial commenter overlap.

    A pair needs at least three shared commenters and a Jaccard similarity of at least 0.05. All
    commenters are counted, regardless of how many channels they comment on.
    """
    return audience.compute_audience_overlap(
        read_table(spark, data_dir, "lake_comments")
    )


CHANNEL_AUDIENCE_OVERLAP_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY channel) AS authors FROM {_AUDIENCES_SQL})
SELECT a.channel AS channel_a, b.channel AS channel_b, a.authors AS authors_a,
    b.authors AS authors_b, count(*) AS shared_authors,
    count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.author = b.author AND a.channel < b.channel
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3 AND 20 * count(*) >= a.authors + b.authors - count(*)
"""


def audience_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-core of the bipartite graph of commenters and channels.

    Each core author comments on at least three core channels, and each core channel has at least
    three core authors. `core_links` is a node's degree in the core; `all_links` is its total degree.
    """
    return audience.compute_audience_k_core(
        read_table(spark, data_dir, "lake_comments")
    )


AUDIENCE_CORE_SQL = f"""
WITH RECURSIVE thinned AS (
    SELECT *, false AS stable FROM {_AUDIENCES_SQL}
    UNION ALL
    SELECT author, channel, bool_and(strong) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY author) >= 3
            AND count(*) OVER (PARTITION BY channel) >= 3 AS strong
        FROM thinned WHERE NOT stable)
    QUALIFY strong
)
SELECT member_kind, member_id, count(stable) AS core_links, count(*) AS all_links
FROM (FROM {_AUDIENCES_SQL} LEFT JOIN (FROM thinned WHERE stable) USING (author, channel))
    UNPIVOT (member_id FOR member_kind IN (author, channel))
GROUP BY ALL HAVING core_links > 0
"""


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank on the graph of commenter transitions.

    A transition occurs when an author's next comment is on a different channel. A channel scores
    high if commenters arrive from high-scoring channels. Scores sum to 1.
    """
    return audience.compute_channel_pagerank(
        read_table(spark, data_dir, "lake_comments")
    )


CHANNEL_INFLUENCE_SQL = f"""
WITH RECURSIVE steps AS {_STEPS_SQL}, moves AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY previous) AS share FROM steps
    WHERE previous <> channel
), nodes AS (
    SELECT channel, count(*) FILTER (previous <> channel) AS arrivals, count(*) OVER () AS n,
        channel NOT IN (SELECT previous FROM moves) AS dead_end
    FROM steps GROUP BY channel
), scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, channel, arrivals, n, dead_end,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT m.channel, sum(score * share) AS inflow
        FROM scores s JOIN moves m ON m.previous = s.channel GROUP BY ALL) USING (channel)
    WHERE iteration < 20
)
SELECT channel AS channel_id, score, arrivals FROM scores WHERE iteration = 20
"""


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect channel communities from commenter transitions.

    Runs ten iterations of label propagation on the undirected transition graph. A channel with no
    incoming or outgoing transitions forms a singleton community.
    """
    return audience.detect_channel_communities(
        read_table(spark, data_dir, "lake_comments")
    )


CHANNEL_COMMUNITIES_SQL = f"""
WITH RECURSIVE steps AS {_STEPS_SQL}, links AS (
    SELECT channel, voter, count(*) AS weight
    FROM (SELECT unnest([channel, previous]) AS channel, unnest([previous, channel]) AS voter
        FROM steps)
    WHERE channel <> voter GROUP BY ALL
), ballots AS (
    FROM links
    UNION ALL
    SELECT channel, channel, coalesce(max(weight), 1)
    FROM (SELECT DISTINCT channel FROM steps) LEFT JOIN links USING (channel) GROUP BY channel
), labels AS (
    SELECT DISTINCT 0 AS iteration, channel, channel AS community FROM steps
    UNION ALL
    SELECT iteration + 1, b.channel, community FROM labels l JOIN ballots b ON b.voter = l.channel
    WHERE iteration < 10 GROUP BY iteration, b.channel, community
    QUALIFY row_number() OVER (PARTITION BY b.channel ORDER BY sum(weight) DESC, community) = 1
)
SELECT channel AS channel_id, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels WHERE iteration = 10
"""
