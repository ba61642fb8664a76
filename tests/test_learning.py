"""Test that models return the expected rows, outperform baselines and avoid data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.learning import categories, next_run, recommendations, segments, topics
from chartlake.operators.calendar import collect_run_dates
from chartlake.plans import learning
from chartlake.sources.datasets import read_table
from chartlake.tables import AUTHOR, COMMENTS, INGESTION_DATE, LAKE_VIDEOS, COMMENT_TEXT
from tests.support import (
    WEEK_2,
    to_multiset,
    create_df,
    count_shuffled_and_written_rows,
    rows_to_dicts,
    fetch_sql_rows,
    values,
)

EXAMPLES_SQL = f"""
WITH sightings AS (
    SELECT video_id, {INGESTION_DATE}, max(view_count) AS views,
        dense_rank() OVER (ORDER BY {INGESTION_DATE} DESC) - 1 AS runs_left
    FROM lake_videos GROUP BY video_id, {INGESTION_DATE}
)
SELECT s.video_id, s.{INGESTION_DATE}, n.video_id IS NOT NULL AS stayed, s.views, n.views AS next_views,
    s.runs_left <= 4 AS is_test
FROM sightings s LEFT JOIN sightings n ON n.video_id = s.video_id AND n.runs_left = s.runs_left - 1
WHERE s.video_id IS NOT NULL AND s.runs_left > 0
"""
WEEKS = [str(date(2026, 1, 7) + timedelta(weeks=i)) for i in range(8)]


def test_chart_stay_outperforms_base_rate(spark, sample_dir):
    examples = fetch_sql_rows(sample_dir, EXAMPLES_SQL)
    predictions = learning.predict_chart_stay(spark, sample_dir).collect()
    assert to_multiset(*(row[:3] for row in predictions)) == to_multiset(
        *(row[:3] for row in examples if row[-1])
    )
    base_rate = np.mean([row[2] for row in examples if not row[-1]])
    stayed, probability = np.array([row[2:] for row in predictions], dtype=float).T
    assert ((0 <= probability) & (probability <= 1)).all()
    assert np.mean((probability - stayed) ** 2) < 0.9 * np.mean(
        (base_rate - stayed) ** 2
    )


def test_forecast_halves_naive_baseline_error(spark, sample_dir):
    expected = fetch_sql_rows(
        sample_dir,
        f"""SELECT video_id, {INGESTION_DATE}, views, next_views FROM ({EXAMPLES_SQL})
        WHERE is_test AND views > 0 AND next_views > 0""",
    )
    forecasts = learning.forecast_views(spark, sample_dir).collect()
    assert to_multiset(*(row[:4] for row in forecasts)) == to_multiset(*expected)
    baseline, actual, predicted = np.log(
        np.array([row[2:] for row in forecasts], dtype=float)
    ).T
    assert np.abs(predicted - actual).mean() < 0.5 * np.abs(baseline - actual).mean()


@pytest.mark.parametrize("model", [next_run.predict_stay, next_run.forecast_views])
def test_future_data_does_not_leak_into_predictions(spark, sample_dir, model):
    videos_df = read_table(spark, sample_dir, "lake_videos")
    cutoff_date = collect_run_dates(videos_df)[-5]
    is_future = F.col(INGESTION_DATE) > cutoff_date
    views = F.col("view_count")
    perturbed_df = videos_df.filter(~is_future | (F.hash("video_id") > 0)).withColumn(
        "view_count", F.when(is_future, views * 9).otherwise(views)
    )
    original, perturbed = (
        {
            row.video_id: row[-1]
            for row in model(df).filter(F.col(INGESTION_DATE) == cutoff_date).collect()
        }
        for df in (videos_df, perturbed_df)
    )
    assert perturbed and perturbed == pytest.approx(
        {video: original[video] for video in perturbed}
    )


def test_next_run_models_handle_small_sparse_input(spark):
    chart_rows = [("a", week, 2**i) for i, week in enumerate(WEEKS)]
    chart_rows += [("b", WEEKS[0], 5), ("b", WEEKS[1], 5), ("c", WEEKS[5], None)]
    rows = (
        dict(zip(("video_id", INGESTION_DATE, "view_count"), row)) for row in chart_rows
    )
    videos_df = create_df(spark, LAKE_VIDEOS, *rows)
    probabilities = [
        row.probability for row in next_run.predict_stay(videos_df).collect()
    ]
    assert len(probabilities) == 5 and all(
        0 <= probability <= 1 for probability in probabilities
    )
    forecasts = [
        row.predicted_views for row in next_run.forecast_views(videos_df).collect()
    ]
    assert len(forecasts) == 4 and all(0 < views < np.inf for views in forecasts)


@pytest.mark.parametrize("factor", [0.5, 40])
def test_forecast_fits_constant_growth_factor_despite_view_count_corrections(
    spark, factor
):
    rng = random.Random(2)
    chart_rows = [
        (
            f"v{video}",
            week,
            int(initial_views * factor**age * (0.01 if rng.random() < 0.02 else 1)),
        )
        for video, initial_views in enumerate(rng.choices([10**4, 10**5, 10**6], k=600))
        for age, week in enumerate(WEEKS[video % 6 :][:3])
    ]
    videos_df = create_df(
        spark,
        LAKE_VIDEOS,
        *rows_to_dicts(f"video_id {INGESTION_DATE} view_count", *chart_rows),
    )
    ratios = [
        row[-1] / row.next_views for row in next_run.forecast_views(videos_df).collect()
    ]
    assert np.median(ratios) == pytest.approx(1, 0.02)


def test_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    predictions = learning.classify_category(spark, sample_dir).dropna().collect()
    majority_count = max(Counter(row.category_id for row in predictions).values())
    correct_count = sum(
        row.category_id == row.predicted_category for row in predictions
    )
    assert len(predictions) > 100 and correct_count > majority_count + 0.25 * len(
        predictions
    )


def test_classifier_trains_only_on_older_labeled_videos(spark):
    chart_rows = [
        *(("old song", "Piano concert", "10", week) for week in WEEKS),
        ("old match", "Football final", " 17", WEEKS[2]),
        ("unreadable", "piano lesson", "n/a", WEEKS[0]),
        ("new", "FOOTBALL", "99", WEEKS[3]),
        ("untitled", None, "10", WEEKS[7]),
    ]
    rows = (
        dict(zip(("video_id", "video_title", "category_id", INGESTION_DATE), row))
        for row in chart_rows
    )
    assert values(
        categories.classify_titles(create_df(spark, LAKE_VIDEOS, *rows))
    ) == to_multiset(("unreadable", None, 10), ("new", 99, 17))


def test_classifier_uses_rare_words_in_large_vocabulary(spark):
    long_title = " ".join(f"w{i}" for i in range(270_000))
    chart_rows = [
        ("a", long_title, "10"),
        ("b", long_title, "10"),
        ("c", "offside", "17"),
        ("d", "chorus", "20"),
    ]
    chart_rows += [
        ("x", "Offside!", None),
        ("y", "Chorus?", None),
        ("z", "unheard", None),
    ]
    rows = rows_to_dicts("video_id video_title category_id", *chart_rows)
    videos_df = create_df(
        spark,
        LAKE_VIDEOS,
        *rows,
        {"video_id": "z", "video_title": "z", INGESTION_DATE: WEEK_2},
    )
    result_df = categories.classify_titles(videos_df, test_runs=1)
    assert values(result_df, "video_id", "predicted_category") == to_multiset(
        ("x", 17), ("y", 20), ("z", 10)
    )


def test_segments_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    feature_rows = fetch_sql_rows(
        sample_dir,
        f"""FROM (
            SELECT video_id, max(view_count), max(like_count), max(content_duration_seconds),
                count(DISTINCT region_code), count(DISTINCT {INGESTION_DATE})
            FROM lake_videos WHERE video_id IS NOT NULL GROUP BY ALL)
        WHERE COLUMNS(* EXCLUDE (video_id)) > 0 ORDER BY video_id""",
    )
    assignments = sorted(learning.cluster_videos(spark, sample_dir).collect())
    assert [row.video_id for row in assignments] == [row[0] for row in feature_rows]

    points = np.log(np.array([row[1:] for row in feature_rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in assignments])
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row.distance for row in assignments] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.45 * (points**2).sum()


def test_videos_with_identical_features_form_one_segment(spark):
    shared_features = {"view_count": 7, "like_count": 3, "content_duration_seconds": 10}
    rows = [shared_features | {"video_id": video} for video in "abc"] + [
        {"video_id": "unmeasured"}
    ]
    result_df = segments.segment_videos(create_df(spark, LAKE_VIDEOS, *rows))
    assert values(result_df) == to_multiset(*((video, 0, 0.0) for video in "abc"))


def test_two_distinct_feature_vectors_form_two_segments(spark):
    shared_features = {"like_count": 3, "content_duration_seconds": 10}
    rows = (
        shared_features | {"video_id": f"v{n}", "view_count": 1 + n % 2}
        for n in range(4)
    )
    result_df = segments.segment_videos(create_df(spark, LAKE_VIDEOS, *rows))
    assert values(result_df, "segment", "distance") == to_multiset(
        (0, 0.0), (0, 0.0), (1, 0.0), (1, 0.0)
    )


def test_recommendations_exclude_visited_channels_and_outperform_popularity_baseline(
    spark, sample_dir
):
    visited = defaultdict(set)
    held_out = defaultdict(set)
    for author, channel, is_recent in fetch_sql_rows(
        sample_dir,
        f"""SELECT {AUTHOR}, content_channel_id, dense_rank() OVER (ORDER BY {INGESTION_DATE} DESC) <= 4
        FROM lake_comments WHERE {AUTHOR} <> '' AND content_channel_id IS NOT NULL""",
    ):
        (held_out if is_recent else visited)[author].add(channel)
    audience_sizes = Counter(
        channel for channels in visited.values() for channel in channels
    )
    popular_channels = sorted(
        audience_sizes, key=lambda channel: (-audience_sizes[channel], channel)
    )
    recommended = defaultdict(dict)
    for author, rank, channel in learning.recommend_channels(
        spark, sample_dir
    ).collect():
        recommended[author][channel] = rank

    assert set(recommended) == {
        author for author, channels in visited.items() if len(channels) > 1
    }
    hits = baseline_hits = 0
    for author, ranks in recommended.items():
        unvisited = [
            channel for channel in popular_channels if channel not in visited[author]
        ]
        assert sorted(ranks.values()) == list(range(1, 11)) and set(ranks) <= set(
            unvisited
        )
        hits += not held_out[author].isdisjoint(ranks)
        baseline_hits += not held_out[author].isdisjoint(unvisited[:10])
    assert hits > 1.3 * baseline_hits


def test_recommendations_are_limited_to_unvisited_channels(spark):
    visits = {"everywhere": "abcd", "ann": "ab", "once": "a", "": "ab"}
    rows = (
        {AUTHOR: author, "content_channel_id": channel}
        for author in visits
        for channel in visits[author]
    )
    result_df = recommendations.recommend(create_df(spark, COMMENTS, *rows))
    assert values(result_df, AUTHOR, "channel_id") == to_multiset(
        ("ann", "c"), ("ann", "d")
    )


def test_recommendations_stay_within_niche_community_spanning_many_channels(spark):
    rng = random.Random(3)
    communities = {"niche": (120, 500), "popular": (15, 1500)}
    visits = [
        (f"{community} fan {author}", f"{community} {channel}")
        for community, (num_channels, num_authors) in communities.items()
        for author in range(num_authors)
        for channel in rng.sample(range(num_channels), 12)
    ]
    comments_df = create_df(
        spark, COMMENTS, *rows_to_dicts(f"{AUTHOR} content_channel_id", *visits)
    )
    recommended = (
        recommendations.recommend(comments_df)
        .filter(F.col(AUTHOR).startswith("niche"))
        .collect()
    )
    assert np.mean([row.channel_id.startswith("niche") for row in recommended]) > 0.99


def test_recommend_does_not_shuffle_or_write_cluster_channel_cross_product(spark):
    rng = random.Random(5)
    num_clusters = 256
    num_channels = 6000
    visits = [
        (f"fan {n % 4000}", f"channel {rng.randrange(num_channels)}")
        for n in range(12_000)
    ]
    comments_df = create_df(
        spark, COMMENTS, *rows_to_dicts(f"{AUTHOR} content_channel_id", *visits)
    )
    row_count = count_shuffled_and_written_rows(
        spark,
        lambda: recommendations.recommend(comments_df, tastes=num_clusters).collect(),
    )
    assert row_count < num_clusters * num_channels / 2


def test_truncated_and_full_rankings_give_same_recommendations(shuffling_spark):
    spark = shuffling_spark
    rng = np.random.default_rng(6)
    top_k = 10
    # Use integer values and repeated factors to force exact score ties, including at the cutoffs.
    centroids = rng.integers(-2, 3, (5, recommendations._NUM_FACTORS)).astype(float)
    factors = rng.integers(-2, 3, (40, recommendations._NUM_FACTORS)).astype(float)
    channels = [(f"c{n}", n % 3, factors[n % 40].tolist()) for n in range(400)]
    authors, visits, expected = [], [], []
    for i, num_visited in enumerate([2, 3, 7, 30, 395, 2, 5, 6, 3, 400]):
        author, cluster = f"a{i}", [0, 1, 1, 3, 4][i % 5]
        sort_keys = [
            (-centroids[cluster] @ vector, -audience, name)
            for name, audience, vector in channels
        ]
        ranking = [name for *_, name in sorted(sort_keys)]
        visited = rng.choice(
            ranking[: num_visited + 5] if i else ranking[-5:], num_visited, False
        )
        unvisited = [name for name in ranking if name not in visited][:top_k]
        authors.append((author, cluster, num_visited + top_k))
        visits += [(author, name) for name in visited.tolist()]
        expected += [(author, name, rank) for rank, name in enumerate(unvisited, 1)]

    rankings_df = recommendations._rank_channels(
        spark.createDataFrame(
            channels, "channel string, links long, features array<float>"
        ),
        centroids,
        {0: 12, 1: 17, 3: 40, 4: 410},
    )
    result_df = recommendations._select_unvisited_channels(
        spark.createDataFrame(authors, "author string, taste int, depth long"),
        spark.createDataFrame(visits, "author string, channel string"),
        rankings_df,
        top_k,
    )
    assert values(result_df) == to_multiset(*expected)


def test_topic_model_recovers_short_word_topics_in_large_vocabulary(spark):
    # Synthetic comments: short topic keywords mixed with random noise tokens.
    topic_keywords = [["ski", "ice", "cup"], ["rap", "dj", "pop"]]
    rng = random.Random(4)
    texts = [
        " ".join(
            [*topic_keywords[i % 2], *(f"{rng.randrange(16_000):x}" for _ in range(8))]
        )
        for i in range(2400)
    ]
    assert len({word for text in texts for word in text.split()}) > 10_000
    rows = ({"video_id": str(i), COMMENT_TEXT: text} for i, text in enumerate(texts))
    topic_shares_df = topics.extract_video_topics(
        create_df(spark, COMMENTS, *rows), topics=2
    )
    dominant_topics = topic_shares_df.filter("share > 0.5").collect()
    assert len(dominant_topics) == len(texts)
    for row in dominant_topics:
        assert set(row.topic_words.split()[:3]) == set(
            topic_keywords[int(row.video_id) % 2]
        )


def test_topic_model_recovers_known_topics_and_mixtures(spark):
    # Synthetic comments generated from two keyword lists.
    topic_keywords = {
        "music": ["guitar", "melody", "chorus", "singer", "rhythm"],
        "sport": ["keeper", "penalty", "striker", "stadium", "offside"],
    }
    rng = random.Random(1)
    texts = {
        f"{topic} {i}": "the " + " and ".join(rng.sample(words, 4))
        for topic, words in topic_keywords.items()
        for i in range(15)
    }
    texts |= {"both": "guitar melody keeper penalty", "wordless": None}
    rows = ({"video_id": video, COMMENT_TEXT: text} for video, text in texts.items())
    shares = defaultdict(dict)
    for row in topics.extract_video_topics(
        create_df(spark, COMMENTS, *rows), topics=2
    ).collect():
        (topic,) = (
            t
            for t in topic_keywords
            if set(row.topic_words.split()[:5]) == set(topic_keywords[t])
        )
        shares[row.video_id][topic] = row.share

    assert all(sum(mixture.values()) == pytest.approx(1) for mixture in shares.values())
    assert all(
        shares[f"{topic} {n}"][topic] > 0.9
        for topic in topic_keywords
        for n in range(15)
    )
    assert shares["both"] == pytest.approx({"music": 0.5, "sport": 0.5}, abs=0.1)
    assert shares["wordless"] == {"music": 0.5, "sport": 0.5}


def test_videos_with_identical_comments_have_one_topic(spark):
    rows = ({"video_id": video, COMMENT_TEXT: "always these words"} for video in "ab")
    result_df = topics.extract_video_topics(create_df(spark, COMMENTS, *rows))
    assert values(result_df, "video_id", "topic", "share") == to_multiset(
        ("a", 0, 1.0), ("b", 0, 1.0)
    )


def test_unsupervised_topics_align_with_video_categories(spark, sample_dir):
    category_by_video = dict(
        fetch_sql_rows(
            sample_dir,
            "SELECT video_id, mode(category_id) FROM lake_videos GROUP BY ALL",
        )
    )
    rows = sorted(
        learning.comment_topics(spark, sample_dir).collect(), key=lambda row: row.share
    )
    dominant_topics = {
        row.video_id: row.topic for row in rows if row.video_id in category_by_video
    }
    category_counts = defaultdict(Counter)
    for video, topic in dominant_topics.items():
        category_counts[topic][category_by_video[video]] += 1
    purity = sum(max(counts.values()) for counts in category_counts.values()) / len(
        dominant_topics
    )
    assert purity > 0.6
