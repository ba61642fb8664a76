"""Each stream gets its rows in random order over three batches, and is stopped in the second.

The stop comes after the batch is stored but before Spark has noted that, which is the worst moment:
the restarted stream gets the same batch again. The result must still equal the plan's SQL.
"""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartlake.concurrency import map_concurrently
from chartlake.plans.catalog import all_plans
from chartlake.plans.trials import RUN_TIME_OF_DAY
from chartlake.sources.datasets import TABLES, read_table, stream_table
from chartlake.sources.storage import Location
from chartlake.sources.warehouse import BranchWarehouse
from chartlake.streaming.ledgers import ChartCommentMatches, HourlyComments
from chartlake.streaming.loads import CommentUpsertSink, VideoUpsertSink, VideoStatsSink
from chartlake.streaming.monitors import LandingMonitor, VideoTracker
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_table,
    run_sql,
    values,
    video_item,
)

NUM_BATCHES = 3
STREAMED_TABLES = ("video_files", "comment_files", "lake_videos")


def videos_upsert(place, stream, stored):
    videos = VideoUpsertSink(place)
    return videos.follow(stream("video_files"), RUN_TIME_OF_DAY), videos.read


def comments_upsert(place, stream, stored):
    comments = CommentUpsertSink(place)
    comments.start_from(stored("lake_comments"))
    return comments.follow(stream("comment_files"), RUN_TIME_OF_DAY), comments.read


def gold_stats(place, stream, stored):
    warehouse = BranchWarehouse(
        place / "warehouse", {"video_stats": stored("dw_video_stats")}
    )
    job = VideoStatsSink(place / "settled", warehouse).follow(stream("lake_videos"))
    return job, lambda: warehouse.gained("video_stats")


def landing_monitor(place, stream, stored):
    monitor = LandingMonitor(place)
    return monitor.follow(stream("video_files"), stream("comment_files")), monitor.read


def comments_hourly(place, stream, stored):
    hourly = HourlyComments(place)
    return hourly.follow(stream("comment_files")), hourly.read


def video_tracker(place, stream, stored):
    tracker = VideoTracker(place)
    return tracker.follow(stream("lake_videos")), tracker.read


def chart_comment_match(place, stream, stored):
    matches = ChartCommentMatches(place)
    return matches.follow(stream("video_files"), stream("comment_files")), matches.read


STREAMS = [
    videos_upsert,
    comments_upsert,
    gold_stats,
    landing_monitor,
    comments_hourly,
    video_tracker,
    chart_comment_match,
]


def write_input_batch(inbox, batch):
    tables = generate_edge_case_tables(seed=1)
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(tables[name])
        folder = inbox / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        rows = tables[name][batch::NUM_BATCHES]
        pq.write_table(
            create_arrow_table(TABLES[name], rows), folder / f"{batch}.parquet"
        )


def with_failure_after_sink(job):
    def sink(batch):
        job.sink(batch)
        raise RuntimeError("planned stop")

    return replace(job, sink=sink)


@pytest.fixture(scope="module")
def results(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(start):
        inbox = root / "in" / start.__name__
        place = Location(spark, str(root)) / start.__name__

        def new_process():
            return start(
                place / "table",
                lambda name: stream_table(spark, str(inbox), name),
                lambda name: read_table(spark, odd_dir, name),
            )

        for batch in range(NUM_BATCHES):
            write_input_batch(inbox, batch)
            if batch == 1:
                with pytest.raises(StreamingQueryException, match="planned stop"):
                    with_failure_after_sink(new_process()[0]).catch_up(
                        place / "checkpoint"
                    )
            job, read = new_process()
            job.catch_up(place / "checkpoint")
        return read().toArrow()

    return dict(zip(STREAMS, map_concurrently(spark, run, STREAMS)))


@pytest.mark.parametrize("start", STREAMS, ids=lambda start: start.__name__)
def test_order_batches_and_restarts_do_not_change_the_result(results, odd_dir, start):
    expected = run_sql(odd_dir, all_plans()[f"stream_{start.__name__}"].sql)
    assert_same_table(results[start], expected)
