"""Build and start the streaming jobs that read from a deployment's raw store and lake."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from chartlake.arguments import check_choice
from chartlake.sources.documents import BATCH_KINDS
from chartlake.sources.storage import Location
from chartlake.sources.stores import Stores
from chartlake.streaming.ledgers import ChartCommentMatches, HourlyComments
from chartlake.streaming.loads import CommentUpsertSink, VideoUpsertSink, VideoStatsSink
from chartlake.streaming.monitors import LandingMonitor, VideoTracker
from chartlake.streaming.runner import StreamJob
from chartlake.tables import VIDEO_STATS


def _build_videos_job(stores: Stores, table: Location) -> StreamJob:
    return VideoUpsertSink(table).follow(stores.raw.stream("videos"))


def _build_comments_job(stores: Stores, table: Location) -> StreamJob:
    sink = CommentUpsertSink(table)
    if stores.lake.exists("comments"):
        sink.start_from(stores.lake.read("comments"))
    return sink.follow(stores.raw.stream("comments"))


def _build_video_stats_job(stores: Stores, table: Location) -> StreamJob:
    stats_df = stores.lake.table("videos").stream(VIDEO_STATS.columns)
    return VideoStatsSink(table, stores.warehouse).follow(stats_df)


def _build_landing_monitor_job(stores: Stores, table: Location) -> StreamJob:
    return LandingMonitor(table).follow(*map(stores.raw.stream, BATCH_KINDS))


def _build_hourly_comments_job(stores: Stores, table: Location) -> StreamJob:
    return HourlyComments(table).follow(stores.raw.stream("comments"))


def _build_video_tracker_job(stores: Stores, table: Location) -> StreamJob:
    return VideoTracker(table).follow_table(stores.lake.table("videos"))


def _matches(stores: Stores, table: Location) -> StreamJob:
    return ChartCommentMatches(table).follow(*map(stores.raw.stream, BATCH_KINDS))


LIVE_STREAMS: dict[str, Callable[[Stores, Location], StreamJob]] = {
    "videos": _build_videos_job,
    "comments": _build_comments_job,
    "video-stats": _build_video_stats_job,
    "landings": _build_landing_monitor_job,
    "hourly-comments": _build_hourly_comments_job,
    "careers": _build_video_tracker_job,
    "matches": _matches,
}


def start_live_stream(
    name: str, stores: Stores, folder: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume the named stream, storing its `table` and `checkpoint` under `folder`."""
    job = LIVE_STREAMS[check_choice("stream", name, LIVE_STREAMS)](
        stores, folder / "table"
    )
    return job.start(folder / "checkpoint", trigger_interval)
