"""Start and run streaming queries.

Raw files may arrive days late and contain comments that are months old, so no stream uses a
watermark. Spark replays an interrupted micro-batch from its checkpoint, and every sink here is
idempotent. Together these provide exactly-once semantics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartlake.sources.storage import Location


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the sink that processes its micro-batches."""

    rows: DataFrame
    sink: Callable[[DataFrame], None]
    output_mode: str = "append"

    def start(
        self, checkpoint: Location, interval: str | None = None
    ) -> StreamingQuery:
        """Start from `checkpoint`, triggering every `interval` ("1 minute") or as availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch_df, batch_id: self.sink(batch_df))
            .option("checkpointLocation", checkpoint.uri)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, checkpoint: Location) -> None:
        """Process all data that has arrived since the last checkpoint, then stop the query."""
        query = self.start(checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
