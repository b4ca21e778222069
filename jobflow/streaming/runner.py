"""Write a stream to a store, applying each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame

from jobflow.sources.store import Change, Store


@dataclass(frozen=True)
class StreamRun:
    """The target store, checkpoint location and trigger interval of a streaming job.

    Without an ``interval`` the job processes all available data and returns. With one, it triggers at most one
    batch per interval until it is stopped.
    """

    store: Store
    checkpoint: str
    interval: timedelta | None = None

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[Change, DataFrame], None],
        when_idle: Callable[[Change], None] | None = None,
    ) -> None:
        """Process each micro-batch in a single store transaction.

        The transaction also records the batch ID, so a batch that Spark replays after an interruption
        between the store commit and its own checkpoint is detected and skipped. A continuous run
        calls ``when_idle`` in a separate transaction for each interval with no new data.
        """
        write_lock = Lock()

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with write_lock, self.store.change() as change:
                if change.advance(f"stream {query_id}", batch_id):
                    process_batch(change, batch)
                else:
                    # Spark's state store only advances if the batch is fully consumed.
                    batch.write.format("noop").mode("append").save()

        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.foreachBatch(process_batch_once).start()
        try:
            while (
                when_idle
                and self.interval
                and not query.awaitTermination(self.interval.total_seconds())
            ):
                status = query.status
                if (
                    status["message"].startswith("Waiting")
                    and not status["isDataAvailable"]
                ):
                    with write_lock, self.store.change() as change:
                        when_idle(change)
            query.awaitTermination()
        finally:
            query.stop()

    def keep_table(
        self, updates: DataFrame, table: str, key_columns: list[str]
    ) -> None:
        """Keep ``table`` in sync with a streaming aggregation by upserting each batch's changed rows."""
        self.each_batch(
            updates, lambda change, batch: change.upsert(table, batch, key_columns)
        )
