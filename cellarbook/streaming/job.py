"""Base class for streaming jobs, providing a store, a checkpoint and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook.functions.times import EPOCH
from cellarbook.session import materialize_with_metrics, temporary_defaults
from cellarbook.sources.store import Store, Transaction


class StreamJob(ABC):
    """A streaming job that reads from the folder ``inbox`` and writes its tables to the store at ``root``.

    Each micro-batch's output, state and batch ID are committed atomically. If Spark replays a batch after
    a restart, its ID shows that it was already committed. A job restarted with the same two folders
    therefore resumes without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        self.spark = spark
        self.inbox = inbox
        self.store = Store(spark, root)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`update`."""

    @abstractmethod
    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        """Write the changes from one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def query_defaults(self) -> dict[str, str | int]:
        """Return default session settings that speed up the query. User-configured values take precedence."""
        # Without an isolated class loader, a resumed query reuses previously compiled code.
        return {"spark.sql.artifact.isolation.enabled": "false"}

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, leaving the session's settings unchanged.

        Keyword arguments are passed to ``DataStreamWriter.trigger``. For stateful queries, the first start
        fixes the number of state partitions at ``spark.sql.shuffle.partitions``.
        """
        with temporary_defaults(self.spark, self.query_defaults()):
            writer = (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self.process)
            )
            writer = writer.option(
                "checkpointLocation", (self.store.root / "_checkpoint").uri
            )
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop. Create empty tables if no input has ever arrived."""
        self.start(availableNow=True).awaitTermination()
        if not self.store.table_names():
            with self.store.transaction() as transaction:
                self.update(
                    transaction,
                    self.spark.createDataFrame([], self.stream().schema).limit(0),
                )

    def finish(self) -> None:
        """Signal the end of input after :meth:`catch_up`. Jobs that buffer rows flush them here."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it has already been committed."""
        if batch_id <= self.store.notes.get("batch", -1):
            # The batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.transaction() as transaction:
            self.update(transaction, batch)
            transaction.notes["batch"] = batch_id


def advance_clock(
    transaction: Transaction, batch: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any], datetime]:
    """Advance the stream clock to the latest ``received_at`` seen. Return the materialized batch, metrics and clock."""
    batch, metrics = materialize_with_metrics(
        batch, latest=F.max("received_at").cast("string"), **metric_exprs
    )
    timestamps = [
        ts for ts in (metrics["latest"], transaction.notes.get("clock")) if ts
    ]
    clock = max(map(datetime.fromisoformat, timestamps), default=EPOCH)
    transaction.notes["clock"] = clock.isoformat() if timestamps else None
    return batch, metrics, clock
