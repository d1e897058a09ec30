"""Base class for streaming jobs, providing a Parquet file source, checkpointing and replay."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airstrata.sources.deliveries import split_deliveries
from airstrata.storage.lakehouse import Lakehouse

# Each Parquet row group is read by a single task, so a few large input files leave cores idle.
MAX_LANDED_FILE_ROWS = 250_000


class StreamJob(ABC):
    """A streaming job that processes files arriving in the ``inbox`` directory.

    On restart, Spark calls ``process`` again for the uncommitted micro-batch with the same batch
    ID, so ``process`` must be idempotent.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType]

    def __init__(self, lake: Lakehouse, inbox: str) -> None:
        self.lake = lake
        self.inbox = inbox

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.lake.spark.readStream.option("maxFileAge", "36500d")
        stream_df = reader.schema(self.schema).parquet(self.inbox)
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.lake.path("_streams", self.name))
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> StreamingQuery:
        """Process the files that have landed since the last run, then stop."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        return query

    def replay(
        self, history_df: DataFrame, arrival_ts: Column, deliveries: int = 3
    ) -> DataFrame:
        """Replay ``history_df`` in batches ordered by ``arrival_ts``, restarting after each one."""
        for batch_df in split_deliveries(history_df, arrival_ts, deliveries):
            writer = batch_df.select(*self.schema.names).write.mode("append")
            writer.option("maxRecordsPerFile", MAX_LANDED_FILE_ROWS).parquet(self.inbox)
            self.drain()
        return self.result()
