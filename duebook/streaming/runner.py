"""Connect streaming file sources to a store, publishing every micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.ledger import from_stored
from duebook.schema import Feed, Table
from duebook.sources.store import Draft, Run, TableStore


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with the given source, sink and checkpoint locations.

    ``inbox`` has one Parquet directory per feed or table, named after it. Without a trigger
    ``interval`` such as ``"1 minute"``, the stream processes the available files and stops.
    ``max_files`` limits the files read per directory in each batch, oldest first.
    """

    store: TableStore
    inbox: str
    checkpoint: str
    interval: str | None = None
    clock: Callable[[], datetime] = datetime.now
    max_files: int | None = None

    def folder(self, source: Feed | Table) -> str:
        return f"{self.inbox}/{source.name}"

    def read(
        self, source: Feed | Table, spark: SparkSession | None = None
    ) -> DataFrame:
        """Stream a source with its fixed schema, mapping ledger rows to the side-neutral layout."""
        options = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        reader = (spark or self.store.spark).readStream.schema(source.schema)
        stream_df = reader.load(self.folder(source), "parquet", **options)
        return (
            from_stored(stream_df, source) if isinstance(source, Table) else stream_df
        )

    def start(
        self, stream_df: DataFrame, job: Callable[[Draft, DataFrame, datetime], None]
    ) -> StreamingQuery:
        """Apply ``job(draft, batch_df, now)`` to each batch and publish its writes as one version.

        The version records the batch id. If the stream stops after publishing but before
        checkpointing, Spark retries that batch and it is skipped.
        """
        spark_context = self.store.spark.sparkContext

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id survives a restart; a new checkpoint starts at batch 0 with a new id.
            query_id = spark_context.getLocalProperty("sql.streaming.queryId")
            run = Run(f"stream {query_id}", str(batch_id), latest_only=True)
            if self.store.current().includes(run):
                # A stateful query only updates its state store when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.store.apply(job, batch_df, self.clock(), run=run)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
