"""Read source files as checkpointed streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazledger.sources.extracts import read_available_files
from hazledger.sources.schemas import SOURCE_COLUMNS, to_ddl
from hazledger.sources.store import Store


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries for a store's tables, with checkpoints under the store's root.

    `interval` sets a processing-time trigger, such as '5 minutes'. If unset, a query processes available data and stops.
    """

    store: Store
    interval: str | None = None
    bytes_per_batch: int = 64 * 2**30

    def follow(
        self, source: str, path: str, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each micro-batch from `path` to `process_batch`, which must be idempotent as restarts can replay a batch."""
        writer = self._read(source, path).writeStream.foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoints/{source}"
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def _read(self, source: str, path: str) -> DataFrame:
        """Stream a Parquet file or directory after validating the existing files against the declared schema."""
        spark = self.store.spark
        read_available_files(spark, source, path)
        # Raise maxFileAge: by default Spark skips files more than a week older than the newest one.
        options = {
            "maxBytesPerTrigger": self.bytes_per_batch,
            "maxFileAge": "36500d",
            "recursiveFileLookup": True,
        }
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        parent_dir, _, basename = path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(to_ddl(SOURCE_COLUMNS[source])).options(
            **options
        )
        return reader.parquet(f"{parent_dir or '.'}/{{{basename}}}")
