"""Shared streaming utilities: trigger configuration, file sources and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matchflow.kernels.batches import is_first
from matchflow.sources.tables import stream_parquet
from matchflow.sources.workspace import scratch_scope


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger interval.

    Without an ``interval``, such as ``"1 minute"``, a job processes all available data and stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the Parquet files arriving at ``path`` as a stream."""
        return stream_parquet(spark, path, schema, self.files_per_batch)

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint in its output folder."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        configured_writer = writer.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        )
        return configured_writer.trigger(**trigger).start()

    def start_batches(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its batch id."""
        return self.start(
            stream.writeStream.foreachBatch(scratch_scope()(process_batch)), output_dir
        )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    There is no watermark, so the state store retains every key. Duplicates are pre-filtered
    before the shuffle so that a hot key does not overload a single task. Only the key column
    is sent to Python for this step.
    """
    is_first_in_batch = F.arrow_udf(is_first, "boolean").asNondeterministic()
    return stream.filter(is_first_in_batch(key)).dropDuplicates([key])
