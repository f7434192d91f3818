"""Streaming extraction and cleaning of crawled matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from matchflow.jobs.clean import write_clean_and_rejects
from matchflow.operators.extraction import extract_matches
from matchflow.schemas import CLEAN_MATCHES, RESULT_PAGES, SCRAPED_MATCHES, STRING
from matchflow.sources.tables import read_committed
from matchflow.streaming.runner import MicroBatchConfig, deduplicate_stream

_REJECTS_SCHEMA = StructType([*SCRAPED_MATCHES, StructField("reason", STRING)])


def collect_matches(
    spark: SparkSession,
    pages: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Extract raw match rows from incoming pages and append them to the ``matches`` table."""
    matches = extract_matches(pace.read(spark, pages, RESULT_PAGES))
    writer = matches.writeStream.format("parquet").option(
        "path", f"{output_dir}/matches"
    )
    return pace.start(writer, output_dir)


def clean_matches(
    spark: SparkSession,
    scraped: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Deduplicate incoming scraped matches and route each to the ``clean`` or ``rejects`` table."""

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        # A replayed batch overwrites its own folders, so the write is idempotent.
        clean_path, rejects_path = (
            f"{output_dir}/{name}/batch={batch_no}" for name in ("clean", "rejects")
        )
        write_clean_and_rejects(batch, clean_path, rejects_path)

    deduplicated = deduplicate_stream(
        pace.read(spark, scraped, SCRAPED_MATCHES), "match_id"
    )
    return pace.start_batches(deduplicated, process_batch, output_dir)


def read_cleaned(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the clean and rejected matches committed by :func:`clean_matches`."""
    clean = read_committed(spark, f"{output_dir}/clean", CLEAN_MATCHES)
    return clean, read_committed(spark, f"{output_dir}/rejects", _REJECTS_SCHEMA)
