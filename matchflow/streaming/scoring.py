"""Score prediction requests as they arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchflow.learning.linear_model import LinearModel
from matchflow.schemas import SCORE_REQUESTS
from matchflow.serving.requests import score_requests
from matchflow.streaming.runner import MicroBatchConfig, deduplicate_stream


def score_arriving_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Deduplicate incoming requests and append their scored records to the ``scored`` table.

    The model is loaded when the job starts.
    """
    stream = pace.read(spark, requests, SCORE_REQUESTS).select("request_id", "body")
    scored = score_requests(
        deduplicate_stream(stream, "request_id"), LinearModel.load(spark, model)
    )
    writer = scored.writeStream.format("parquet").option("path", f"{output_dir}/scored")
    return pace.start(writer, output_dir)
