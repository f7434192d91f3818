"""Read and write WARC archives with a Parquet index.

An archive is a directory with WARC files in ``records`` and a Parquet table in ``index``, which
stores the file, offset, length, URL and digest of every record. Records are selected by querying
the index, and only their byte ranges are fetched. Executors open the files through Arrow, so the
directory must be on a shared mount, HDFS, S3 or another store accessible to both Spark and Arrow.
"""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchflow.llm.frames import left_join_skewed
from matchflow.llm.kernels import archives
from matchflow.sources.filesystem import qualify_path
from matchflow.sources.workspace import materialize

INDEX = from_arrow_schema(archives.INDEX_SCHEMA)
RECORDS = from_arrow_schema(archives.RECORDS_SCHEMA)

_BYTES_PER_READ_TASK = 64 << 20
_REFERS_TO_COLUMNS = ("refers_to", "refers_to_url")


@dataclass(frozen=True)
class Archive:
    """Reader for an archive written by :func:`write_archive`."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Read the index, one row per record. Unindexed files are orphans from failed tasks."""
        return self.spark.read.schema(INDEX).parquet(f"{self.path}/index")

    def records(
        self,
        selected: DataFrame | None = None,
        max_gap_bytes: int = 256 << 10,
        max_read_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Read the records and their ``payload`` for the ``selected`` index rows (default: all).

        Byte ranges are range-partitioned and sorted by file and offset. Ranges at most
        ``max_gap_bytes`` apart are coalesced into one read of up to ``max_read_bytes``. IDs, type,
        size and digest are parsed from the record, and a payload digest mismatch raises an error.
        A revisit record has the size and digest of the full payload, but a null ``payload``.
        Duplicate rows in ``selected`` produce duplicate output rows.
        """
        entries = (self.index() if selected is None else selected).select(*INDEX.names)
        total_bytes = entries.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_READ_TASK,
        )
        records_dir = qualify_path(self.spark, f"{self.path}/records")
        read_records = partial(
            archives.read,
            folder=records_dir,
            max_gap=max_gap_bytes,
            max_read=max_read_bytes,
        )
        byte_ranges = entries.repartitionByRange(num_partitions, "file", "offset")
        return byte_ranges.sortWithinPartitions("file", "offset").mapInArrow(
            read_records, RECORDS
        )

    def pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the selected rows, resolving revisits.

        Each distinct payload is read once, regardless of how many pages share it.
        """
        entries = self.index() if selected is None else selected
        responses = self.index().where(F.col("record_type") == "response")
        first_entry = F.min_by(F.struct("*"), F.struct("file", "offset")).alias("entry")
        first_responses = responses.groupBy("payload_digest").agg(first_entry)
        entries_to_read = first_responses.join(
            entries.select("payload_digest").distinct(), "payload_digest"
        )
        payloads = self.records(materialize(entries_to_read.select("entry.*")))
        html = payloads.select(
            "payload_digest", F.col("payload").cast("string").alias("html")
        )
        pages = left_join_skewed(
            entries.select("page_id", "url", "payload_digest"), html, "payload_digest"
        )
        return pages.drop("payload_digest")


def _find_revisits(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to the first page with that payload."""
    large_records = records.where(F.col("payload_bytes") >= min_revisit_bytes)
    digests = materialize(
        large_records.select("key", "page_id", "url", "payload_digest")
    )
    first_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("first")
    digest_groups = digests.groupBy("payload_digest").agg(
        first_page, F.count("*").alias("pages")
    )
    duplicate_digests = materialize(digest_groups.where(F.col("pages") > 1))
    duplicate_pages = left_join_skewed(
        digests, duplicate_digests, "payload_digest"
    ).where("first IS NOT NULL")
    revisits = duplicate_pages.where("NOT page_id <=> first.page_id")
    return materialize(
        revisits.select("key", "first.*").toDF("key", *_REFERS_TO_COLUMNS).distinct()
    )


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> Archive:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID is a response record and the others are revisit
    records that reference it. Duplicates are detected by digest alone, so copies of a heavily
    duplicated payload are never shuffled to one partition. Records are timestamped with
    ``captured_at`` (default: now). Writing the index commits the archive.

    Null HTML becomes an empty payload, and payloads are never truncated. URLs are percent-encoded
    in the records, with ``about:blank`` for a missing URL, and stored unchanged in the index.
    Every row gets a record, so rows that tie for the smallest ID are all responses. A page with a
    null ID can be a revisit, but is never referenced by one. Other columns are ignored, and empty
    input produces an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    ).withColumn("key", F.struct("page_id", "payload_digest"))
    is_response = F.col("refers_to").isNull()
    classified_records = records.join(
        _find_revisits(records, min_revisit_bytes), "key", "left"
    ).withColumns(
        {
            "record_type": F.when(is_response, "response").otherwise("revisit"),
            "payload": F.when(is_response, F.col("payload")),
        }
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_records = partial(
        archives.write,
        folder=qualify_path(pages.sparkSession, f"{path}/records"),
        date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        max_file_bytes=max_file_bytes,
    )
    classified_records.drop("key").mapInArrow(write_records, INDEX).write.parquet(
        f"{path}/index"
    )
    return Archive(pages.sparkSession, path)
