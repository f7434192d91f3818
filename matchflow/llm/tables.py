"""Readers for corpus tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators.partitioning import repartition_if_small
from matchflow.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a small corpus so that it uses every core."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))
