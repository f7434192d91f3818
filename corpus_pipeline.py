"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the data directory. All stages
handle nulls in any column, duplicate rows and empty tables, as documented by their operators.
Columns outside the ``documents`` schema are dropped, and ``n_chars`` is recomputed whenever the
text changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.decontamination import decontaminate
from matchflow.llm.mixing import plan_mix
from matchflow.llm.quality_rules import apply_quality_rules
from matchflow.llm.queries import SHARDS, SOURCE_WEIGHTS
from matchflow.llm.sharding import write_shards
from matchflow.llm.simhash import drop_near_duplicates
from matchflow.llm.tables import read_documents, read_table
from matchflow.sources.tables import write_parquet
from matchflow.sources.workspace import new_output_path, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    valid_df = apply_quality_rules(docs.select(COLUMNS)).filter("kept")
    return _recompute_n_chars(valid_df.withColumn("text", F.col("clean_text")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a short item in full."""
    return decontaminate(docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, using each document up to three times, in full or in part."""
    return _recompute_n_chars(plan_mix(docs.select(COLUMNS), SOURCE_WEIGHTS).excerpts())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the rows sharded by ID and return them with a ``shard`` column."""
    return write_shards(docs.select(COLUMNS), new_output_path(spark, "shards"), SHARDS)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    output_dir = new_output_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
