"""DataFrame helpers for keying, deduplicating and joining documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import document_text
from matchflow.operators.groups import Groups

MAX_BROADCAST_ROWS_SETTING = "spark.matchflow.llm.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def document_key(*extra_cols: str) -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64(document_text()).alias("text_hash"), *extra_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same name.

    The struct is passed through ``explode`` to stop the optimizer from re-evaluating it for
    each field and for each filter on a field.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    field_cols = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def pack_documents(documents_df: DataFrame, key: Column) -> DataFrame:
    """Pack documents into a ``key`` and a ``row`` struct to avoid name collisions in joins."""
    return documents_df.select(key.alias("key"), F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Deduplicate :func:`pack_documents` rows, given the keys that occur more than once.

    Only rows with those keys are shuffled. If duplicates differ, one is chosen deterministically.
    """
    if duplicate_keys_df.isEmpty():
        return df
    selected_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated_df = (
        df.join(duplicate_keys_df, "key", "left_semi").groupBy("key").agg(selected_row)
    )
    return df.join(duplicate_keys_df, "key", "left_anti").unionByName(deduplicated_df)


def left_join_skewed(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table with one row per key, handling arbitrary key skew in ``df``.

    Rows with a hot key are not shuffled; the matching lookup row is broadcast instead.
    """
    return Groups.of(df, [join_key]).join(lookup_df).rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within the limit. Assumes bounded row width."""
    max_rows = df.sparkSession.conf.get(
        MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    return F.broadcast(df) if df.count() <= int(max_rows) else df
