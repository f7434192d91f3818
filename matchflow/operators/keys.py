"""Key-based deduplication and filtering, and surrogate ID generation without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.partitioning import fits_one_task

_COLLISION_BITS = 12
_FILTER_WORDS = 1 << 20


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``version`` columns.

    Map-side aggregation means that a key with many versions or duplicates shuffles only one
    row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def filter_new_or_updated(
    df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose key is not yet stored, or is stored with a lower or null version.

    The result also includes the ``carry`` columns of the stored row.
    """
    versions_df = stored_df.select(
        *keys, *carry, F.struct(*version).alias("stored_version")
    )
    is_newer = F.coalesce(F.struct(*version) > F.col("stored_version"), F.lit(True))
    return (
        df.join(versions_df, list(keys), "left")
        .filter(is_newer)
        .select(*df.columns, *carry)
    )


def without(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``df`` against ``exclude_df``. Join key types must match on both sides.

    A bounded-size Bloom filter lets most rows of a large table skip the shuffle, so only
    possible matches are joined. This scans ``df`` twice, so it should be cheap to read.
    """
    if fits_one_task(df):
        return df.join(exclude_df, list(keys), "left_anti").select(*df.columns)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({key_hash}, {_FILTER_WORDS})").alias("_word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40)
    )
    bloom_df = exclude_df.groupBy(word_index).agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    probed_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.expr(f"(coalesce(_bits, 0L) & ({bitmask})) = ({bitmask})")
    # The optimizer would push an anti join below the filter, which would shuffle every row.
    exclude_keys_df = exclude_df.select(*keys, F.lit(True).alias("_listed"))
    false_positives_df = (
        probed_df.filter(might_match)
        .join(exclude_keys_df, list(keys), "left")
        .filter("_listed IS NULL")
    )
    return (
        probed_df.filter(~might_match)
        .select(*df.columns)
        .union(false_positives_df.select(*df.columns))
    )


def with_surrogate_id(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a unique, deterministic, non-negative ID to rows with distinct keys.

    The high bits are a hash of the key, so IDs rarely change when rows are added. The low bits
    resolve hash collisions, which are expected in any table with many millions of rows.
    """
    key_hash = F.xxhash64(F.to_json(F.struct(*keys)))
    hashed_df = df.withColumn(name, F.shiftrightunsigned(key_hash, _COLLISION_BITS + 1))
    collision_index = F.row_number().over(Window.partitionBy(name).orderBy(*keys)) - 1
    return hashed_df.withColumn(
        name, F.shiftleft(name, _COLLISION_BITS) + collision_index
    )
