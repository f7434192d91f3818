"""Skew detection, join salting and partition sizing."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.sources.tables import create_small_dataframe

SALT_COL = "_salt"
PARTITION_ID_COL = "_task"
# An empty grouping key, which puts all rows in a single group.
GLOBAL_GROUPING = ()
MAX_GROUP_ROWS_SETTING = "spark.matchflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

SkewEstimates = Mapping[tuple[str, ...], Mapping[int, int]]

# Any group outside the largest 10,000 holds under 0.01% of the rows and is not split.
_MAX_SKEWED_GROUPS = 10_000
_SAMPLES_PER_FULL_GROUP = 100
_SLICES_PER_FULL_GROUP = 4
# Sizes are estimates and groups hash unevenly, so tasks target this fraction of the row limit.
_TASK_FILL_RATIO = 2 / 3
# Smaller than the Parquet row size of any of the tables, so row counts are overestimated.
_COMPRESSED_ROW_BYTES = 8
_BYTES_PER_SCAN_TASK = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is very large when unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the estimated total size of the plan's sources, which is very large when unknown."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def group_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies a group in :func:`find_skewed_groups`."""
    return F.xxhash64(*keys or [F.lit(0)])


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the entire input is small enough for a single task."""
    return (
        estimate_input_bytes(df)
        <= get_max_group_rows(df.sparkSession) * _COMPRESSED_ROW_BYTES
    )


def estimate_skew(df: DataFrame, *groupings: Sequence[str]) -> SkewEstimates:
    """Compute :func:`find_skewed_groups` results for several groupings in one pass.

    Estimates come from a small sample of the key columns. They affect only partitioning, never
    query results. Input that fits in a single task is not sampled.
    """
    skew_estimates: dict[tuple[str, ...], dict[int, int]] = {
        tuple(keys): {} for keys in groupings
    }
    max_rows = get_max_group_rows(df.sparkSession)
    if fits_one_task(df):
        return skew_estimates
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / max_rows)
    group_hashes = F.posexplode(F.array(*map(group_hash, groupings))).alias(
        "keys_no", "group"
    )
    counts_df = (
        df.sample(fraction, seed=0)
        .select(group_hashes)
        .groupBy("keys_no", "group")
        .count()
    )
    skewed_df = counts_df.filter(F.col("count") > max_rows * fraction).orderBy(
        F.desc("count"), "group"
    )
    for grouping_index, group_id, count in skewed_df.take(
        _MAX_SKEWED_GROUPS * len(groupings)
    ):
        skew_estimates[tuple(groupings[grouping_index])][group_id] = round(
            count / fraction
        )
    return skew_estimates


def find_skewed_groups(
    source: DataFrame | SkewEstimates, keys: Sequence[str]
) -> Mapping[int, int]:
    """Return estimated row counts of groups too large for one task, keyed by :func:`group_hash`."""
    return (estimate_skew(source, keys) if isinstance(source, DataFrame) else source)[
        tuple(keys)
    ]


def get_slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of slices needed for ``row_count`` rows of skewed groups."""
    return _SLICES_PER_FULL_GROUP * math.ceil(row_count / get_max_group_rows(spark))


def salt_join_inputs(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    skewed_sizes: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`SALT_COL` to both sides so that joining on key and salt splits skewed groups.

    Left rows in a skewed group are spread across salt values in proportion to the group's size,
    and the matching right rows are replicated for each value. All other groups use salt 0.
    """
    if not skewed_sizes:
        return left_df.withColumn(SALT_COL, F.lit(0)), right_df.withColumn(
            SALT_COL, F.lit(0)
        )
    spark = left_df.sparkSession
    salt_counts = [
        (group_id, get_slice_count(spark, size))
        for group_id, size in skewed_sizes.items()
    ]
    salt_counts_df = F.broadcast(
        create_small_dataframe(spark, salt_counts, "_crowded bigint, _salts int")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            salt_counts_df, group_hash(keys) == F.col("_crowded"), "left"
        )
        return joined_df.select(*df.columns, salt.alias(SALT_COL))

    num_salts = F.coalesce("_salts", F.lit(1))
    return (
        with_salt(left_df, F.pmod(F.hash(*left_df.columns), num_salts)),
        with_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input is too small for its scan to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_input_bytes(df) < cores * _BYTES_PER_SCAN_TASK


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    Input large enough to be scanned by every core is not shuffled. Neither is streaming
    input, whose files are already distributed across cores.
    """
    if df.isStreaming or not is_small(df):
        return df
    return df.repartition(_get_target_parallelism(df))


def _get_target_parallelism(df: DataFrame) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(cores, 2 + estimate_input_bytes(df) // _MIN_BYTES_PER_TASK)


def get_partition_count(
    df: DataFrame,
    skew_estimates: SkewEstimates,
    keys: Sequence[str],
    row_multiplier: int = 1,
) -> int:
    """Return the number of partitions needed to keep non-skewed data within the row limit.

    ``skew_estimates`` must include ``GLOBAL_GROUPING``.
    """
    row_count = sum(skew_estimates[GLOBAL_GROUPING].values()) - sum(
        skew_estimates[tuple(keys)].values()
    )
    min_partitions = math.ceil(
        row_multiplier
        * row_count
        / (_TASK_FILL_RATIO * get_max_group_rows(df.sparkSession))
    )
    return max(2, _get_target_parallelism(df), min_partitions)


def repartition_by_group(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by non-skewed keys, storing each row's partition in :data:`PARTITION_ID_COL`.

    A window, aggregate or join that has this column among its keys needs no further shuffle.
    """
    partition_id = F.coalesce(
        F.pmod(group_hash(keys), F.lit(num_partitions)).cast("int"), F.lit(0)
    )
    assigned_df = df.select(
        "*", partition_id.alias(PARTITION_ID_COL, metadata={"tasks": num_partitions})
    )
    # Prevent column pruning so downstream steps reuse one shuffle, whichever columns they read.
    column_list = ", ".join(f"`{name}`" for name in df.columns)
    stack_expr = f"stack(1, {column_list}) AS ({column_list})"
    return assigned_df.repartitionById(num_partitions, PARTITION_ID_COL).selectExpr(
        stack_expr, PARTITION_ID_COL
    )


def repartition_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Co-partition derived rows with ``reference_df`` using their existing partition IDs."""
    return df.repartitionById(
        reference_df.schema[PARTITION_ID_COL].metadata["tasks"], PARTITION_ID_COL
    )


def get_partition_id_cols(df: DataFrame) -> list[str]:
    """Return the extra key column added by :func:`repartition_by_group`, or an empty list."""
    return [PARTITION_ID_COL] if PARTITION_ID_COL in df.columns else []
