"""Skew-aware windows and joins that stay exact and parallel regardless of group size.

A standard window or join processes an entire group in one task. :class:`Groups` keeps that
behaviour for non-skewed groups and handles skewed groups separately by splitting them into
slices. Each slice is its own window partition, with one extra carry-over row that holds the
aggregates of all preceding slices.

Aggregates are therefore SQL expressions keyed by the column they replace, and must accept their
own results as input: ``{"goals": "sum(goals)"}``, or ``max_by(x, y)`` together with ``max(y)``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.partitioning import (
    GLOBAL_GROUPING,
    SALT_COL,
    SkewEstimates,
    find_skewed_groups,
    estimate_skew,
    estimate_size_bytes,
    group_hash,
    get_max_group_rows,
    salt_join_inputs,
    get_slice_count,
    get_partition_id_cols,
    get_partition_count,
)
from matchflow.sources.workspace import materialize

GROUP_COLUMN = "_group"
SLICE_COLUMN = "_slice"
_CARRY_OVER = "_carried"

_BROADCAST_BYTES = 10 << 20
# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
# Partitions of narrow rows may grow to several times their target size to stay within this limit.
_UNBUFFERED_TASKS = 200
_NARROW_TASK_GROWTH = 6

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

Aggregates = Mapping[str, str]


def _with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    unchanged_cols = (name for name in df.columns if name not in columns)
    return df.selectExpr(
        *unchanged_cols, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def with_window_aggregates(
    df: DataFrame,
    aggregates: Aggregates,
    partition: Sequence[str],
    order: Sequence[str],
    frame: str = _CUMULATIVE_FRAME,
) -> DataFrame:
    """Add or replace columns over one window. Each SQL expression must end in an aggregate."""
    window = f"PARTITION BY {', '.join(partition)} ORDER BY {', '.join(order)} {frame}"
    return _with_columns(
        df, {name: f"{sql} OVER ({window})" for name, sql in aggregates.items()}
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``, split into non-skewed (``ordinary``) and skewed (``crowded``)."""

    keys: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame | None = None
    sizes: Mapping[int, int] = field(default_factory=dict)
    order: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        like: DataFrame | SkewEstimates | None = None,
    ) -> "Groups":
        """Split the input into non-skewed and skewed groups.

        Group sizes come from ``like``, if given: either a cheaper DataFrame with the same keys,
        such as an upstream input, or precomputed skew estimates. Input that is already
        repartitioned by group has no skewed groups and keeps its partitioning.
        """
        sizes = (
            {}
            if get_partition_id_cols(df)
            else find_skewed_groups(df if like is None else like, keys)
        )
        if not sizes:
            return cls(keys, df)
        is_skewed = group_hash(keys).isin(*sizes)
        return cls(keys, df.filter(~is_skewed), df.filter(is_skewed), sizes)

    @classmethod
    def in_bounded_tasks(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Isolate skewed groups of narrow rows and shuffle the rest into bounded-size partitions.

        By default, Spark sorts or aggregates each task's entire input and then shuffles into a
        fixed number of partitions. The memory use of both steps grows with the table.
        """
        skew_estimates = estimate_skew(df, keys, GLOBAL_GROUPING)
        groups = cls.of(df, keys, skew_estimates)
        if not skew_estimates[GLOBAL_GROUPING]:
            return groups
        base_count = get_partition_count(df, skew_estimates, keys)
        num_partitions = max(
            min(base_count, _UNBUFFERED_TASKS), base_count // _NARROW_TASK_GROWTH
        )
        return replace(
            groups, ordinary=groups.ordinary.repartition(num_partitions, *keys)
        )

    @property
    def rows(self) -> DataFrame:
        """The union of non-skewed and skewed rows, without the internal helper columns."""
        groups = self.map(lambda df: df.drop(GROUP_COLUMN, SLICE_COLUMN))
        if groups.crowded is None:
            return groups.ordinary
        return groups.ordinary.unionByName(groups.crowded)

    @property
    def partition(self) -> list[str]:
        """The window partition columns, with the group hash first because it sorts much faster."""
        return [GROUP_COLUMN, *self.keys, *get_partition_id_cols(self.ordinary)]

    @property
    def slices(self) -> int:
        """The total number of slices across all ordered skewed groups.

        Sizes are estimates, so each slice targets half the row limit, or less if there are
        spare shuffle partitions.
        """
        spark = self.ordinary.sparkSession
        row_count = sum(self.sizes.values())
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return max(
            2 * row_count // get_max_group_rows(spark),
            min(num_partitions, get_slice_count(spark, row_count)),
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Groups":
        """Apply a transform that never needs an entire group in one task, such as a projection."""
        skewed_df = None if self.crowded is None else transform(self.crowded)
        return replace(self, ordinary=transform(self.ordinary), crowded=skewed_df)

    def with_columns(self, columns: Mapping[str, str]) -> "Groups":
        """Add or replace columns using SQL expressions."""
        return self.map(lambda df: _with_columns(df, columns))

    def join(self, lookup_df: DataFrame) -> "Groups":
        """Left-join a lookup table that has at most one row per group."""
        join_keys = [*self.keys, *get_partition_id_cols(lookup_df)]
        if get_partition_id_cols(lookup_df):
            # A pre-partitioned table has bounded partitions, so use a hash join to avoid a sort.
            lookup_df = lookup_df.hint("shuffle_hash")
        joined = replace(
            self, ordinary=self.ordinary.join(lookup_df, join_keys, "left")
        )
        if self.crowded is None:
            return joined
        # The number of skewed groups is bounded, so their lookup rows are safe to broadcast.
        skewed_lookup_df = F.broadcast(self._crowded_share(lookup_df))
        return replace(
            joined, crowded=self.crowded.join(skewed_lookup_df, join_keys, "left")
        )

    def join_many(self, right_df: DataFrame) -> DataFrame:
        """Inner-join a table that may have any number of rows per group."""
        joined = replace(self, ordinary=self.ordinary.join(right_df, list(self.keys)))
        if self.crowded is None:
            return joined.rows
        skewed_right_df = self._crowded_share(right_df)
        return replace(
            joined, crowded=self._salted_join(self.crowded, skewed_right_df, self.keys)
        ).rows

    def gathered(self) -> "Groups":
        """Repartition non-skewed groups for windowing early, while their rows are still narrow."""
        df = self.ordinary
        shuffled = (
            self
            if get_partition_id_cols(df)
            else replace(self, ordinary=df.repartition(*self.keys))
        )
        return shuffled.map(
            lambda df: df.withColumn(GROUP_COLUMN, group_hash(self.keys))
        )

    def ordered_by(self, *order: str) -> "Groups":
        """Partition the groups for ordered windows. The SQL sort expressions must have no ties."""
        ordered = replace(self.gathered(), order=order)
        if ordered.crowded is None:
            return ordered
        partitioned_df = ordered.crowded.repartitionByRange(
            self.slices, GROUP_COLUMN, *map(F.expr, order)
        )
        # Range boundaries are sampled, so materialize the slices before use to keep them stable.
        sliced_df = materialize(
            partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
        return replace(ordered, crowded=sliced_df)

    def running(self, aggregates: Aggregates, include_own: bool = True) -> "Groups":
        """Compute cumulative aggregates within each ordered group."""
        frame = _CUMULATIVE_FRAME if include_own else _PRECEDING_ROWS_FRAME
        non_skewed_df = with_window_aggregates(
            self.ordinary, aggregates, self.partition, self.order, frame
        )
        if self.crowded is None:
            return replace(self, ordinary=non_skewed_df)
        carry_over_df = self._before_each(
            SLICE_COLUMN, self.crowded, aggregates
        ).withColumn(_CARRY_OVER, F.lit(1))
        combined_df = self.crowded.unionByName(carry_over_df, allowMissingColumns=True)
        skewed_df = with_window_aggregates(
            combined_df.repartitionById(self.slices, SLICE_COLUMN),
            aggregates,
            partition=[*self.partition, SLICE_COLUMN],
            order=[f"{_CARRY_OVER} NULLS LAST", *self.order],
            frame=frame,
        )
        skewed_df = skewed_df.filter(f"{_CARRY_OVER} IS NULL").drop(_CARRY_OVER)
        return replace(self, ordinary=non_skewed_df, crowded=skewed_df)

    def numbered(self, name: str) -> "Groups":
        """Add a 1-based row number within each ordered group."""
        return self.with_columns({name: "1"}).running({name: f"sum({name})"})

    def over_earlier_days(self, day_col: str, aggregates: Aggregates) -> "Groups":
        """For each row, aggregate the rows in its group with a lower integer ``day_col``.

        Call :meth:`gathered` first.
        """
        non_skewed_df = with_window_aggregates(
            self.ordinary, aggregates, self.partition, [day_col], _PRECEDING_RANGE_FRAME
        )
        if self.crowded is None:
            return replace(self, ordinary=non_skewed_df)
        prior_totals_df = self._before_each(day_col, self.crowded, aggregates)
        skewed_df = self._salted_join(
            self.crowded.drop(*aggregates), prior_totals_df, [*self.partition, day_col]
        )
        return replace(self, ordinary=non_skewed_df, crowded=skewed_df, order=())

    def _crowded_share(self, df: DataFrame) -> DataFrame:
        return df.filter(group_hash(self.keys).isin(*self.sizes))

    def _salted_join(
        self, left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        # An explicit partition count applies regardless of which side the optimizer broadcasts.
        salted_df, replicated_df = (
            df.repartition(self.slices, *keys, SALT_COL)
            for df in salt_join_inputs(left_df, right_df, self.keys, self.sizes)
        )
        return salted_df.join(replicated_df, [*keys, SALT_COL]).drop(SALT_COL)

    def _before_each(
        self, bucket: str, df: DataFrame, aggregates: Aggregates
    ) -> DataFrame:
        """Return one row per group and bucket, aggregating the group's preceding buckets."""
        totals_df = df.groupBy(*self.partition, bucket).agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            )
        )
        return with_window_aggregates(
            totals_df, aggregates, self.partition, [bucket], _PRECEDING_ROWS_FRAME
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the broadcast threshold."""
    return F.broadcast(df) if estimate_size_bytes(df) <= _BROADCAST_BYTES else df


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a table with unique keys: broadcast it if small, else use a skew-aware join."""
    if estimate_size_bytes(lookup_df) <= _BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return Groups.of(df, keys).join(lookup_df).rows


def filter_to_groups(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose group key appears in ``keys_df``, which must contain distinct keys."""
    flagged_df = left_join_lookup(
        df, keys_df.withColumn("_listed", F.lit(True)), keys_df.columns
    )
    return flagged_df.filter("_listed").select(*df.columns)
