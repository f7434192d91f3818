"""A merge-on-read Parquet table whose upsert cost scales with the changes, not the table size."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchflow.operators.keys import get_latest_per_key, filter_new_or_updated, without
from matchflow.schemas import INT
from matchflow.sources.filesystem import is_committed
from matchflow.sources.tables import create_small_dataframe, write_parquet
from matchflow.sources.workspace import materialize

_BUCKET_COL = "_bucket"
_NUM_BUCKETS = 1 << 16
_MAX_FILTER_BUCKETS = 1 << 11
_BLOOM_FILTER = {
    f"parquet.bloom.filter.enabled#{_BUCKET_COL}": True,
    f"parquet.bloom.filter.expected.ndv#{_BUCKET_COL}": _NUM_BUCKETS,
}


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as loads numbered from 0, where later rows replace those with the same key.

    Each load is a Parquet folder that becomes visible only once committed, so an interrupted
    write leaves the table unchanged. Concurrent writers are not supported.

    Rows are clustered by a hash bucket of the ``lookup`` columns (all keys by default), so
    lookups can skip irrelevant Parquet files and pages. Every ``merge_every`` loads are compacted
    into an additional folder, and compacted folders are combined in the same way, so a read opens
    at most a few dozen folders. Load 0, usually by far the largest, is never rewritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    lookup: Sequence[str] = ()
    merge_every: int = 8

    def next_load(self) -> int:
        """Return the next load number (0 for a new table), using binary search to avoid listing."""

        def is_missing(load: int) -> bool:
            return not self._holds(load, load)

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def read(
        self, lookup_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` the given load.

        ``lookup_df`` holds distinct values of the lookup columns and, optionally, other key
        columns. If given, only its buckets are scanned and only matching rows are returned.
        """
        parts = [self._read_part(*load_range) for load_range in self._parts(before)]
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema)
        if lookup_df is not None:
            buckets = (
                lookup_df.select(self._bucket()).distinct().take(_MAX_FILTER_BUCKETS)
            )
            if len(buckets) < _MAX_FILTER_BUCKETS:
                buckets_sql = ", ".join(str(row[0]) for row in buckets) or "NULL"
                parts = [
                    part.filter(f"{_BUCKET_COL} IN ({buckets_sql})") for part in parts
                ]
            parts = [
                part.join(lookup_df, lookup_df.columns, "left_semi") for part in parts
            ]
        base, *deltas = parts
        if deltas:
            changes = self._latest(deltas)
            if lookup_df is None:
                unchanged = without(base, changes, self.keys)
            else:
                unchanged = base.join(changes, list(self.keys), "left_anti")
            base = unchanged.unionByName(changes)
        return base.select(*self.schema.names)

    def read_load(self, load: int) -> DataFrame:
        """Read the rows written by a single load."""
        return self._read_part(load, load).drop(_BUCKET_COL)

    def upsert(
        self, df: DataFrame, load: int | None = None, clustered: bool = False
    ) -> DataFrame:
        """Write rows with unique keys as the next load and return the stored rows.

        If ``load`` is already committed, it is left unchanged, so replays are idempotent.
        Set ``clustered`` to skip the shuffle when most lookup values are each in one partition.
        """
        load = self.next_load() if load is None else load
        if load and not self._holds(load - 1, load - 1):
            raise ValueError(
                f"{self.path} cannot take load {load} without the one before it."
            )
        if not self._holds(load, load):
            self._write_part(df, load, load, clustered)
        if not self._holds(first := self._merged_from(load), load):
            parts = [
                self._read_part(*part)
                for part in self._parts(load + 1)
                if part[0] >= first
            ]
            self._write_part(self._latest(parts), first, load)
        return self.read_load(load)

    def newer_rows(
        self,
        df: DataFrame,
        version: Sequence[str],
        before: int | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest input row per key, if it is new or newer than the stored row.

        The ``carry`` columns are copied from the stored row and are null for new keys.
        """
        latest = materialize(get_latest_per_key(df, self.keys, version))
        stored = self.read(latest.select(*self.keys), before)
        return filter_new_or_updated(latest, stored, self.keys, version, carry)

    def _merged_from(self, load: int) -> int:
        """Return the start of the compaction range ending at ``load``, or ``load`` if none does."""
        span = 1
        while load and load % (span * self.merge_every) == 0:
            span *= self.merge_every
        return load - span + 1

    def _parts(self, before: int | None) -> list[tuple[int, int]]:
        """Return the fewest stored (first, last) ranges covering all loads prior to ``before``."""
        load_ranges = []
        last = (self.next_load() if before is None else before) - 1
        while last >= 0:
            first = self._merged_from(last)
            load_ranges.append(
                (first, last) if self._holds(first, last) else (last, last)
            )
            last = load_ranges[-1][0] - 1
        return load_ranges[::-1]

    def _latest(self, parts: Sequence[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        indexed = (
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
        )
        return get_latest_per_key(
            reduce(DataFrame.union, indexed), self.keys, ["_part"]
        ).drop("_part")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.lookup or self.keys), F.lit(_NUM_BUCKETS)).cast(
            INT
        )

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/loads-{first:010d}-{last:010d}"

    def _holds(self, first: int, last: int) -> bool:
        return is_committed(self.spark, self._folder(first, last))

    def _read_part(self, first: int, last: int) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BUCKET_COL, INT)])
        return self.spark.read.schema(schema).parquet(self._folder(first, last))

    def _write_part(
        self, df: DataFrame, first: int, last: int, clustered: bool = False
    ) -> None:
        bucketed = df.to(self.schema).withColumn(_BUCKET_COL, self._bucket())
        partitioned = bucketed if clustered else bucketed.hint("rebalance", _BUCKET_COL)
        sorted_df = partitioned.sortWithinPartitions(_BUCKET_COL)
        write_parquet(sorted_df, self._folder(first, last), **_BLOOM_FILTER)
