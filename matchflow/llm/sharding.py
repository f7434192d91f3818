"""Assign rows to shards with a consistent hashing lookup table, populated round-robin.

This is Maglev hashing (Eisenbud et al., 2016). Slot counts differ by at most one between shards,
and few slots are reassigned when a shard is added or removed.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TABLE_SIZE = 65_537
#: Caps the broadcast size while allowing about 40 slots each for 100,000 shards.
MAX_TABLE_SIZE = 1 << 22


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return a shard's slot preference order. The size is prime, so any step visits every slot."""
    shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    quotient, offset = divmod(shard_hash, table_size)
    return (
        slot % table_size for slot in count(offset, quotient % (table_size - 1) + 1)
    )


def build_lookup_table(
    shards: int | Iterable[int], table_size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table from a shard count or explicit shard IDs.

    Keep ``table_size`` constant across runs and at least 100 times the number of shards.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not (
        0 < len(shard_ids) <= table_size <= MAX_TABLE_SIZE and _is_prime(table_size)
    ):
        raise ValueError(
            f"Need a shard, and a prime table_size from the number of shards to {MAX_TABLE_SIZE}."
        )
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shard_ids]
    )
    slot_to_shard: dict[int, int] = {}
    for shard, preferred_slots in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str | Column = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column by hashing each row's key into the lookup table, without a shuffle.

    Assignment depends only on the key, so text may be null, empty or of any length. Rows with
    duplicate keys are all retained and share a shard, as do rows with null keys. An existing
    ``shard`` column is replaced and all others pass through. Empty input returns an empty
    DataFrame.
    """
    mapping = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(mapping).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    with_slot = df.withColumn("shard", slot)
    joined = with_slot.join(F.broadcast(lookup), with_slot["shard"] == lookup["slot"])
    return joined.drop(with_slot["shard"], lookup["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: int | Iterable[int],
    key: str | Column = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and read it back.

    Each shard is a Parquet partition, ``shard=N``. Large shards are written by multiple tasks.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
