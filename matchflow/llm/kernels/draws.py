"""Sample source blocks and assign them to slots in the output shards."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHARDS_PER_CHUNK = 64
_FEISTEL_ROUNDS = 6


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # Shifts and multipliers are from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of ``[0, count)`` to each index without a lookup table.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    index, count, key = (values.astype(np.uint64) for values in (index, count, key))
    half_bits = ((np.frexp(count)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = index[pending] >> bits
        low = index[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                _mix_bits(low ^ _mix_bits(key[pending] + np.uint64(round_no))) & mask
            )
        index[pending] = high << bits | low
        pending = pending[index[pending] >= count[pending]]
    return index.astype(np.int64)


def _sample_source_counts(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted by remaining quota, resampling any excess over quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


class Draw(NamedTuple):
    """Block sampler defined by source sizes and targets (in words) and the output dimensions."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def quotas(self) -> np.ndarray:
        """Return each source's block quota, covering its full epochs and any partial epoch."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def shards(self) -> int:
        """Return the number of shards needed to hold all sampled blocks."""
        return -(-int(self.quotas().sum()) // self.shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield slot assignments for the shard chunks starting at the given ``id`` values.

        Each chunk gets a fixed share of every quota, so chunks can be sampled independently.
        """
        quotas, n_shards = self.quotas(), self.shards()
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            end = min(start + SHARDS_PER_CHUNK, n_shards)
            assigned = quotas * start // n_shards
            target = quotas * end // n_shards
            for shard in range(start, end):
                rng = np.random.default_rng([self.seed, shard])
                counts = _sample_source_counts(
                    rng, (target - assigned).sum() // (end - shard), target - assigned
                )
                yield self._fill(shard, assigned, counts, rng)
                assigned = assigned + counts

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def _fill(
        self,
        shard: int,
        assigned: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        sample_index = (
            np.arange(len(source)) + (assigned + counts - counts.cumsum())[source]
        )
        size = self.sizes[source]
        epoch, block = np.divmod(sample_index, self._blocks(size))
        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - block * self.block_words
        )
        # Permute only full blocks; a source's trailing partial block stays last in every epoch.
        n_full_blocks = size // self.block_words
        is_full = block < n_full_blocks
        key = _mix_bits((source << 32 | epoch).astype(np.uint64)) ^ np.uint64(self.seed)
        block[is_full] = permute(
            block[is_full], n_full_blocks[is_full], _mix_bits(key[is_full])
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": rng.permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "n_words": np.minimum(remaining_words, self.block_words),
            }
        )
