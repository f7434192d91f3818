"""SimHash text fingerprinting."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the SimHash of each UTF-8 encoded text as a signed 64-bit integer."""
    return pa.array(
        [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
    )
