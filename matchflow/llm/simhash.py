"""Near-duplicate detection using SimHash and multi-index hashing.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) splits the 64 bits into segments. Two
fingerprints within a small Hamming distance are even closer in at least one segment, so it is
enough to probe a small Hamming ball around each segment and verify the candidates. The search is
exact and runs over distinct fingerprints, so exact duplicates add no search cost.
"""

import math
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import document_text
from matchflow.llm.components import connected_components
from matchflow.llm.frames import (
    left_join_skewed,
    document_key,
    deduplicate_by_key,
    pack_documents,
)
from matchflow.llm.kernels import fingerprints
from matchflow.sources.workspace import materialize

_BITS = 64
_PROBE_COST_IN_COMPARISONS = 12


class _Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def value(self, fingerprint: Column) -> Column:
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )

    def flips(self) -> list[int]:
        """Return the XOR masks for all values within the Hamming radius, including mask 0."""
        bit_sets = (
            combinations(range(self.width), count) for count in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in bits) for choices in bit_sets for bits in choices
        ]

    def cost(self, n_entries: int) -> float:
        n_probes = sum(math.comb(self.width, count) for count in range(self.radius + 1))
        return n_probes * (_PROBE_COST_IN_COMPARISONS + n_entries / 2**self.width)


def _split_into_segments(count: int, max_distance: int) -> list[_Segment]:
    """Split the bits into segments so that the sum of ``radius + 1`` exceeds ``max_distance``."""
    bounds = [_BITS * i // count for i in range(count + 1)]
    return [
        _Segment(bounds[i], bounds[i + 1] - bounds[i], (max_distance - i) // count)
        for i in range(min(count, max_distance + 1))
    ]


def _choose_segments(n_entries: int, max_distance: int) -> list[_Segment]:
    """Choose the segmentation with the lowest estimated cost.

    Wider segments need more probes but have smaller buckets, which pays off on large tables.
    """
    layouts = (
        _split_into_segments(count, max_distance)
        for count in range(2, max(3, max_distance))
    )
    return min(
        layouts, key=lambda layout: sum(segment.cost(n_entries) for segment in layout)
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash as a bigint, or 0 if the text is null or has no words.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles. Text shorter than a shingle counts as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    hash_udf = F.arrow_udf(
        lambda texts: fingerprints.compute_simhashes(texts, shingle_words), "bigint"
    )
    return hash_udf(F.coalesce(text, F.lit("")).cast("binary"))


def find_hamming_neighbors(
    nodes: DataFrame,
    max_distance: int,
    segments: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Find the ``partners`` within ``max_distance`` bits of each distinct fingerprint in ``node``.

    Every matching pair appears at least once, in one or both directions. ``segments``, which
    defaults to the cheapest count for the table size, and ``block_size`` only affect how the work
    is partitioned. To handle skew, a bucket larger than ``block_size`` is salted into slices of
    about that size, its probes are salted into the same number of slices, and each pair of slices
    is joined separately.
    """
    if not 0 <= max_distance < _BITS or not 2 <= (segments or 2) <= _BITS:
        raise ValueError(
            "max_distance must lie between 0 and 63, and segments between 2 and 64."
        )
    layout = (
        _split_into_segments(segments, max_distance)
        if segments
        else _choose_segments(nodes.count(), max_distance)
    )
    node = F.col("node")
    bucket_cols = ["segment", "value"]
    values = F.array(*(segment.value(node) for segment in layout))
    entries = nodes.select(node, F.posexplode(values).alias(*bucket_cols))
    flip_masks = F.array(
        *(F.lit(segment.flips()).cast("array<bigint>") for segment in layout)
    )
    probe_value = F.col("value").bitwiseXOR(F.col("flip"))
    probes = (
        entries.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
        # Distance is symmetric, so only the larger of two values needs to probe for the other.
        .filter(probe_value <= F.col("value")).select(
            node, "segment", probe_value.alias("value")
        )
    )
    sizes = entries.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / block_size).alias("slices")
    )
    skewed_buckets = materialize(sizes.filter(F.col("slices") > 1))

    def add_salt(df: DataFrame, salt_col: str) -> DataFrame:
        df = df.join(skewed_buckets, bucket_cols, "left").fillna({"slices": 1})
        return df.withColumn(salt_col, F.pmod(F.xxhash64(node), "slices"))

    def replicate_per_salt(df: DataFrame, salt_col: str) -> DataFrame:
        salt = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        return df.withColumn(salt_col, salt).drop("slices")

    def is_neighbor(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(node)).between(1, max_distance)

    blocks = add_salt(entries, "entry_slice").groupBy(
        *bucket_cols, "slices", "entry_slice"
    )
    blocks = replicate_per_salt(
        blocks.agg(F.collect_list(node).alias("block")), "probe_slice"
    )
    candidates = replicate_per_salt(
        add_salt(probes, "probe_slice"), "entry_slice"
    ).join(blocks, [*bucket_cols, "entry_slice", "probe_slice"])
    verified = candidates.filter(F.exists("block", is_neighbor))
    return verified.select(node, F.filter("block", is_neighbor).alias("partners"))


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and smallest cluster key (``keeper``)."""
    node = simhash(document_text(), shingle_words).alias("node")
    fingerprinted = materialize(documents.select(document_key().alias("key"), node))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_hamming_neighbors(nodes.select("node"), max_distance)
    )
    min_keys = (
        roots.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first").alias("first_linked"))
    )
    representative = F.coalesce("first_linked", "first")["key"].alias("keeper")
    clusters = nodes.join(
        left_join_skewed(roots, min_keys, "root"), "node", "left"
    ).select("node", representative)
    return left_join_skewed(fingerprinted, materialize(clusters), "node")


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each row its :func:`simhash` and the smallest ``doc_id`` in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Returns ``doc_id``,
    ``fingerprint`` and ``component_id``.

    Null or empty text has fingerprint 0 and is clustered like any other. Long text is not
    truncated. Rows with null or duplicate IDs are each clustered by their own text; a cluster
    with only null IDs has a null ``component_id``. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    return _with_representatives(documents, shingle_words, max_distance).select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest ID is kept, with nulls last. Ties are broken by a row hash.
    """
    clustered = _with_representatives(documents, shingle_words, max_distance)
    is_representative = (F.col("key") == F.col("keeper")).alias("stays")
    key_counts = clustered.groupBy("key", is_representative).count()
    dup_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    retained = pack_documents(documents, document_key()).join(
        dup_keys.filter("NOT stays"), "key", "left_anti"
    )
    return deduplicate_by_key(retained, dup_keys.filter("stays")).select("row.*")
