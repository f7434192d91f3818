"""Mix sources according to target weights, using fixed-size blocks of words.

Each source's documents are concatenated and split into blocks. Each output shard samples a block
count per source, a pseudorandom permutation per source and epoch selects the blocks, and a join
on the block index retrieves them. Planning shuffles only counts, never text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.arrays import let, slice_range
from matchflow.llm.columns import WORD, count_matches, document_text, find_all
from matchflow.llm.frames import document_key, deduplicate_by_key, pack_documents
from matchflow.llm.kernels import draws
from matchflow.sources.tables import create_small_dataframe
from matchflow.sources.workspace import materialize

#: Row limit for the sources table, which is collected and broadcast. Exceeding it raises an error.
MAX_SOURCES = 200_000

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCES_SCHEMA = "source_no bigint, source string, source_size bigint, target double"
_SLOTS_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, n_words bigint"


def allocate_with_caps(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap while capacity remains."""
    allocations = [0.0] * len(weights)
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_weight = math.fsum(weights)
    for i in sorted(active_indices, key=lambda i: caps[i] / weights[i]):
        allocations[i] = min(
            float(caps[i]), total * weights[i] / max(remaining_weight, weights[i])
        )
        total -= allocations[i]
        remaining_weight -= weights[i]
    return allocations


def _slice_words(words: Column, span: Column) -> Column:
    return slice_range(words, span["start"], span["end"])


@dataclass(frozen=True)
class MixPlan:
    """Result of :func:`plan_mix`, with methods to return the mix as counts, documents or blocks."""

    documents: DataFrame
    #: One row per ``source_no``, with ``source`` and the ``source_size`` and ``target`` in words.
    sources: DataFrame
    #: One row per document, with its ``size`` and word ``offset`` within its source.
    layout: DataFrame
    #: One row per ``shard`` and ``slot``: ``source_no``, ``epoch``, ``block`` and ``n_words`` used.
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and target, and words ``taken``."""
        n_sampled_words = F.sum(F.col("end") - F.col("start")).alias("taken")
        totals_df = (
            self._pieces().groupBy("key", "source_no", "size").agg(n_sampled_words)
        )
        return totals_df.join(F.broadcast(self.sources), "source_no").select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def excerpts(self) -> DataFrame:
        """Return each document once per epoch in which any of its words are sampled.

        If an epoch samples only some of a document's blocks, ``text`` is reduced to those words,
        each with its trailing whitespace. All other columns are unchanged.
        """
        doc_epochs = self._taken_pieces().groupBy("key", "size", "epoch")
        doc_epochs = doc_epochs.agg(
            (F.sum(F.col("end") - F.col("start")) == F.col("size")).alias("whole"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("pieces"),
        )
        sampled_words = let(
            find_all(F.col("row.text"), rf"{WORD}\s*"),
            lambda words: F.flatten(
                F.transform("pieces", lambda span: _slice_words(words, span))
            ),
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            F.array_join(sampled_words, "")
        )
        joined_df = self._rows().join(materialize(doc_epochs), "key")
        return joined_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return ``source``, ``words`` and ``doc_ids`` for each ``shard`` and ``slot``.

        Only the last block of a source's epoch can be partial.
        """
        span = F.struct("shard", "slot", "offset", "start", "end")
        doc_spans_df = (
            self._taken_pieces()
            .groupBy("key")
            .agg(F.collect_list(span).alias("pieces"))
        )
        spans_with_words = let(
            find_all(F.col("row.text"), WORD),
            lambda words: F.transform(
                "pieces",
                lambda span: span.withField("words", _slice_words(words, span)),
            ),
        )
        spans_df = (
            self._rows()
            .join(doc_spans_df, "key")
            .select("key.*", F.inline(spans_with_words))
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "words"))
        )
        return spans_df.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["words"]).alias("words"),
            sorted_spans["doc_id"].alias("doc_ids"),
        )

    def _pieces(self) -> DataFrame:
        """Return the word span per document, block and slot. Unsampled blocks get empty spans."""
        offset, size = F.col("offset"), F.col("size")
        first_block = F.expr(f"offset div {self.block_words}")
        last_block = F.expr(f"(offset + greatest(size - 1, 0)) div {self.block_words}")
        doc_blocks_df = self.layout.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        block_start = F.col("block") * self.block_words - offset
        start = F.greatest(block_start, F.lit(0))
        end = F.greatest(
            start, F.least(size, block_start + F.coalesce("n_words", F.lit(0)))
        )
        joined_df = doc_blocks_df.join(self.slots, ["source_no", "block"], "left")
        return joined_df.withColumns(
            {"start": start.cast("int"), "end": end.cast("int")}
        )

    def _taken_pieces(self) -> DataFrame:
        return self._pieces().filter(F.col("end") > F.col("start"))

    def _rows(self) -> DataFrame:
        duplicate_keys_df = self.layout.filter(F.col("copies") > 1).select("key")
        return deduplicate_by_key(
            pack_documents(self.documents, document_key("source")), duplicate_keys_df
        )


def _assign_offsets(doc_sizes_df: DataFrame, n_documents: int, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source, ordering documents by hash.

    Uses a two-level prefix sum, within and then across hash ranges, to limit each window partition
    to roughly ``sqrt(n_documents)`` rows even when all documents share one source.
    """
    range_bits = max(1, n_documents.bit_length() // 2)
    hashed_df = doc_sizes_df.withColumn("order", F.xxhash64("key", F.lit(seed)))
    hashed_df = hashed_df.withColumn("range", F.shiftright("order", 64 - range_bits))

    def sum_preceding_sizes(window: Window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(cumulative_window) - F.col("size")

    ranges_df = hashed_df.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    base_offset = sum_preceding_sizes(
        Window.partitionBy("source_no").orderBy("range")
    ).alias("base")
    local_offset = sum_preceding_sizes(
        Window.partitionBy("source_no", "range").orderBy("order", "key")
    )
    return hashed_df.join(
        ranges_df.select("source_no", "range", base_offset), ["source_no", "range"]
    ).select(
        "key",
        "source_no",
        "size",
        "copies",
        (F.col("base") + local_offset).alias("offset"),
    )


def _resolve_weights(names: list[str | None], weights: Weights) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(name, 0.0) for name in names]
    return list(islice(cycle(weights), len(names)))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, weighted by ``source``.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is assigned cyclically to the
    sources in code point order, nulls last. Each source, and therefore each document, is sampled
    at most ``max_epochs`` times; any excess is redistributed to the other sources by weight.
    Targets are met to the nearest word. The result is deterministic for the same rows and seed.

    Null or empty texts have size 0 and are never sampled; long texts span multiple blocks. Null
    is treated as a separate source, and IDs may be null. Rows with the same ID, source and text
    are deduplicated. Other columns do not affect the plan, and empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, seed) < 0:
        raise ValueError(
            "Need weights; they, total_share and seed must not be negative."
        )
    if min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError("max_epochs, block_words and shard_blocks must be at least 1.")
    spark = documents.sparkSession
    size = count_matches(document_text(), WORD).alias("size")
    doc_sizes_df = documents.select(document_key("source").alias("key"), size)
    doc_sizes_df = materialize(
        doc_sizes_df.groupBy("key", "size").agg(F.count("*").alias("copies"))
    )

    source_stats = (
        doc_sizes_df.groupBy("key.source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing.")
    source_stats.sort(key=lambda row: (row["source"] is None, row["source"]))
    names, sizes, doc_counts = ([row[i] for row in source_stats] for i in range(3))
    caps = [max_epochs * size for size in sizes]
    targets = allocate_with_caps(
        total_share * sum(sizes), _resolve_weights(names, weights), caps
    )
    sources_df = create_small_dataframe(
        spark, zip(range(len(names)), names, sizes, targets), _SOURCES_SCHEMA
    )

    doc_sources_df = doc_sizes_df.join(
        F.broadcast(sources_df), F.col("key.source").eqNullSafe(F.col("source"))
    )
    target_words = np.rint(targets).astype(np.int64)
    sampler = draws.Draw(
        np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    n_chunks = max(1, math.ceil(sampler.shards() / draws.SHARDS_PER_CHUNK))
    chunk_starts_df = spark.range(0, sampler.shards(), draws.SHARDS_PER_CHUNK, n_chunks)
    layout_df = materialize(_assign_offsets(doc_sources_df, sum(doc_counts), seed))
    slots_df = materialize(chunk_starts_df.mapInArrow(sampler.slots, _SLOTS_SCHEMA))
    return MixPlan(documents, sources_df, layout_df, slots_df, block_words)
