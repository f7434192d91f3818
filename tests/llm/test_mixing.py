from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm.kernels.draws import SHARDS_PER_CHUNK, Draw, permute
from matchflow.llm.mixing import allocate_with_caps, plan_mix
from matchflow.llm.queries import source_mix
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    compute_redistributed_targets,
    with_conflicting_columns,
    split_words,
)

SOURCES = ["web", "web", "web", "Books", "émail", "😀", "￮", None]
ROWS = [
    (i, generate_text(i, 7 * i % 200), source)
    for i, source in zip(range(160), cycle(SOURCES))
]
ROWS += [(500, "tiny source", "rare"), (501, None, "hollow")]


def assert_on_target(usage, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    for _, size, _, _, sampled_words, source in usage:
        assert 0 <= sampled_words <= 3 * size
        sampled_counts[source] += sampled_words
    assert all(
        abs(sampled_counts[source] - target) <= 0.5001
        for source, target in targets.items()
    )
    expected = [
        (doc_id, len(split_words(text)), sizes[s], float(targets[s]))
        for doc_id, text, s in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)


def test_usage_excerpts_and_blocks_are_consistent(spark, as_if_large):
    rows = [*ROWS, *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS)]
    corpus = with_conflicting_columns(
        documents(spark, rows), "size", "taken", "block", "source_no"
    )
    mix = plan_mix(corpus, (1, 2, 3), block_words=32, shard_blocks=10)
    usage = collect_rows(mix.usage())
    assert_on_target(usage, list(dict.fromkeys(rows)))

    excerpts, blocks = mix.excerpts(), mix.blocks().collect()
    assert excerpts.columns == corpus.columns
    excerpts = collect_rows(excerpts.select("doc_id", "text"))
    sampled_counts = Counter(
        doc_id for doc_id, text in excerpts for _ in split_words(text)
    )
    assert sampled_counts == sum(
        (Counter({row[0]: row[4]}) for row in usage), Counter()
    )
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for _, text in excerpts for word in split_words(text)
    )
    assert max(len(block.words) for block in blocks) == 32
    assert (
        max(Counter(block.source for block in blocks if len(block.words) < 32).values())
        <= 3
    )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_usage(corpus, seed):
        return Counter(
            collect_rows(plan_mix(corpus, (1, 2, 3), block_words=16, seed=seed).usage())
        )

    baseline = collect_usage(documents(spark, ROWS), 1)
    assert baseline == collect_usage(documents(spark, ROWS[::-1]).repartition(7), 1)
    assert baseline != collect_usage(documents(spark, ROWS), 2)


def test_excludes_sources_without_a_weight(spark):
    mix = plan_mix(
        documents(spark, ROWS), {"web": 3, None: 1}, total_share=0.25, block_words=16
    )
    counts = dict(
        collect_rows(mix.usage().where("taken > 0").groupBy("source").sum("taken"))
    )
    assert counts.keys() == {"web", None} and counts["web"] == pytest.approx(
        3 * counts[None], abs=2
    )


def test_allocation_respects_caps():
    assert allocate_with_caps(100, [1, 1, 2, 0], [10, 28, 500, 500]) == [10, 28, 62, 0]
    assert allocate_with_caps(100, [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1_000])
def test_indexes_are_permuted(count):
    permuted = permute(np.arange(count), np.full(count, count), np.full(count, 7))
    assert sorted(permuted) == list(range(count))
    assert count < 16 or (permuted != np.arange(count)).mean() > 0.5


def test_source_counts_per_shard_have_multinomial_variance():
    draw = Draw(np.array([90_000, 10_000]), np.array([75_000, 25_000]), 1, 100, seed=0)
    chunk_starts = pa.record_batch(
        {"id": np.arange(0, draw.shards(), SHARDS_PER_CHUNK)}
    )
    slots = pa.Table.from_batches(draw.slots([chunk_starts])).to_pandas()
    second_source_counts = slots.groupby("shard").source_no.sum()
    assert second_source_counts.sum() == 25_000
    assert second_source_counts.var() == pytest.approx(100 * 0.25 * 0.75, rel=0.15)
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "web")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(documents(spark, rows), (1, 2, 3))
    assert_same_rows(
        mix.usage(), [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )
    assert mix.excerpts().isEmpty() and mix.blocks().isEmpty()


def test_source_mix_meets_all_targets(spark, data_dir):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table_rows(data_dir, "documents")
    ]
    assert_on_target(collect_rows(source_mix(spark, data_dir)), rows)
