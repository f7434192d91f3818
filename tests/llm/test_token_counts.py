import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from matchflow.llm.kernels.word_pieces import Automaton
from matchflow.llm.queries import VOCABULARY_FILE, word_piece_counts
from matchflow.llm.token_counts import Vocabulary, count_tokens, load_vocabulary
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_text_df,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]


def count_greedy_subwords(word, starts, continuations):
    """Count subwords by greedy longest-prefix matching; return 0 if the word cannot be tokenized."""
    count = 0
    while word:
        candidates, min_length = (continuations, 1) if count else (starts, 0)
        match_lengths = [
            n
            for n in range(min_length, min(len(word), 40) + 1)
            if word[:n] in candidates
        ]
        if not match_lengths:
            return 0
        word, count = word[max(match_lengths) :], count + 1
    return count


def brute_force_token_counts(rows, vocabulary):
    starts, continuations = map(set, vocabulary)
    for doc_id, text in rows:
        counts = [
            count_greedy_subwords(word, starts, continuations)
            for word in split_words(text)
        ]
        yield doc_id, len(counts), sum(max(count, 1) for count in counts), counts.count(
            0
        )


@pytest.mark.parametrize("seed", range(40))
def test_automaton_counts_match_greedy_tokenization(seed):
    rng = random.Random(seed)

    def generate_strings(count, min_length, max_length):
        lengths = (rng.randint(min_length, max_length) for _ in range(count))
        return {"".join(rng.choices("aabéè", k=length)) for length in lengths}

    starts = generate_strings(5 + seed, 0, 6)
    continuations = generate_strings(10 + 2 * seed, 0, 5)
    automaton = Automaton(map(str.encode, starts), map(str.encode, continuations))
    for word in generate_strings(300, 1, 14):
        assert automaton.count(word.encode()) == count_greedy_subwords(
            word, starts, continuations
        )


def test_counts_tokens_for_edge_cases_and_very_long_word(spark):
    letters = list("abcdefghiklmnoprstu.")
    vocabulary = Vocabulary([*letters, "A", "ab"], [*letters, "aaab", "st"])
    corpus = with_conflicting_columns(
        create_text_df(spark, [*EDGE_CASE_ROWS, (1, "a" * 1_000_000)]), "n_tokens"
    )
    expected = [
        *brute_force_token_counts(EDGE_CASE_ROWS, vocabulary),
        (1, 1, 1_000_000, 0),
    ]
    assert_same_rows(
        count_tokens(corpus, vocabulary).select("doc_id", *COUNT_COLUMNS), expected
    )
    assert count_tokens(create_text_df(spark, []), vocabulary).collect() == []


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    tokens = [
        "[UNK]",
        "un",
        "a",
        "##a",
        "##aff",
        "##able",
        "##b",
        "the",
        ",",
        "!",
        "«",
        "$",
        "é",
    ]
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(tokens)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(tokens) + "\n", encoding="utf-8")
    text = "the unaffable,«aab!! unaffx $éa"
    for filename in ("vocab.txt", "tokenizer.json"):
        vocabulary = load_vocabulary(tmp_path / filename)
        counts_df = count_tokens(
            create_text_df(spark, [(1, text)]), vocabulary, split_punctuation=True
        )
        assert collect_rows(counts_df.select(*COUNT_COLUMNS[1:])) == [
            (len(tokenizer.encode(text)), 1)
        ]


def test_rejects_vocabulary_without_continuation_tokens(tmp_path):
    Tokenizer(models.BPE({"a": 0}, [])).save(str(tmp_path / "merges.json"))
    with pytest.raises(ValueError, match="continue a word"):
        load_vocabulary(tmp_path / "merges.json")


def test_query_matches_brute_force(spark, small_dir):
    vocabulary = load_vocabulary(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    assert "the" in vocabulary.starts and "<s>" not in vocabulary.continuations
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_same_rows(
        word_piece_counts(spark, small_dir),
        list(brute_force_token_counts(rows, vocabulary)),
    )
