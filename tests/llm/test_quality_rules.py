import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchflow.llm.columns import ngram_fingerprints, mark_hash
from matchflow.llm.quality_rules import LINE_RULES, QualityRules, apply_quality_rules
from matchflow.llm.queries import quality_verdicts
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    create_text_df,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_base_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "a\x01",
        "1",
        "10",
        "#",
        "é",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(400)]
    rows += [*EDGE_CASE_ROWS, (500, "again " * 100_000)]
    result = apply_quality_rules(
        with_conflicting_columns(create_text_df(spark, rows), "n_words", "KEPT")
    )
    expected = [
        (doc_id, *compute_expected_base_counts(text), "extra") for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", *BASE_COLUMNS, "`a.b`"), expected)
    assert result.filter("kept AND base_failed").isEmpty()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words = F.array(F.sha1(F.col("id").cast("string")), F.lit("b"), F.lit("c"))
    by_hash = spark.range(400_000).groupBy(mark_hash(ngram_fingerprints(words, 3)[0]))
    trigrams_df = by_hash.agg(F.collect_list(F.array_join(words, " ")).alias("windows"))
    first, second = trigrams_df.filter("size(windows) = 2").first()["windows"]
    rows = [(1, f"{first} {second}"), (2, f"{first} x {second} y {first}")]
    result = apply_quality_rules(create_text_df(spark, rows))
    assert_same_rows(result.select("doc_id", "n_repeat_words"), [(1, 0), (2, 6)])


def test_removed_lines_are_counted_under_first_violated_rule(spark):
    violated_rule_by_line = {
        "Home | News | Sport and games | Contact": "navigation",
        "« Previous page": "navigation",
        "We use cookies to improve this site.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        "cheap watches cheap bags best price": "punctuation",
        "BUY!! NOW!! OR!! NEVER!!": "punctuation",
        "Win*** big$$$ today### here.": "punctuation",
        'She said: "Go home."': None,
        "It costs $5. Order by writing to shop@example.com": None,
        "If a > b and b > c, then the first of the three numbers is the greatest one.": None,
        "这是一个句子。": None,
        f"{generate_text(1, 60)} Their privacy policy was long.": None,
        "  ": None,
    }
    body = generate_text(2, 80)
    rows = [
        (doc_id, f"{body}\n{line}") for doc_id, line in enumerate(violated_rule_by_line)
    ]
    count_columns = [f"n_{rule}_lines" for rule in LINE_RULES]
    result = apply_quality_rules(create_text_df(spark, rows)).select(
        "doc_id", "clean_text", "kept", *count_columns
    )
    expected = [
        (
            doc_id,
            body if violated_rule else text,
            True,
            *(int(rule == violated_rule) for rule in LINE_RULES),
        )
        for (doc_id, text), violated_rule in zip(rows, violated_rule_by_line.values())
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("limit, kept", [(0.3, False), (0.6, True)])
def test_rejects_document_exceeding_max_lost_share(spark, limit, kept):
    text = generate_text(3, 100) + "\n" + " | ".join(split_words(generate_text(4, 70)))
    result = apply_quality_rules(
        create_text_df(spark, [(1, text)]), QualityRules(max_lost_share=limit)
    )
    assert collect_rows(result.select("base_failed", "kept")) == [(False, kept)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_text_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir, by_sql):
    result = quality_verdicts(spark, data_dir).toArrow()
    expected = by_sql("quality_verdicts", data_dir)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    result = quality_verdicts(spark, data_dir).toArrow()
    expected = [
        (doc["doc_id"], *compute_expected_base_counts(doc["text"]))
        for doc in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(result.select(["doc_id", *BASE_COLUMNS]), expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    labelled_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and row["n_words"] > 49
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labelled_rows
    ) > 0.99 * len(labelled_rows)
