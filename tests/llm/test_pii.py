"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

from matchflow.llm.pii import detect_pii
from matchflow.llm.queries import personal_data
from matchflow.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


BASE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(result, bootstrapped):
    return [
        (
            doc_id,
            [
                tuple(s.values())
                for s in spans
                if (s["kind"] == "identifier") == bootstrapped
            ],
        )
        for doc_id, spans in collect_rows(result.spans)
    ]


def collect_detected_identifiers(result, lines):
    return {
        lines[doc_id][start:end]
        for doc_id, spans in collect_spans(result, True)
        for _, start, end in spans
    }


def test_base_spans_match_reference_regexes(spark, as_if_large):
    rng = random.Random(4)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "0000000000007",
    ]
    fragments += [
        "10.0.0.1",
        "4111 1111-1111 1111",
        "+44 (20) 7946.0958",
        "é",
        "😀",
        "\n",
        "x",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(800)
    ] + EDGE_CASE_ROWS
    rows += [(None, "a@b.c_d@e.f"), (950, "1.2.3.4.5.6.7.8"), (950, "1.2.3.4.5.6.7.8")]
    result = detect_pii(
        with_conflicting_columns(
            create_text_df(spark, rows), "spans", "value", "mentions"
        )
    )
    assert_same_rows(
        collect_spans(result, False),
        [(doc_id, find_expected_base_spans(text)) for doc_id, text in rows],
    )


def test_pathological_inputs_do_not_overflow_or_hang(spark):
    long_runs = [
        "7" * 300_000,
        "x" * 300_000 + " @",
        "1 " * 100_000,
        "+1" + "(" * 100_000,
    ]
    lines = [*long_runs, "a@b" + ".c" * 100_000, "é 10.0.0.1 " * 20_000]
    spans_by_doc = dict(
        collect_spans(detect_pii(create_text_df(spark, list(enumerate(lines)))), False)
    )
    ip_spans = [("ip", 11 * i + 2, 11 * i + 10) for i in range(20_000)]
    assert spans_by_doc == {
        0: [],
        1: [],
        2: [],
        3: [],
        4: [("email", 0, 200_003)],
        5: ip_spans,
    }


def test_each_bootstrap_iteration_learns_new_context_patterns(spark):
    local_numbers = [f"555-01{i:02d}" for i in range(12)]
    lines = [f"Please ring +1 202 555 {i:04d} soon." for i in range(150)]
    lines += [f"Please ring {number} soon." for number in local_numbers]
    lines += [f"Pager {number}" for number in [*local_numbers, "(202) 555 0199"]]
    lines += [f"Invoice 2020-{i:04d} is due." for i in range(30)] + [
        "Invoice 10.0.0.1 is due."
    ]
    corpus = create_text_df(spark, list(enumerate(lines)))
    assert collect_detected_identifiers(detect_pii(corpus, iterations=1), lines) == set(
        local_numbers
    )
    result = detect_pii(corpus, min_confidence=0.75)
    assert collect_detected_identifiers(result, lines) == {
        *local_numbers,
        "(202) 555 0199",
    }
    learned_patterns = {pattern for pattern, _, _ in collect_rows(result.patterns)}
    assert learned_patterns == {"ring _", "please ring _", "ring _ soon", "pager _"}


def test_learns_patterns_from_custom_seeds_but_not_duplicate_values(spark):
    lines = [f"Patient no. AB-{i:05d}" for i in range(12)]
    lines += ["Server 10.0.0.1"] * 50 + ["Server XY-12345"]
    seeds = create_small_dataframe(
        spark, [*((f"AB-{i:05d}",) for i in range(11)), (None,)], "value string"
    )
    result = detect_pii(create_text_df(spark, list(enumerate(lines))), seeds)
    assert collect_detected_identifiers(result, lines) == {
        f"AB-{i:05d}" for i in range(12)
    }


def test_min_lift_rejects_stop_words_but_keeps_frequent_cues(spark, as_if_large):
    rng = random.Random(5)
    lines = [
        " of ".join(generate_text(i, 60).split()) + " mobile" * (i % 2)
        for i in range(600)
    ]
    for cue, area_code in (("of", 202), ("mobile", 303)):
        numbers = [f"+1 {area_code} 555 {i:04d}" for i in range(30)] + [
            f"{area_code}-0199"
        ]
        lines += [
            f"{generate_text(rng.random(), 5)} {cue} {number}" for number in numbers
        ]
    corpus = create_text_df(spark, list(enumerate(lines)))
    result = detect_pii(corpus, iterations=1)
    assert collect_detected_identifiers(result, lines) == {"303-0199"}
    assert collect_rows(result.patterns.select("pattern")) == [("mobile _",)]
    without_lift_filter = detect_pii(corpus, iterations=1, min_lift=0)
    assert collect_detected_identifiers(without_lift_filter, lines) == {
        "202-0199",
        "303-0199",
    }


def test_empty_corpus_returns_no_rows(spark):
    result = detect_pii(create_text_df(spark, []))
    assert (
        result.spans.isEmpty() and result.patterns.isEmpty() and result.values.isEmpty()
    )


def test_personal_data_counts_and_lists_base_spans(spark, data_dir):
    result = {row[0]: row[1:] for row in collect_rows(personal_data(spark, data_dir))}
    for row in read_table_rows(data_dir, "documents"):
        *counts, digest, actual_csv = result.pop(row["doc_id"])
        spans = find_expected_base_spans(row["text"])
        expected_csv = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in BASE_PII_PATTERNS
        ]
        assert digest == hashlib.sha256(
            expected_csv.encode()
        ).hexdigest() and actual_csv.startswith(expected_csv)
        assert not actual_csv or re.search("[0-9@]", row["text"])
    assert not result
