"""Small synthetic corpora and reference implementations shared across tests."""

import random
from itertools import cycle

from matchflow.llm.tables import SCHEMAS
from matchflow.sources.tables import create_small_dataframe

TEXT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, num_words):
    """Generate sentences of random words, with almost no overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )
    return " ".join(sentences)


#: Null, empty, blank, special-character and very long texts, plus null and duplicate IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "Été\xa0ÉTÉ   \x1c 😀😀 İstanbul \0 end"),
    (905, generate_text("long", 60_000)),
    (906, generate_text("twice", 70)),
    (906, generate_text("twice", 70)),
    (907, generate_text("one text", 60)),
    (907, generate_text("another text", 60)),
    (None, generate_text("unnamed", 60)),
    (None, None),
]


def create_text_df(spark, rows):
    return create_small_dataframe(spark, rows, TEXT_SCHEMA).repartition(3)


def documents(spark, rows):
    """Create a DataFrame with the documents schema from (doc_id, text, source) rows."""
    records = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    return create_small_dataframe(spark, records, SCHEMAS["documents"]).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output or intermediate columns."""
    for name in dict.fromkeys([*names, "key", "row", "count", "a.b"]):
        df = df.selectExpr("*", f"'extra' AS `{name}`")
    return df


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([1, 2, 3]))), {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped
