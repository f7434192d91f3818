"""Tests that the flat-table fast path matches the tag-counting parser. All pages are synthetic."""

import random

from pyspark.sql import functions as F

from matchflow.functions.markup import Selector, extract_element_text
from matchflow.operators import extraction
from matchflow.operators.extraction import extract_matches
from matchflow.schemas import RESULT_PAGES
from matchflow.sources.tables import create_small_dataframe
from tests.awkward import START
from tests.helpers import assert_same_rows, collect_rows
from tests.pages import header, render_match_row, render_page, parse_pages, table

DATE_HEADER = header("10 Aug 2019")


def create_pages_df(spark, html_pages):
    rows = [
        (page_id, "north", "listing", START, html)
        for page_id, html in enumerate(html_pages)
    ]
    return create_small_dataframe(spark, rows, RESULT_PAGES)


def test_flat_tables_skip_tag_counting(spark, monkeypatch):
    original_outline = extraction.outline
    error_expr = F.raise_error("The tags were counted.").cast("array<string>")
    monkeypatch.setattr(
        extraction,
        "outline",
        lambda fragments: original_outline(F.concat(fragments, error_expr)),
    )
    rows = [
        render_match_row("No - Date"),
        DATE_HEADER,
        render_match_row("A&amp;B&nbsp; - <b>C</b>", odds=["1.5", ""]),
    ]
    pages = create_pages_df(
        spark,
        [
            render_page(table(*rows), table(render_match_row("D - E"))),
            render_page(table()),
            render_page(),
        ],
    )
    expected = parse_pages([row.asDict() for row in pages.collect()])
    assert len(expected) == 3
    assert_same_rows(extract_matches(pages), expected)


def test_malformed_pages_parse_identically_with_and_without_fast_path(
    spark, monkeypatch
):
    # Deliberately corrupt the pages by inserting markup fragments at random positions.
    fragments = "<td> </td> <tr> </tr> <table> </table> <tbody> </tbody> <!-- --> <script> </script>"
    fragments = [
        *fragments.split(),
        *'<>" ',
        "<br/>",
        '<a title="<td>">',
        DATE_HEADER,
        render_match_row("X - Y"),
    ]
    rng, html_pages = random.Random(5), []
    for _ in range(1_500):
        html = render_page(
            table(DATE_HEADER, render_match_row("A - B"), render_match_row("C - D")),
            table(render_match_row("E - F")),
        )
        for fragment in rng.choices(fragments, k=rng.randint(1, 3)):
            offset = rng.randrange(len(html))
            offset = rng.choice([offset, html.rindex("<", 0, offset + 1)])
            html = html[:offset] + fragment + html[offset:]
        html_pages.append(html)
    fast_path_rows = collect_rows(extract_matches(create_pages_df(spark, html_pages)))
    monkeypatch.setattr(extraction, "_is_flat", lambda _: F.lit(False))
    monkeypatch.setattr(
        extraction, "cut_flat_rows", lambda html, sections: F.array(html)
    )
    assert_same_rows(
        extract_matches(create_pages_df(spark, html_pages)), fast_path_rows
    )


def test_extracts_full_element_text_regardless_of_position(spark):
    expected_by_html = {
        "<b>early</b><table></table>": "early",
        "<table></table><b>late</b>": "late",
        "<b>around <table></table>it</b>": "around it",
        "<b>never<table></table> closed": "never closed",
        "<!-- <b>no</b><table> --><b>yes</b>": "yes",
        "<table></table>": None,
    }
    pages = create_small_dataframe(spark, zip(expected_by_html), "html string")
    text = extract_element_text(F.col("html"), Selector("b"), likely_before="<table")
    assert dict(collect_rows(pages.select("html", text))) == expected_by_html
