"""Extract raw match rows from stored results pages, parsing each page independently in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.arrays import index_range, let, split_before
from matchflow.functions.markup import (
    Selector,
    split_at_tags,
    cut_flat_rows,
    extract_element_text,
    extract_flat_cells,
    extract_flat_text,
    outline,
    text_of,
)
from matchflow.functions.text import drop_last_chars, remove_no_break_spaces
from matchflow.operators.keys import get_latest_per_key
from matchflow.operators.partitioning import repartition_if_small
from matchflow.schemas import (
    COLLECTED_MATCHES,
    FETCH_ORDER,
    FETCHED_MATCHES,
    LISTING_KEY,
    ODDS,
)

# Selectors for results page elements, based on the CSS classes used in the listings.
_ACTIVE_MENU_ITEM = Selector("span", having_class="active")
_ACTIVE_PAGE = Selector("span", having_class="active-page")
_ROW_SELECTORS = {
    "header": Selector("tr", classed="center nob-border"),
    "match": Selector("tr", having_class="deactivate"),
}
_CELL_SELECTORS = {
    "odds": Selector("td", having_class="odds-nowrp"),
    "name": Selector("td", classed="name table-participant"),
    "score": Selector("td", classed="center bold table-odds table-score"),
}
_SECTION_TAGS = ("table", "thead", "tbody", "tfoot")
# A date header ends with the odds column captions, which total six characters.
_CAPTION_LENGTH = 6


def _flatten_tables(pieces: Column) -> Column:
    """Flatten a page's nested tables into an array of sections, rows and selected cells.

    Sections and cells are assigned the nesting level of their rows. Sorting by that level puts
    each section directly before its own rows, and each row directly before its own cells.
    """

    def classify(element: Column) -> Column:
        opening_tag = pieces[element["start"]]

        def get_kind(selectors: dict[str, Selector]) -> Column:
            return F.coalesce(
                *(F.when(s.opens(opening_tag), kind) for kind, s in selectors.items())
            )

        def build_node(depth_offset: int, kind: Column) -> Column:
            bounds = (element[name].alias(name) for name in ("start", "end"))
            return F.struct(
                (element["depth"] + depth_offset).alias("level"),
                *bounds,
                kind.alias("kind"),
            )

        return (
            F.when(
                opening_tag.startswith("<td"), build_node(-1, get_kind(_CELL_SELECTORS))
            )
            .when(
                opening_tag.startswith("<tr"),
                build_node(0, F.nvl(get_kind(_ROW_SELECTORS), F.lit("row"))),
            )
            .otherwise(build_node(1, F.lit("section")))
        )

    nodes = F.transform(outline(pieces), classify)
    return F.sort_array(F.filter(nodes, lambda node: node["kind"].isNotNull()))


def _parse_nested_matches(pieces: Column) -> Column:
    """Parse match rows in page order, taking each date from the preceding header in its section."""

    def parse_row(row: Column, date: Column) -> Column:
        def get_cell_text(kind: str, index: int = 0) -> Column:
            cell = F.get(F.filter(row, lambda node: node["kind"] == kind), index)
            return let(cell, lambda node: text_of(pieces, node))

        return F.struct(
            row[0]["start"].alias("start"),
            date.alias("match_date"),
            remove_no_break_spaces(get_cell_text("name")).alias("match_name"),
            get_cell_text("score").alias("result"),
            *(
                get_cell_text("odds", index).alias(odd)
                for index, odd in enumerate(ODDS)
            ),
        )

    def parse_date_group(rows: Column) -> Column:
        match_rows = F.filter(rows, lambda row: row[0]["kind"] == "match")
        header = F.when(rows[0][0]["kind"] == "header", text_of(pieces, rows[0][0]))
        match_date = let(header, lambda text: drop_last_chars(text, _CAPTION_LENGTH))
        return let(
            match_date,
            lambda date: F.transform(match_rows, lambda row: parse_row(row, date)),
        )

    rows = split_before(
        _flatten_tables(pieces), lambda node: ~node["kind"].isin(*_CELL_SELECTORS)
    )
    date_groups = split_before(
        rows, lambda row: row[0]["kind"].isin("section", "header")
    )
    return F.sort_array(F.flatten(F.transform(date_groups, parse_date_group)))


def _is_flat(pieces: Column) -> Column:
    """Check that every row is flat and follows another row or its section's opening tag."""

    def is_orphan_row(index: Column) -> Column:
        previous = F.nvl(F.get(pieces, index - 1), F.lit("</"))
        return previous.startswith("</") & pieces[index].startswith("<tr")

    has_unparsed_tail = F.nvl(F.get(pieces, F.size(pieces) - 1), F.lit("")).rlike(
        r"\A</?t[dr]"
    )
    return ~has_unparsed_tail & ~F.exists(index_range(F.size(pieces)), is_orphan_row)


def _parse_flat_matches(pieces: Column) -> Column:
    """Parse a page whose rows are already in order; output matches :func:`_parse_nested_matches`."""

    def parse_row(row: Column, index: Column, date: Column) -> Column:
        name, score = (
            F.get(extract_flat_cells(row, _CELL_SELECTORS[kind]), 0)
            for kind in ("name", "score")
        )
        return let(
            extract_flat_cells(row, _CELL_SELECTORS["odds"]),
            lambda odds: F.struct(
                index.alias("start"),
                date.alias("match_date"),
                remove_no_break_spaces(extract_flat_text(name)).alias("match_name"),
                extract_flat_text(score).alias("result"),
                *(
                    extract_flat_text(F.get(odds, i)).alias(odd)
                    for i, odd in enumerate(ODDS)
                ),
            ),
        )

    def parse_date_group(indices: Column) -> Column:
        match_indices = F.filter(
            indices, lambda i: _ROW_SELECTORS["match"].opens(pieces[i])
        )
        header = F.when(
            pieces[indices[0]].startswith("<tr"), extract_flat_text(pieces[indices[0]])
        )
        match_date = let(header, lambda text: drop_last_chars(text, _CAPTION_LENGTH))
        return let(
            match_date,
            lambda date: F.transform(
                match_indices, lambda i: parse_row(pieces[i], i, date)
            ),
        )

    def starts_date_group(index: Column) -> Column:
        return ~pieces[index].startswith("<tr") | _ROW_SELECTORS["header"].opens(
            pieces[index]
        )

    return F.flatten(
        F.transform(
            split_before(index_range(F.size(pieces)), starts_date_group),
            parse_date_group,
        )
    )


def _parse_page_matches(html: Column) -> Column:
    """Parse a page's matches. Only nested or irregular tables need depth tracking and sorting."""

    def parse_matches(pieces: Column) -> Column:
        tokens = F.transform(
            pieces, lambda piece: split_at_tags(piece, ("td", "tr", *_SECTION_TAGS))
        )
        nested_matches = let(F.flatten(tokens), _parse_nested_matches)
        return F.when(_is_flat(pieces), _parse_flat_matches(pieces)).otherwise(
            nested_matches
        )

    return let(cut_flat_rows(html, _SECTION_TAGS), parse_matches)


def extract_matches_with_fetch_time(pages: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_matches` with their fetch timestamps."""
    html = F.col("html")
    page_cols = ("page_id", "league", "fetched_at")
    season = extract_element_text(
        html, _ACTIVE_MENU_ITEM, skip=1, likely_before="<table"
    )
    matches = _parse_page_matches(html)
    return (
        repartition_if_small(pages.filter("html IS NOT NULL"))
        .select(*page_cols, html, season.alias("season"))
        .select(*page_cols, "season", F.posexplode(matches).alias("place", "row"))
        .selectExpr(*page_cols, "season", "place + 1 AS row_no", "row.*")
        .select(*FETCHED_MATCHES.names)
    )


def extract_matches(pages: DataFrame) -> DataFrame:
    """Extract one row of raw text per match on each page. Missing elements become null."""
    return extract_matches_with_fetch_time(pages).select(*COLLECTED_MATCHES.names)


def match_versions(pages: DataFrame) -> DataFrame:
    """Return all fetched versions of each match, dropping rows with a null key column."""
    return extract_matches_with_fetch_time(pages).dropna(subset=list(LISTING_KEY))


def current_matches(pages: DataFrame) -> DataFrame:
    """Deduplicate to one raw row per match, keeping the most recently fetched version."""
    return get_latest_per_key(match_versions(pages), LISTING_KEY, FETCH_ORDER)


def audit_crawl(pages: DataFrame) -> DataFrame:
    """Count failed fetches, repeated fetches and missing pages per listing."""
    page_label = extract_element_text(F.col("html"), _ACTIVE_PAGE)
    page_no = F.regexp_extract(page_label, r"\A(?!0+\z)(\d{1,9})\z", 1).try_cast("int")
    per_page = (
        repartition_if_small(pages)
        .groupBy("league", "url", page_no.alias("page_no"))
        .count()
    )
    listings = per_page.groupBy("league", "url").agg(
        F.expr("sum(count) AS fetches"),
        F.expr("sum(if(page_no IS NULL, count, 0)) AS failed_fetches"),
        F.expr("count(page_no) AS pages_seen"),
        F.expr("max(page_no) AS last_page"),
    )
    return listings.selectExpr(
        "*",
        "coalesce(last_page, 0) - pages_seen AS missing_pages",
        "fetches - failed_fetches - pages_seen AS repeat_fetches",
    )
