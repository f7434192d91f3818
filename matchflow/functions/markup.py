"""Extract elements from browser-serialised HTML.

Such markup has lowercase tags, closed elements and double-quoted attributes. A single regex
pass splits it into pieces at the target tags, skipping text that only looks like a tag. Depth
is then computed by counting those tags, so arbitrary nesting is supported.

Most table rows need no depth tracking. A *flat* row contains only closed cells, text and regular
inline tags, so every angle bracket in it belongs to a tag and it can be parsed as one piece.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.functions.arrays import index_range, let, slice_range

_ENTITIES = {"&nbsp;": "\N{NO-BREAK SPACE}", "&lt;": "<", "&gt;": ">", "&amp;": "&"}
# Elements whose content browsers serialise without escaping.
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "plaintext",
    "script",
    "style",
    "xmp",
)

# Unterminated constructs match to the end of the page, so no text is scanned twice. Repetition
# uses atomic groups, ``(?>x*)``, which Java matches much faster than the equivalent ``x*+``.
_TEXT = "(?>[^<]*)"
_TAG_END = r'(?>[^>"]*(?:>|(?:"[^"]*"?[^>"]*)*+>?))'
_TAG = rf"<[/!?]?[A-Za-z]{_TAG_END}"
_COMMENT = r"<!--(?:[^-]++|-(?!->))*+(?:-->)?"


def _tag_names_pattern(tags: Sequence[str]) -> str:
    """Build a regex for any of the tag names, with a first-letter lookahead to fail fast."""
    initials = "".join(sorted({tag[0] for tag in tags}))
    return rf"(?=[{initials}])(?:{'|'.join(tags)})(?=[\s>])"


def _raw_text_pattern(tags: Sequence[str], group: str) -> str:
    """Build a regex for a raw text element up to its closing tag; the last group is its content."""
    return rf"<(?<{group}>{_tag_names_pattern(tags)}){_TAG_END}((?:[^<]+|<(?!/\k<{group}>>))*+)"


@dataclass(frozen=True)
class Selector:
    """Selects HTML elements by tag name and, optionally, by class.

    ``having_class`` matches one of the element's classes; ``classed`` matches its entire class
    attribute.
    """

    tag: str
    having_class: str | None = None
    classed: str | None = None

    @property
    def pattern(self) -> str:
        """Regex for a matching element's opening tag, consuming only through the tag name."""
        start = rf"<{self.tag}(?=[\s>])"
        if self.having_class:
            classes = rf'[^"]*?(?<=["\s]){re.escape(self.having_class)}["\s]'
        elif self.classed:
            classes = f'{re.escape(self.classed)}"'
        else:
            return start
        other_attributes = r'(?:\s++(?!class=)[^\s=>]++(?:="[^"]*+")?+)*+'
        return rf'{start}(?={other_attributes}\s++class="{classes})'

    def opens(self, piece: Column) -> Column:
        """Return whether the piece of markup starts with a matching element's opening tag."""
        return piece.rlike(rf"\A{self.pattern}")


def _skip_to_tag_pattern(target: str, group: str) -> str:
    """Build a regex for all markup before the next target tag; it has two capture groups."""
    skipped = f"{_raw_text_pattern(_RAW_TEXT_TAGS, group)}|{_TAG}|{_COMMENT}|<"
    return f"{_TEXT}(?:(?!{target})(?:{skipped})[^<]*)*+"


def split_at_tags(markup: Column, tags: Sequence[str]) -> Column:
    """Split markup into pieces, each starting at an opening or closing tag named in ``tags``."""
    target = f"</?{_tag_names_pattern(tags)}"
    pattern = rf"\G{_skip_to_tag_pattern(target, 'before')}({target}{_TAG_END}{_skip_to_tag_pattern(target, 'after')})"
    return F.regexp_extract_all(markup, F.lit(pattern), 3)


def cut_flat_rows(markup: Column, section_tags: Sequence[str]) -> Column:
    """Split markup into flat rows and section tags.

    At the first non-flat row or cell outside a row, the remainder is returned as a single piece.
    """
    tags = ["td", "tr", *section_tags]
    end = r'(?>(?:>|(?>\s+[\w:-]+(?:="[^"<>]*")?)++>)[^<]*)'
    name = rf"(?!{_tag_names_pattern([*tags, *_RAW_TEXT_TAGS])})(?>[A-Za-z][\w:-]*)"
    inline = f"</?{name}{end}"
    row = f"<tr{end}(?:<td{end}(?:{inline})*+</td>{_TEXT}|{inline})*+</tr>"
    prefix = _skip_to_tag_pattern(f"</?{_tag_names_pattern(tags)}", "before")
    section = f"</?{_tag_names_pattern(section_tags)}{_TAG_END}"
    return F.regexp_extract_all(
        markup, F.lit(rf"\G{prefix}({row}|{section}|(?s:.+))"), 3
    )


def extract_flat_cells(row: Column, selector: Selector) -> Column:
    """Return the inner HTML of each cell in a flat row that matches ``selector``."""
    pattern = f"{selector.pattern}[^>]*>([^<]*(?:<(?!/{selector.tag}>)[^<]*)*+)"
    return F.regexp_extract_all(row, F.lit(pattern), 1)


def extract_flat_text(markup: Column) -> Column:
    """Return the text of a flat row or one of its cells, with the same result as :func:`text_of`."""
    return _decode_entities(F.regexp_replace(markup, "<[^>]*+>", ""))


def _decode_entities(text: Column) -> Column:
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def outline(pieces: Column) -> Column:
    """Return each element's ``depth`` and its ``start`` and ``end`` indices in ``pieces``.

    ``pieces`` must be bound by :func:`let`. If the tag at index p is the k-th opening tag, then
    p - k closing tags precede it. Sorted by depth, each opening tag is followed by its closing tag.
    """
    count = F.size(pieces)

    def locate_tags(closing: bool) -> Column:
        positions = F.filter(
            index_range(count), lambda pos: pieces[pos].startswith("</") == closing
        )
        return F.transform(
            positions,
            lambda pos, rank: F.struct(
                (pos - 2 * rank - 1 if closing else 2 * rank - pos).alias("depth"),
                pos.alias("at"),
                F.lit(closing).alias("closes"),
            ),
        )

    def pair_tags(sorted_tags: Column) -> Column:
        def build_element(tag: Column, i: Column) -> Column:
            next_tag = F.get(sorted_tags, i + 1)
            end = F.when(next_tag["depth"] == tag["depth"], next_tag["at"]).otherwise(
                count
            )
            bounds = tag["at"].alias("start"), end.alias("end")
            return F.when(
                ~tag["closes"], F.struct(tag["depth"].alias("depth"), *bounds)
            )

        return F.array_compact(F.transform(sorted_tags, build_element))

    return let(F.sort_array(F.concat(locate_tags(False), locate_tags(True))), pair_tags)


def text_of(pieces: Column, element: Column) -> Column:
    """Return an element's untrimmed text, with tags stripped and entities decoded.

    Returns null if ``element`` is null.
    """
    markup = F.array_join(slice_range(pieces, element["start"], element["end"]), "")
    code_pattern = _raw_text_pattern(("script", "style"), "code")
    return _decode_entities(
        F.regexp_replace(markup, f"{code_pattern}|{_TAG}|{_COMMENT}", "$2")
    )


def extract_element_text(
    markup: Column, selector: Selector, skip: int = 0, likely_before: str | None = None
) -> Column:
    """Return the text of the first matching element after skipping ``skip`` matches, or null.

    If the element closes before the substring ``likely_before``, the remaining markup is not parsed.
    """

    def extract_text(pieces: Column, must_close: bool) -> Column:
        starts = F.filter(
            index_range(F.size(pieces)), lambda i: selector.opens(pieces[i])
        )
        elements = outline(pieces)
        if must_close:
            elements = F.filter(
                elements, lambda candidate: candidate["end"] < F.size(pieces)
            )
        element = let(
            F.get(starts, skip),
            lambda start: F.get(
                F.filter(elements, lambda candidate: candidate["start"] == start), 0
            ),
        )
        return let(element, lambda matched: text_of(pieces, matched))

    def search(text: Column, must_close: bool = False) -> Column:
        return let(
            split_at_tags(text, [selector.tag]),
            lambda pieces: extract_text(pieces, must_close),
        )

    if likely_before is None:
        return search(markup)
    prefix = F.substring_index(markup, likely_before, 1)
    return F.coalesce(search(prefix, must_close=True), search(markup))
