"""Synthetic results pages and a slow, DOM-based reference parser."""

from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "link", "input", "hr"}


def header(date):
    column_headers = "<th>1</th><th>X</th><th>2</th><th>Bks</th>"
    return f'<tr class="center nob-border"><th><span>{date}</span></th>{column_headers}</tr>'


def render_match_row(
    name, result="1:0", odds=("2.00", "3.00", "4.00"), classes="odd deactivate"
):
    cells = "".join(
        f'<td class="won odds-nowrp"><a href="#">{odd}</a></td>' for odd in odds
    )
    return (
        f'<tr class="{classes}"><td class="name table-participant">{name}</td>'
        f'<td class="center bold table-odds table-score">{result}</td>{cells}</tr>'
    )


def table(*rows):
    return f"<table><tbody>{''.join(rows)}</tbody></table>"


def render_page(*content, season="2019/2020", page_number="1"):
    menus = (
        f'<span class="active">RESULTS</span><span class="tab active">{season}</span>'
    )
    pager = f'<span class="active-page">{page_number}</span>'
    return f"<html><body>{pager}{menus}{''.join(content)}</body></html>"


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.classes = dict(attributes).get("class") or ""

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def find(self, tag, css_class):
        """Yield descendants with the given tag and CSS class.

        If `css_class` contains a space, it must match the whole class attribute.
        Searches for cells do not descend into nested rows.
        """
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and css_class in [
                    child.classes,
                    *child.classes.split(),
                ]:
                    yield child
                if (tag, child.tag) != ("td", "tr"):
                    yield from child.find(tag, css_class)

    def text_of(self, tag, css_class, index=0):
        elements = list(self.find(tag, css_class))
        return elements[index].text if index < len(elements) else None


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element(None, [], None)
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_TAGS:
            self.open = Element(tag, attrs, self.open)
            self.open.parent.children.append(self.open)

    def handle_endtag(self, tag):
        self.open = self.open.parent

    def handle_data(self, data):
        self.open.children.append(data)


def parse_page(page_id, league, html):
    root = TreeBuilder(html).root
    season = root.text_of("span", "active", 1)
    for row_no, row in enumerate(root.find("tr", "deactivate"), 1):
        previous_siblings = row.parent.children[: row.parent.children.index(row)]
        headers = [
            node
            for node in previous_siblings
            if getattr(node, "classes", "") == "center nob-border"
        ]
        name = row.text_of("td", "name table-participant")
        yield (
            page_id,
            row_no,
            league,
            season,
            headers[-1].text[:-6] if headers else None,
            name and name.replace("\xa0", ""),
            row.text_of("td", "center bold table-odds table-score"),
            *(row.text_of("td", "odds-nowrp", index) for index in range(3)),
        )


def parse_pages(pages):
    return [
        row
        for page in pages
        for row in parse_page(page["page_id"], page["league"], page["html"])
    ]


def get_latest_match_rows(pages):
    """Return the league, seven text fields and page ID for the latest version of each match."""
    sorted_rows = parse_pages(
        sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    )
    latest_by_key = {
        row[2:6]: (*row[2:], row[0]) for row in sorted_rows if None not in row[2:6]
    }
    return list(latest_by_key.values())
