"""HTML builders for a fake statistics site, and a naive reference crawler used to verify the jobs."""

import re
from html import escape
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder
from matchform.sources.schemas import HEADERS

LABEL_COLUMNS = ("comp", "round_label", "day_name", "venue", "opponent")

# Deliberately malformed: small pages that would exhaust memory if every span were expanded or every table's text extracted.
_TABLE_PREFIX_HTML = (
    "<table>Scores &amp; Fixtures<tr><th>Comp<th>Round<th>Day<th>Venue<th>Opponent"
)
MALFORMED_PAGES = {
    "huge span": f"{_TABLE_PREFIX_HTML}<tr><td colspan={'9' * 5000} rowspan=65534>x"
    + "<tr>" * 2000,
    "unclosed tables": "<table><tr><td>Scores &amp; Fixtures, and Shooting" * 8000,
}


def table_html(spec, rows, columns=None):
    columns = columns or spec.columns
    group_header = f'<tr><th colspan="{len(columns)}">For</th></tr>' * (
        spec.header_rows - 1
    )
    header = "".join(f"<th>{HEADERS[name][0]}</th>" for name in columns)
    cells = [
        ["" if row.get(name) is None else escape(str(row[name])) for name in columns]
        for row in rows
    ]
    body = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in cells)
    return f"<table><caption>{escape(spec.title)}</caption><thead>{group_header}<tr>{header}</tr></thead>{body}</table>"


def standings_html(team_paths, previous_path=None):
    rows = "".join(
        f'<tr><td><a href="{path}">Team</a></td></tr>' for path in team_paths
    )
    link = (
        f'<a class="button prev" href="{previous_path}">Earlier</a>'
        if previous_path
        else ""
    )
    return f'{link}<table class="sortable stats_table">{rows}</table>'


def team_path(team, season):
    return f"/squads/{season}/{team.replace(' ', '-')}-Stats"


def shooting_path(team, season):
    return f"/{season}/all_comps/shooting/{team.replace(' ', '-')}"


class _TreeParser(HTMLParser):
    """Builds an element tree from well-nested markup."""

    def __init__(self, html):
        super().__init__()
        self.builder = TreeBuilder()
        self.builder.start("page", {})
        self.feed(html)
        self.root = self.builder.end("page")

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "meta"):
            self.builder.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def parse_visible_tables(html):
    """Yield each visible table's text, header row count and cells keyed by (row, column)."""
    root = _TreeParser(html).root
    for element in list(root.iter()):
        if element.tag in ("script", "style") or "display:none" in element.get(
            "style", ""
        ).replace(" ", ""):
            element.tag, element.text, element[:] = "hidden", None, []
    for table in root.iter("table"):
        header_rows = table.findall("thead/tr")
        rows = (
            header_rows
            + table.findall("tbody/tr")
            + table.findall("tr")
            + table.findall("tfoot/tr")
        )
        n_header = len(header_rows) or next(
            (n for n, row in enumerate(rows) if row.find("td") is not None), len(rows)
        )
        cells = {}
        for row_no, row in enumerate(rows):
            for cell in (cell for cell in row if cell.tag in ("td", "th")):
                start_col = next(
                    column for column in range(1000) if (row_no, column) not in cells
                )
                for row_offset in range(
                    min(int(cell.get("rowspan", 1)), len(rows) - row_no)
                ):
                    for col_offset in range(int(cell.get("colspan", 1))):
                        cells[row_no + row_offset, start_col + col_offset] = (
                            " ".join("".join(cell.itertext()).split()) or None
                        )
        yield "".join(table.itertext()), n_header, cells


def _parse_value(text, data_type):
    if text is None or data_type == "string":
        return text
    pattern, convert = (
        (r"[+-]?[0-9]+", int)
        if data_type == "int"
        else (r"[+-]?[0-9]*\.?[0-9]+", float)
    )
    return (
        convert(text.replace(",", ""))
        if re.fullmatch(pattern, text.replace(",", ""))
        else None
    )


def parse_typed_rows(html, spec):
    """Return typed rows from the first table matching ``spec``, or None if it is missing or has invalid headers."""
    _, n_header, cells = next(
        (table for table in parse_visible_tables(html) if spec.title in table[0]),
        ("", 0, {}),
    )
    columns = {
        text: column
        for (row, column), text in sorted(cells.items(), reverse=True)
        if row == n_header - 1
    }
    if n_header != spec.header_rows or any(
        HEADERS[name][0] not in columns for name in LABEL_COLUMNS
    ):
        return None

    def parse_cell(row_no, name):
        return _parse_value(
            cells.get((row_no, columns.get(HEADERS[name][0]))), HEADERS[name][1]
        )

    row_numbers = sorted({row_no for row_no, _ in cells if row_no >= n_header})
    return [
        {"row_no": row_no, **{name: parse_cell(row_no, name) for name in spec.columns}}
        for row_no in row_numbers
    ]


def extract_hrefs(html):
    return [anchor.get("href") for anchor in _TreeParser(html).root.iter("a")]


def get_latest_pages(fetches):
    sorted_fetches = sorted(
        fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    return {
        row["url"]: row["html"] for row in sorted_fetches if row["html"] is not None
    }


def _find_first_by_class(root, tag, class_name):
    return next(
        (
            element
            for element in root.iter(tag)
            if class_name in element.get("class", "").split()
        ),
        None,
    )


def parse_team_name(url):
    return re.sub("-", " ", re.sub("-Stats", "", url.rpartition("/")[2]))
