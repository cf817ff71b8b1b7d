"""Extraction of daily rows from a stored diary page.

A page is parsed into a small element tree (start tags open an element, an
end tag closes the most recent open element of its name, void elements never
open), and the diary table is read from that tree. Plain markup is tokenized
by one regular-expression pass; a page with comments, declarations, raw-text
elements or stray angle brackets goes to the standard library's
``html.parser``, which builds the same tree. A diary table of plain rows and cells
needs no tree: its cells are matched where they stand. This runs inside Spark
tasks, one page at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

from ..functions.vocab import CLOUD_ICONS, NO_DATA, UNKNOWN

VOID_TAGS = frozenset({
    "area", "base", "basefont", "bgsound", "br", "col", "embed", "frame", "hr", "img", "input",
    "keygen", "link", "menuitem", "meta", "param", "source", "spacer", "track", "wbr",
})

# Attributes that mark the diary table.
DIARY_TABLE_ATTRS = {"align": "center", "valign": "top", "border": "0"}
HEADER_ROWS = 2
MIN_CELLS = 11


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self, tag: str):
        """Descendant elements named ``tag``, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]

    def _element(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_standard(html: str) -> Element:
    """Element tree built by the standard library's ``html.parser``."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


_DOCTYPE = re.compile(r"\A\s*<!doctype[^>]*>", re.I)
_TOKEN = re.compile(
    r"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\s+[a-zA-Z_:][-a-zA-Z0-9_:.]*"
    r"(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'=<>`]+))?)*)\s*(/?)>|([^<]+)|(<)")
_ATTR = re.compile(r"([a-zA-Z_:][-a-zA-Z0-9_:.]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'=<>`]+)))?")
# Constructs the fast path leaves to html.parser: comments and declarations,
# raw-text elements, a title or text area whose text holds markup, and an
# angle bracket inside a tag.
_SPECIAL = re.compile(r"<!|<\?|<script|<style|<(title|textarea)[^>]*>[^<]*<(?!/\1)|</?[a-zA-Z][^>]*<", re.I)


def parse_fast(html: str) -> Element | None:
    """The same element tree from one regular-expression pass over plain
    markup; None when the page holds anything else (comments, scripts,
    declarations, stray angle brackets), which then goes to ``parse_standard``."""
    body = _DOCTYPE.sub("", html, count=1)
    if _SPECIAL.search(body):
        return None
    root = Element("[document]", {})
    stack = [root]
    for m in _TOKEN.finditer(body):
        close, tag, attrs, selfclose, text, stray = m.groups()
        if stray is not None:
            return None
        if text is not None:
            stack[-1].children.append(unescape(text) if "&" in text else text)
            continue
        tag = tag.lower()
        if close:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        values = {}
        for a in _ATTR.finditer(attrs):
            raw = a.group(2) if a.group(2) is not None else a.group(3) if a.group(3) is not None else a.group(4)
            values[a.group(1).lower()] = "" if raw is None else (unescape(raw) if "&" in raw else raw)
        node = Element(tag, values)
        stack[-1].children.append(node)
        if not selfclose and tag not in VOID_TAGS:
            stack.append(node)
    return root


def parse(html: str) -> Element:
    """Element tree of a page: start tags open an element, an end tag closes
    the most recent open element of its name, void elements never open."""
    root = parse_fast(html)
    return root if root is not None else parse_standard(html)


def has_class(node: Element, name: str) -> bool:
    value = node.attrs.get("class")
    return value is not None and (value == name or name in value.split())


def cloudiness(cell: Element) -> str:
    """RAW cloud label from the first screen icon image in a cell."""
    for img in cell.iter("img"):
        if has_class(img, "screen_icon"):
            src = img.attrs.get("src")
            if src is None:
                return NO_DATA
            return CLOUD_ICONS.get(src.split("/")[-1], UNKNOWN)
    return NO_DATA


def diary_table(root: Element) -> Element | None:
    for table in root.iter("table"):
        if all(table.attrs.get(k) == v for k, v in DIARY_TABLE_ATTRS.items()):
            return table
    return None


_ATTRS = (r"(?:\s+[a-zA-Z_:][-a-zA-Z0-9_:.]*+(?:\s*=\s*(?:\"[^\"<>]*+\"|'[^'<>]*+'|[^\s\"'=<>`]++))?+)*+\s*+")
# What may stand before the table: text and whole tags, but no comment and no element whose text holds markup.
_BEFORE = re.compile(r"\s*+(?:<!doctype[^>]*+>)?+(?:[^<]++|<title>[^<]*+</title>|"
                     r"</?+(?!(?:script|style|title|textarea|iframe|noembed|noframes|noscript|plaintext|xmp)\b)"
                     rf"[a-z][a-z0-9]*+{_ATTRS}/?+>)*+", re.I)
_TABLE_TAG = re.compile(r"<table\b[^<>]*+>", re.I)
_INSIDE = rf"(?:[^<]++|<(?:br|img)\b{_ATTRS}/?+>|<span{_ATTRS}>[^<]*+</span>)*+"
_ROW = re.compile(rf"\s*+<tr{_ATTRS}>((?:\s*+<td{_ATTRS}>{_INSIDE}</td>|\s*+<th{_ATTRS}>[^<]*+</th>)*+)\s*+</tr>")
_CELL = re.compile(rf"<td{_ATTRS}>({_INSIDE})</td>")
# A row of just the cells that are needed, found and taken apart in one search.
_DAY_ROW = re.compile(rf"\s*+<tr{_ATTRS}>" + rf"\s*+<td{_ATTRS}>({_INSIDE})</td>" * MIN_CELLS + r"\s*+</tr>")
_END = re.compile(r"\s*+</table>")
_TAG = re.compile(r"<[^>]*+>")


@lru_cache(maxsize=4096)
def _cell_text(inside: str) -> str:
    parts = _TAG.split(inside) if "<" in inside else [inside]
    return "".join(map(unescape, parts) if "&" in inside else parts).strip()


@lru_cache(maxsize=4096)
def _last_line(inside: str) -> str:
    return _cell_text(inside).split("\n")[-1]


@lru_cache(maxsize=4096)
def _cell_cloudiness(inside: str) -> str:
    return cloudiness(parse(inside))


def plain_cells(html: str) -> list[Sequence[str]] | None:
    """The markup inside each cell of the diary table, row by row; None when
    the page has no such table or one that only the element tree can tell."""
    for tag in _TABLE_TAG.finditer(html):
        table = parse(tag[0]).children[0]
        if isinstance(table, Element) and all(table.attrs.get(k) == v for k, v in DIARY_TABLE_ATTRS.items()):
            break
    else:
        return None
    if not _BEFORE.fullmatch(html, 0, tag.start()):
        return None
    rows, at = [], tag.end()
    while row := _DAY_ROW.match(html, at) or _ROW.match(html, at):
        rows.append(row.groups() if row.re is _DAY_ROW else _CELL.findall(row[1]))
        at = row.end()
    return rows if _END.match(html, at) else None


def extract_rows(html: str, year: int, month: int) -> tuple[bool, list[tuple]]:
    """(has diary table, RAW rows) of one page.

    A RAW row is (obs_date, temp_day, pressure_day, cloud_day, wind_day,
    temp_evening, pressure_evening, cloud_evening, wind_evening); rows with
    fewer than 11 cells are skipped, and wind keeps the last line of its cell.
    """
    plain = plain_cells(html)
    if plain is None:
        return tree_rows(html, year, month)
    rows, first = [], f"{year}-{month:02d}-"
    for cells in plain[HEADER_ROWS:]:
        if len(cells) >= MIN_CELLS:
            rows.append((first + _cell_text(cells[0]), _cell_text(cells[1]), _cell_text(cells[2]), _cell_cloudiness(cells[3]),
                         _last_line(cells[5]), _cell_text(cells[6]), _cell_text(cells[7]), _cell_cloudiness(cells[8]),
                         _last_line(cells[10])))
    return True, rows


def tree_rows(html: str, year: int, month: int) -> tuple[bool, list[tuple]]:
    """``extract_rows`` by way of the element tree, for any markup."""
    table = diary_table(parse(html))
    if table is None:
        return False, []
    rows = []
    for tr in list(table.iter("tr"))[HEADER_ROWS:]:
        cells = list(tr.iter("td"))
        if len(cells) < MIN_CELLS:
            continue
        text = [c.text().strip() for c in cells]
        rows.append((
            f"{year}-{month:02d}-{text[0]}",
            text[1], text[2], cloudiness(cells[3]), text[5].split("\n")[-1],
            text[6], text[7], cloudiness(cells[8]), text[10].split("\n")[-1],
        ))
    return True, rows
