"""Web pages as text, laid out the way a browser shows them.

A tree is built from the tags, with the end tags that HTML lets authors leave
out.  Elements that a browser hides are dropped.  The rest is rendered with
blank lines between paragraphs, markers before list items and table cells
padded to columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator
from html import unescape

from pyspark.sql import Column
from pyspark.sql.types import StringType

from staylens.llm.texts import per_text

_TAG_START = re.compile(r"<(?=[a-zA-Z/!?])")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL
)
# A tag with a quote that is never closed ends at the first bracket.
_BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_BROKEN_TAGS = 100  # after so many, closed quotes are no longer looked for
_ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_HIDDEN = frozenset("head title script style template noscript iframe datalist dialog object audio video svg canvas".split())
# Elements that stand on lines of their own; those in _SPACED also have a blank line around them.
_BLOCKS = frozenset(
    """address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table ul tr caption""".split()
)
_SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# Lists and tables are laid out this deep within each other; deeper ones have
# their items and cells on plain lines.  Longer cells do not widen a column.
_LEVELS = 20
_WIDEST = 80
_MOST_COLUMNS = 20  # that one cell can span
_CELLS = ("td", "th")
_ROW_GROUPS = ("thead", "tbody", "tfoot")
# Elements that can stand in a head, and those that can stand in a table outside its cells.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_IN_TABLE = frozenset(("caption", "colgroup", "col", "tr", "script", "style", "template", *_CELLS, *_ROW_GROUPS))
_OUTSIDE_CELLS = frozenset(("table", "colgroup", "tr", *_ROW_GROUPS))
# A start tag ends these open elements, up to the nearest one of the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, {"html"}),
    **{
        part: ({*_ROW_GROUPS, "tr", "td", "th", "caption", "colgroup"}, {"table"})
        for part in (*_ROW_GROUPS, "caption", "colgroup")
    },
}
_ENDS_PARAGRAPH = (_BLOCKS - {"body", "html", "tr", "caption"}) | {"menu"}


class Node:
    """An element; children are nodes and strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def hidden(self) -> bool:
        if self.tag in _HIDDEN:
            return True
        if not self.attributes:
            return False
        style = self.attribute("style")
        return self.attribute("hidden") is not None or bool(style and _HIDDEN_STYLE.search(style))


class _Open:
    """The open elements, outermost first, and how many there are of each tag."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.count = [root], Counter()

    @property
    def last(self) -> Node:
        return self.nodes[-1]

    def push(self, node: Node) -> None:
        self.nodes.append(node)
        self.count[node.tag] += 1

    def cut(self, size: int) -> None:
        """End all but the outermost ``size`` elements."""
        while len(self.nodes) > size:
            self.count[self.nodes.pop().tag] -= 1

    def innermost(self, tags) -> int:
        """Where the innermost of ``tags`` stands, or 0."""
        if not any(self.count[tag] for tag in tags):
            return 0
        return next(i for i in range(len(self.nodes) - 1, -1, -1) if i == 0 or self.nodes[i].tag in tags)

    def close(self, tags: set[str], within: set[str]) -> None:
        """End the elements in ``tags`` that are inside the innermost of ``within``."""
        while (at := self.innermost(tags)) and at > self.innermost(within):
            self.cut(at)

    def place(self, child: Node | str) -> None:
        """Add a child to the open element, or before the table if it cannot stand there."""
        fits = not child.strip() if isinstance(child, str) else child.tag in _IN_TABLE
        if self.last.tag in _OUTSIDE_CELLS and not fits and (table := self.innermost(("table",))):
            # An open table is the last child of its parent.
            self.nodes[table - 1].children.insert(-1, child)
        else:
            self.last.children.append(child)

    def back_to_table(self) -> None:
        """End what was placed before a table when the table goes on."""
        at = self.innermost(("table", "tr", "caption", *_ROW_GROUPS, *_CELLS))
        if at and self.nodes[at].tag in ("table", "tr", *_ROW_GROUPS):
            self.cut(at + 1)


def _tags(html: str) -> Iterator[re.Match]:
    """Tags and comments in order; what is inside a comment or tag is none."""
    at, end, broken = 0, html.rfind(">") + 1, 0
    while start := _TAG_START.search(html, at):
        at = start.start()
        comment = html.startswith("<!--", at)
        if at >= end and not comment:
            return
        tag = _TOKEN.match(html, at) if broken < _BROKEN_TAGS or comment else None
        if not tag:
            broken += 1
            tag = _BROKEN_TAG.match(html, at)
        # The caller may send the place to go on from.
        at = ((yield tag) or tag.end()) if tag else at + 1


def build_tree(html: str) -> Node:
    """The elements of a page; unknown end tags are ignored."""
    root = Node("html")
    open_ = _Open(root)
    at, end, tokens = 0, len(html), _tags(html)
    token = next(tokens, None)
    while at < end:
        text = html[at : token.start() if token else end]
        if text:
            if open_.last.tag == "head" and text.strip():
                open_.cut(len(open_.nodes) - 1)
            open_.place(unescape(text) if "&" in text else text)
        if not token:
            break
        at = _add_tag(open_, token, html)
        try:
            token = tokens.send(at)
        except StopIteration:
            token = None
    return root


def _add_tag(open_: _Open, token: re.Match, html: str) -> int:
    """Put a start or end tag into the tree; returns where the page goes on."""
    at, tag = token.end(), (token[2] or "").lower() if token.re.groups else ""
    if not tag or (tag == "html" and not token[1]):
        return at
    if token[1]:
        if found := open_.innermost((tag,)):
            open_.cut(found)
        elif tag == "p":
            open_.place(Node("p"))
        return at
    if open_.last.tag == "head" and tag not in _IN_HEAD:
        open_.cut(len(open_.nodes) - 1)
    if open_.last.tag in _OUTSIDE_CELLS and open_.count["table"]:
        if tag == "form":
            # A form between the parts of a table holds none of them.
            return at
        if tag == "table":
            open_.cut(open_.innermost(("table",)))
    if tag in _ENDS:
        open_.close(*_ENDS[tag])
    if tag in _IN_TABLE and tag not in _HIDDEN:
        open_.back_to_table()
    if tag in _ENDS_PARAGRAPH:
        open_.close({"p"}, {"table", "td", "th", "button"})
    if tag in _CELLS and open_.last.tag in ("table", *_ROW_GROUPS):
        row = Node("tr")
        open_.last.children.append(row)
        open_.push(row)
    node = Node(tag, token[3].strip())
    open_.place(node)
    if tag in _RAW:
        close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
        if tag == "textarea":
            node.children.append(unescape(html[at : close.start() if close else len(html)]))
        return close.end() if close else len(html)
    if tag not in _VOID:
        open_.push(node)
    return at


class _Page:
    """Lines written so far, and what has to come before the next text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.current = ""
        self.blank = False

    def break_line(self, spaced: bool = False) -> None:
        if self.current.strip():
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(self.current.rstrip())
            self.blank = False
        self.current = ""
        self.blank |= spaced

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.current or self.current[-1] == " ":
            text = text.lstrip(" ")
        self.current += text

    def add_lines(self, lines: list[str]) -> None:
        self.break_line()
        if self.blank and self.lines and lines:
            self.lines.append("")
        self.blank = False
        self.lines += lines


def _rows(table: Node) -> Iterator[list[Node]]:
    for child in table.children:
        if isinstance(child, Node) and not child.hidden():
            if child.tag == "tr":
                yield [c for c in child.children if isinstance(c, Node) and c.tag in _CELLS and not c.hidden()]
            elif child.tag in _ROW_GROUPS:
                yield from _rows(child)


# The functions below walk the tree.  Where they would call one another they
# yield the call and get its result back, so that a page can be nested to any
# depth; ``_walk`` makes the calls.


def _walk(call: Generator) -> list[str] | None:
    calls, result = [call], None
    while calls:
        try:
            calls.append(calls[-1].send(result))
            result = None
        except StopIteration as done:
            calls.pop()
            result = done.value
    return result


def _span(cell: Node) -> int:
    """How many columns a cell stands over."""
    stated = cell.attribute("colspan") if cell.attributes else None
    return max(1, min(int(stated), _MOST_COLUMNS)) if stated and stated.isdecimal() else 1


def _column_widths(rows: list[list[tuple[list[str], int]]]) -> list[int]:
    """The widest line of each column; what cells over several need goes to their last one."""
    widths = [0] * max((sum(span for _, span in row) for row in rows), default=0)
    for several in (False, True):
        for row in rows:
            at = 0
            for lines, span in row:
                if (span > 1) == several:
                    room = sum(widths[at : at + span - 1]) + 2 * (span - 1)
                    widest = max((len(line) for line in lines if len(line) <= _WIDEST), default=0)
                    widths[at + span - 1] = max(widths[at + span - 1], widest - room)
                at += span
    return widths


def _table(table: Node, level: int) -> Generator:
    """Rows with cells padded to the width of their columns."""
    out, rows = [], []
    for caption in table.children:
        if isinstance(caption, Node) and caption.tag == "caption" and not caption.hidden():
            out += yield _lines(caption, level)
    for cells in _rows(table):
        row = []
        for cell in cells:
            row.append(((yield _lines(cell, level)) or [""], _span(cell)))
        rows.append(row)
    widths = _column_widths(rows)
    for row in rows:
        for k in range(max((len(lines) for lines, _ in row), default=0)):
            parts, at = [], 0
            for lines, span in row:
                width = sum(widths[at : at + span]) + 2 * (span - 1)
                parts.append((lines[k] if k < len(lines) else "").ljust(width))
                at += span
            out.append("  ".join(parts).rstrip())
    return out


def _render(node: Node, page: _Page, level: int) -> Generator:
    """Write the children of a node; ``level`` counts the lists and tables around them."""
    number = 0
    for child in node.children:
        if isinstance(child, str):
            page.write(child)
            continue
        tag = child.tag
        if child.hidden():
            continue
        if tag == "br":
            if page.current.strip():
                page.break_line()
        elif tag == "hr":
            page.break_line(spaced=True)
        elif tag == "img":
            page.write(child.attribute("alt") or "")
        elif tag == "input":
            if (child.attribute("type") or "").lower() in ("submit", "button", "reset"):
                page.write(child.attribute("value") or "")
        elif tag == "pre":
            page.break_line(spaced=True)
            page.add_lines("".join(_strings(child)).strip("\n").split("\n"))
            page.blank = True
        elif tag == "table" and level < _LEVELS:
            page.break_line(spaced=True)
            page.add_lines((yield _table(child, level + 1)))
            page.blank = True
        elif tag == "li" and level < _LEVELS:
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            lines = yield _lines(child, level + 1)
            page.add_lines([(mark if i == 0 else " " * len(mark)) + line for i, line in enumerate(lines)])
        elif tag in _BLOCKS or tag in _CELLS:
            # A list inside a list item follows it without a blank line.
            spaced = tag in _SPACED and not (tag in ("ul", "ol") and node.tag == "li")
            page.break_line(spaced)
            yield _render(child, page, level)
            page.break_line(spaced)
        else:
            yield _render(child, page, level)


def _strings(node: Node):
    """All visible text below a node, however deep."""
    todo = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            yield item
        elif not item.hidden():
            todo += reversed(item.children)


def _lines(node: Node, level: int) -> Generator:
    page = _Page()
    yield _render(node, page, level)
    page.break_line()
    return page.lines


def render(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    return "\n".join(_walk(_lines(build_tree(html), 0))) if html else ""


def visible_text(html: Column) -> Column:
    """The visible text of each page, laid out in lines; empty for null pages."""
    return per_text(StringType(), lambda: lambda page: render(page.decode("utf-8", "replace") if page else None))(html)
