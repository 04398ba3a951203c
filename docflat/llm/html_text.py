"""The visible text of web pages, laid out as a reader sees it.

Markup becomes a tree, with the end tags that HTML lets authors leave out. Elements that
browsers don't show are skipped; blocks stand on lines of their own, list items get their
mark, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from docflat.llm.tables import slices

#: Comments, declarations and tags. Whatever isn't closed reaches to the end, so that broken markup is read once.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?+)*+)(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: Elements without content, elements whose content is plain text, and elements that are never shown.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PLAIN = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
HIDDEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "video", "audio", "canvas", "desc", "defs", "metadata"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "search", "section", "summary", "table", "caption", "ul", "tr"}
#: Blocks with an empty line before and after them.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure"}
#: Start tags that end an open element, and the elements that they can't reach beyond.
ENDS = {
    **dict.fromkeys(BLOCKS - {"li", "dd", "dt", "tr", "option", "optgroup", "caption", "body", "html"}, ({"p"}, {"table", "td", "th", "button", "caption"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu", "dir", "table"}),
    "dt": ({"dt", "dd", "p"}, {"dl", "table"}),
    "dd": ({"dt", "dd", "p"}, {"dl", "table"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
#: Deeper elements are put beside their parent, as browsers do.
DEPTH = 200


class Element:
    __slots__ = ("children", "columns", "rows", "shown", "start", "tag", "veiled")

    def __init__(self, tag: str, attributes: str, veiled: bool = False) -> None:
        self.tag, self.children, self.shown = tag, [], tag not in HIDDEN
        #: Text of a veiled element isn't seen, but elements inside may be.
        self.veiled, self.start, self.columns, self.rows = veiled, 1, 1, 1
        if attributes and self.shown and (given := {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}):
            style = html.unescape(given.get("style", ""))
            self.shown = "hidden" not in given and not UNSEEN.search(style)
            if found := VISIBILITY.search(style):
                self.veiled = found[1].lower() != "visible"
            self.start = int(given["start"]) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", given.get("start", "")) else 1
            if tag in ("td", "th"):
                # HTML's own limits.
                self.columns, self.rows = (max(1, min(int(n), most)) if re.fullmatch(r"\d{1,9}", n := given.get(name, "1")) else 1 for name, most in (("colspan", 1000), ("rowspan", 65534)))
        if tag == "dialog" and "open" not in attributes.lower():
            self.shown = False


def build(page: str) -> Element:
    """The page's element tree."""
    root = Element("html", "")
    stack, at = [root], 0
    while at < len(page):
        found = MARKUP.search(page, at)
        if text := page[at : found.start() if found else len(page)]:
            if stack[-1].tag == "head" and not text.isspace():
                stack.pop()  # text can't stand in a head
            stack[-1].children.append(html.unescape(text))
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name or name == "html":
            continue
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == name:
                    del stack[depth:]
                    break
                if stack[depth].tag in ("td", "th", "table") and name not in ("table", "tr", "tbody", "thead", "tfoot", "div", "body"):
                    break
            continue
        if stack[-1].tag == "head" and name not in ("title", "meta", "link", "base", "script", "style", "template", "noscript"):
            stack.pop()
        if name in ENDS:
            ended, edge = ENDS[name]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in edge:
                    break
                if stack[depth].tag in ended:
                    del stack[depth:]
        element = Element(name, found[3], stack[-1].veiled)
        stack[-1].children.append(element)
        if name in PLAIN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            element.children.append(html.unescape(page[at : end.start() if end else len(page)]) if name == "textarea" else page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif name not in VOID and len(stack) < DEPTH:
            stack.append(element)
    return root


class Lines:
    """Text laid out in lines: white space collapses, and breaks between blocks don't add up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.gap, self.space = "", 0, False

    def text(self, text: str) -> None:
        if words := text.split():
            self.write((" " if self.space or text[0].isspace() else "") + " ".join(words))
        self.space = (self.space or bool(text)) if not words else text[-1].isspace()

    def verbatim(self, text: str) -> None:
        """Text whose spaces and line breaks count."""
        for i, line in enumerate(text.split("\n")):
            if i:
                self.lines.append(self.line)
                self.line = ""
            if line and not self.line and self.gap:
                self.lines += [""] * (self.gap > 1 and bool(self.lines))
                self.gap = 0
            self.line += line

    def write(self, text: str) -> None:
        if not self.line:
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.gap, text = 0, text.lstrip(" ")
        self.line += text

    def end(self, gap: int) -> None:
        if self.line:
            self.lines.append(self.line)
        self.line, self.space, self.gap = "", False, max(self.gap, gap)

    def block(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Lines that are laid out already, behind a mark."""
        self.end(1)
        if lines or first.strip():
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.lines += [(first if not i else rest if line else "") + line for i, line in enumerate(lines or [""])]
            self.gap = 1


def table_lines(table: Element) -> list[str]:
    """A table's rows with each column as wide as its widest cell. Cells take as many columns and rows as they say."""
    rows: list[list[tuple[int, int, str]]] = []
    above: list[str] = []
    #: For each column the rows that a cell from further up still takes.
    taken: dict[int, int] = {}

    def row(cells: list[Element]) -> None:
        at, placed, held = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in cells:
            while taken.get(at):
                at += 1
            placed.append((at, cell.columns, " ".join(layout(cell))))
            if cell.rows > 1:
                held.update(dict.fromkeys(range(at, at + cell.columns), cell.rows - 1))
            at += cell.columns
        taken.clear()
        taken.update(held)
        rows.append(placed)

    def walk(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                above.extend([] if element.veiled else child.split())
            elif not child.shown:
                continue
            elif child.tag == "tr":
                row([c for c in child.children if isinstance(c, Element) and c.shown])
                above.extend(w for c in child.children if isinstance(c, str) and not child.veiled for w in c.split())
            elif child.tag in ("tbody", "thead", "tfoot"):
                walk(child)
            elif child.tag in ("td", "th"):
                row([child])
            else:
                above.extend(layout(child))

    walk(table)
    widths: dict[int, int] = {}
    for at, columns, text in sorted((c for r in rows for c in r), key=lambda c: c[1]):
        # A wide cell widens its last column if the others leave it too little room.
        room = sum(widths.get(c, 0) + 2 for c in range(at, at + columns - 1))
        widths[at + columns - 1] = max(widths.get(at + columns - 1, 0), len(text) - room)
    ends = [0]
    for c in range(max(widths, default=-1) + 1):
        ends.append(ends[-1] + widths.get(c, 0) + 2)
    lines = []
    for placed in rows:
        line = ""
        for at, _, text in placed:
            line = line.ljust(ends[at]) + text
        lines.append(line.rstrip())
    return [x for x in above if x] + [x for x in lines if x]


def layout(element: Element, kept: bool = False) -> list[str]:
    """The lines of an element's visible text; ``kept`` if its white space counts."""
    out = Lines()

    def walk(parent: Element, kept: bool) -> None:
        number = parent.start
        for place, child in enumerate(parent.children):
            if isinstance(child, str):
                if parent.veiled:
                    continue
                if kept:
                    # A line break right after the start tag doesn't count.
                    out.verbatim(child.removeprefix("\n") if parent.tag == "pre" and not place else child)
                else:
                    out.text(child)
            elif not child.shown:
                continue
            elif child.tag == "br":
                if not out.line:
                    out.gap = max(out.gap, 2)
                out.end(1)
            elif child.tag == "li":
                mark = "" if child.veiled else f"{number}. " if parent.tag == "ol" else "- "
                out.block(layout(child, kept), mark, " " * len(mark))
                number += 1
            elif child.tag == "table":
                out.end(2)
                out.block(table_lines(child))
                out.end(2)
            elif child.tag in BLOCKS:
                gap = 2 if child.tag in SPACED and parent.tag != "li" else 1
                out.end(gap)
                walk(child, kept or child.tag == "pre")
                out.end(gap)
            else:
                walk(child, kept)

    walk(element, kept)
    out.end(0)
    return out.lines


def visible_text(page: str) -> str:
    return "\n".join(layout(build(page)))


def extract(pages: DataFrame, key: str = "page_id", markup: str = "html") -> DataFrame:
    """Each page's key and the ``text`` a reader sees; empty for null and empty pages. Repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in slices(batches, markup):
            for a in range(0, len(some), 500):
                yield pa.RecordBatch.from_arrays([batch.column(key).slice(a, 500), pa.array([visible_text(p) for p in some[a : a + 500]], pa.string())], [key, "text"])

    return pages.select(key, markup).mapInArrow(run, f"`{key}` {pages.schema[key].dataType.simpleString()}, text string")
