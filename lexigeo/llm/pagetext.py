"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from lexigeo.sources.tables import read_table

#: Quotes delimit a value only right after its equals sign; elsewhere, or never closed, they are ordinary characters.
_NAME_AND_VALUE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
_ATTRIBUTE = re.compile(_NAME_AND_VALUE)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</([a-zA-Z][^\s/>]*)[^>]*>?|<([a-zA-Z][^\s/>]*)((?:[\s/]++|" + _NAME_AND_VALUE + r")*+)>?",
    re.S)
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that may stand in a head; any other, or text, ends a head without an end tag.
IN_HEAD = frozenset("title meta link style script base basefont bgsound template noscript noframes".split())
#: Elements of which a page shows nothing.
UNSEEN = frozenset("head script style template title noembed noframes iframe object audio video canvas svg datalist".split())
#: Elements on lines of their own; those of SPACED also stand apart by an empty line.
BLOCK = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tr ul""".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: An opening tag closes these open elements, unless one of the second set lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
} | {tag: ({"p"}, {"td", "th", "table", "button"}) for tag in BLOCK - {"li", "dt", "dd", "tr", "option", "body", "html"}}


class Node:
    """An element with its tag, attributes and children, which are nodes or texts."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def read(self) -> dict[str, str]:
        return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(self.attributes)}


def build_tree(html: str) -> Node:
    """The element tree of a page, with end tags that authors leave out implied and stray ones ignored."""
    root = Node("#root")
    stack = [root]
    places: dict[str, list[int]] = {}  # where in the stack the open elements of each tag are

    def close(depth: int) -> None:
        for node in stack[depth:]:
            places[node.tag].pop()
        del stack[depth:]

    def end_head() -> None:
        """Close the head if what follows would stand directly in it or in a noscript of it."""
        depth = len(stack) - 1 - (stack[-1].tag == "noscript")
        if stack[depth].tag == "head":
            close(depth)

    at, n = 0, len(html)
    while at < n:
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else n]
        if text:
            text = unescape(text) if "&" in text else text
            if places.get("head") and _SPACE.sub("", text):
                end_head()
            stack[-1].children.append(text)
        if not found:
            break
        at = found.end()
        end, tag = found[1], found[2]
        if end:
            end = end.lower()
            if places.get(end):
                close(places[end][-1])
            continue
        if not tag:
            continue
        tag = tag.lower()
        if places.get("head") and tag not in IN_HEAD:
            end_head()
        ends, within = IMPLIED_END.get(tag, ((), ()))
        if any(places.get(x) for x in ends):
            bound = max((places[x][-1] for x in within if places.get(x)), default=0)
            ended = [p[bisect_right(p, bound)] for p in map(places.get, ends) if p and p[-1] > bound]
            if ended:
                close(min(ended))
        node = Node(tag, found[3])
        stack[-1].children.append(node)
        if tag in RAW:
            stop = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            content = html[at : stop.start() if stop else n]
            node.children.append(unescape(content) if tag in ("textarea", "title") else content)
            at = stop.end() if stop else n
        elif tag not in VOID and not found[3].endswith("/"):
            places.setdefault(tag, []).append(len(stack))
            stack.append(node)
    return root


class Page:
    """Lines of text under construction; white space collapses, blocks begin new lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.lead = ""

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, forced: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or forced:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append(self.lead + text if text else "")
            self.lead = " " * len(self.lead)

    def as_is(self, lines: list[str]) -> None:
        for line in lines:
            self.line = [line]
            self.end_line(forced=True)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as lines whose cells stand under each other; cells of several lines keep them."""
    width: list[int] = []
    split = [[cell.split("\n") for cell in row] for row in rows]
    for row in split:
        width += [0] * (len(row) - len(width))
        for i, cell in enumerate(row):
            width[i] = max(width[i], *map(len, cell))
    out = []
    for row in split:
        for k in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, width)).rstrip())
    return out


def _hidden(node: Node) -> bool:
    if node.tag in UNSEEN:
        return True
    if not node.attributes:
        return False
    attributes = node.read()
    return ("hidden" in attributes or bool(_HIDING.search(attributes.get("style", "")))
            or node.tag == "input" and attributes.get("type", "").lower() == "hidden")


def render(root: Node) -> str:
    """All visible text of the tree, in reading order, without recursion so that depth has no limit."""
    pages, tables, lists = [Page()], [], []
    work: list[tuple[bool, Node | str]] = [(True, root)]
    pre = 0
    while work:
        entering, node = work.pop()
        page = pages[-1]
        if isinstance(node, str):
            if pre:
                first, *rest = node.expandtabs(8).replace("\r\n", "\n").split("\n")
                page.line.append(first)
                for line in rest:
                    page.end_line(forced=True)
                    page.line.append(line)
            else:
                page.write(node)
            continue
        tag = node.tag
        if entering:
            if _hidden(node):
                continue
            if tag == "br":
                page.end_line(forced=True)
                continue
            if tag in BLOCK:
                page.end_line()
                page.gap |= tag in SPACED and not (lists and tag in ("ul", "ol"))
            if tag in ("ul", "ol", "menu"):
                start = node.read().get("start", "1") if tag == "ol" else ""
                lists.append([int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None, page.lead])
            elif tag == "li":
                number, indent = lists[-1] if lists else (None, "")
                page.lead = " " * len(indent) + ("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1][0] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                if not tables[-1]:
                    tables[-1].append([])
                pages.append(Page())
            pre += tag in ("pre", "textarea")
            work.append((False, node))
            work += [(True, child) for child in reversed(node.children)]
            continue
        pre -= tag in ("pre", "textarea")
        if tag in ("td", "th") and tables:
            tables[-1][-1].append(pages.pop().text())
            continue
        if tag == "table":
            page.end_line()
            page.as_is(aligned([row for row in tables.pop() if any(row)]))
        if tag in BLOCK:
            page.end_line()
            page.gap |= tag in SPACED and not (len(lists) > 1 and tag in ("ul", "ol"))
        if tag in ("ul", "ol", "menu"):
            page.lead = lists.pop()[1]
        elif tag == "li":
            page.lead = lists[-1][1] if lists else ""
    return pages[0].text()


def page_text(html: str) -> str:
    """The visible text of one page."""
    return render(build_tree(html))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [None if html is None else page_text(html) for html in part.column("html").to_pylist()]
            yield pa.record_batch({"id": part.column("id"), "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and visible ``text`` of every page; null markup gives null, a page without visible text gives an empty one."""
    rows = pages.selectExpr(f"cast(`{id_col}` as long) as id", f"`{html_col}` as html")
    return rows.mapInArrow(_texts, "id long, text string").withColumnRenamed("id", id_col)


def text_of_pages(spark, data_dir):
    """The visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
