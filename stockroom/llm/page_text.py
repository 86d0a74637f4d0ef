"""Visible text of web pages, laid out as a browser would show it.

Tags open and close elements by HTML's rules, including the end tags that authors may leave
out. Each element is laid out when it closes and handed to the one around it: blocks get lines
of their own, lists their markers, and the cells of a table line up in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.batches import pieces, texts_of

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup, and those never shown.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
UNSEEN = frozenset("head script style title template noscript iframe datalist".split())
# Blocks set off by an empty line, and blocks that only start a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
LINES = frozenset("""address article aside body dd details dialog div dt fieldset figcaption footer form
    header html legend li main nav section summary tr caption option""".split())
# What an opening tag closes: elements whose end tag may be left out, up to the one that holds them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{part: ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
# What a head may hold; any other element ends it.
HEADED = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
LINE, GAP = "\n", "\n\n"
# Stands for a blank of preformatted text until the page is laid out.
KEPT_BLANK = "\0"


class _Element:
    """An open element: its tag, what it holds so far, and a table's finished rows."""

    __slots__ = ("tag", "seen", "parts", "rows", "count")

    def __init__(self, tag: str, seen: bool):
        self.tag, self.seen = tag, seen
        self.parts: list[str] = []
        self.rows: list[list[str]] = []
        self.count = 0


def _flow(parts: list[str]) -> str:
    """Join inline text and breaks: blanks collapse, breaks in a row count as the widest."""
    out: list[str] = []
    gap = ""
    for part in parts:
        if part is LINE or part is GAP:
            gap = max(gap, part, key=len)
        else:
            if part[:1] == " " and (gap or not out or out[-1][-1] == " "):
                part = part[1:]
            if part and gap and out:
                out[-1] = out[-1].rstrip(" ")
                out.append(gap)
            if part:
                out.append(part)
                gap = ""
    return "".join(out).strip(" ")


def _table(rows: list[list[str]]) -> str:
    """Cells in columns as wide as their longest cell; a cell's own lines become one."""
    rows = [[" ".join(cell.split()) for cell in row] for row in rows]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        # The last cell needs no room behind it, so a long one widens no column.
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], len(cell))
    return "\n".join("  ".join([c.ljust(w) for c, w in zip(row[:-1], widths, strict=False)] + row[-1:]).rstrip()
                     for row in rows)


def _hides(attributes: str) -> bool:
    """Whether an element is hidden by the attribute of that name or by its style."""
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and HIDING.search(html.unescape(value.strip("\"'"))):
            return True
    return False


def _close(stack: list[_Element]) -> None:
    """Lay out the innermost element and hand it to the one around it."""
    done = stack.pop()
    around = stack[-1]
    if not done.seen:
        return
    tag = done.tag
    if tag in ("td", "th", "tr"):
        table = next((e for e in reversed(stack) if e.tag == "table"), None)
        if table is not None:
            if tag != "tr":
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(_flow(done.parts))
            elif any(part.strip(" \n" + KEPT_BLANK) for part in done.parts):
                # Browsers move what stands in a row outside its cells in front of the table.
                stack[stack.index(table) - 1].parts += done.parts
            return
    if tag == "table":
        text = _table([row for row in done.rows if row])
        caption = _flow(done.parts)
        around.parts += [GAP, caption, LINE, text, GAP]
    elif tag == "li":
        listed = next((e for e in reversed(stack) if e.tag in ("ul", "ol", "menu")), around)
        listed.count += 1
        marker = f"{listed.count}. " if listed.tag == "ol" else "- "
        text = _flow(done.parts).replace(GAP, LINE).replace("\n", "\n" + " " * len(marker))
        around.parts += [LINE, marker + text, LINE]
    elif tag in SPACED or tag in LINES:
        gap = GAP if tag in SPACED else LINE
        around.parts += [gap, *done.parts, gap]
    else:
        around.parts += done.parts


def visible_text(page: str) -> str:
    """All text that a reader of the page sees."""
    stack = [_Element("", True)]
    place, size = 0, len(page)

    def add(text: str) -> None:
        if text and stack[-1].seen:
            text = html.unescape(text) if "&" in text else text
            if any(e.tag == "pre" for e in stack):
                for i, line in enumerate(text.split("\n")):
                    line = line.replace(" ", KEPT_BLANK)
                    stack[-1].parts += [LINE, line] if i else [line]
            else:
                stack[-1].parts.append(BLANKS.sub(" ", text))

    def add_content(text: str) -> None:
        # Text cannot stand in a head, so it ends one whose end tag was left out.
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
            _close(stack)
        add(text)

    while place < size:
        tag = TAG.search(page, place)
        if tag is None:
            add_content(page[place:])
            break
        add_content(page[place:tag.start()])
        place = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if any(e.tag == name for e in stack):
                while stack[-1].tag != name:
                    _close(stack)
                _close(stack)
            continue
        if stack[-1].tag == "head" and name not in HEADED:
            _close(stack)
        if name in IMPLIED:
            closes, within = IMPLIED[name]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in within:
                    break
                if stack[depth].tag in closes:
                    while len(stack) > depth:
                        _close(stack)
        elif (name in SPACED or name in LINES) and any(e.tag == "p" for e in stack):
            while any(e.tag == "p" for e in stack):
                _close(stack)
        elif name == "body":
            while any(e.tag == "head" for e in stack):
                _close(stack)
        if name == "br":
            stack[-1].parts.append(LINE)
        elif name == "hr":
            stack[-1].parts.append(GAP)
        if name in VOID:
            continue
        seen = stack[-1].seen and name not in UNSEEN and not (tag[3] and _hides(tag[3]))
        stack.append(_Element(name, seen))
        if name == "tr" and seen:
            table = next((e for e in reversed(stack) if e.tag == "table"), None)
            if table is not None:
                table.rows.append([])
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, place)
            add(page[place:end.start() if end else size])
            place = end.end() if end else size
            _close(stack)
    while len(stack) > 1:
        _close(stack)
    return _flow(stack[0].parts).replace(KEPT_BLANK, " ")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible text of every page: the id and ``text``.

    A null or empty page has an empty text. Repeated rows get equal texts; other columns are
    ignored. Broken markup never fails: what is no tag is text, and open elements end with the page.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [visible_text(page) for page in texts_of(piece, "html")]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return (pages.select(pages[id_col].alias("id"), pages[html_col].alias("html"))
            .mapInArrow(extract, f"id {id_type}, text string").withColumnRenamed("id", id_col))
