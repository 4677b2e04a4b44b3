"""Per-page HTML helpers, run inside Spark tasks by ``stumpwise.operators.pages``.

Crawled pages are ordinary HTML, not well-formed XML, so Spark's XPath functions
reject them. These two small readers use the standard library's tolerant
``html.parser``: tag and attribute names are case-insensitive, attribute values
may be quoted or not, entities are decoded, script bodies and comments are not
parsed as markup.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _Anchors(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[dict[str, str | None], str]] = []
        self._attrs: dict[str, str | None] | None = None
        self._text: list[str] = []

    def _close(self) -> None:
        if self._attrs is not None:
            self.anchors.append((self._attrs, "".join(self._text)))
            self._attrs, self._text = None, []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._close()
            first: dict[str, str | None] = {}
            for name, value in attrs:
                first.setdefault(name, value)
            self._attrs = first

    def handle_endtag(self, tag):
        if tag == "a":
            self._close()

    def handle_data(self, data):
        if self._attrs is not None:
            self._text.append(data)

    def close(self):
        super().close()
        self._close()


def player_anchors(html: str, css_class: str = "data-link",
                   href_marker: str = "/content/player/") -> list[tuple[str, str]]:
    """``(href, text)`` of the anchors whose class has the token and whose href has the marker.

    Text is the anchor's text content with nested tags removed and entities
    decoded, not trimmed. Anchors inside comments or scripts are not elements and
    do not count; an anchor without ``href`` does not qualify.
    """
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    out = []
    for attrs, text in parser.anchors:
        href = attrs.get("href")
        classes = (attrs.get("class") or "").split()
        if href is not None and css_class in classes and href_marker in href:
            out.append((href, text))
    return out


class _Tables(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self._open: list[dict] = []

    @staticmethod
    def _hidden(attrs) -> bool:
        style = "".join((dict(attrs).get("style") or "").split()).lower()
        return "display:none" in style

    def _end_cell(self, table: dict) -> None:
        if table["cell"] is not None:
            table["row"].append("".join(table["cell"]).strip())
            table["cell"] = None

    def _end_row(self, table: dict) -> None:
        self._end_cell(table)
        if table["row"] is not None:
            table["rows"].append(table["row"])
            table["row"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            table = {"hidden": self._hidden(attrs), "rows": [], "row": None, "cell": None}
            self.tables.append(table)
            self._open.append(table)
            return
        if not self._open:
            return
        table = self._open[-1]
        if tag == "tr":
            self._end_row(table)
            table["row"] = []
        elif tag in ("td", "th"):
            self._end_cell(table)
            if table["row"] is None:
                table["row"] = []
            table["cell"] = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        table = self._open[-1]
        if tag in ("td", "th"):
            self._end_cell(table)
        elif tag == "tr":
            self._end_row(table)
        elif tag == "table":
            self._end_row(table)
            self._open.pop()

    def handle_data(self, data):
        if self._open and self._open[-1]["cell"] is not None:
            self._open[-1]["cell"].append(data)

    def close(self):
        super().close()
        while self._open:
            self._end_row(self._open.pop())


def nth_visible_table(html: str, index: int = 3) -> list[list[str]] | None:
    """Rows of cell texts of the ``index``-th (0-based) table that is visible and has cells.

    A table is skipped when its style hides it (``display:none``) or it holds no
    cell. A cell left unclosed ends at the next cell or row. Cell text has tags
    removed, entities decoded and surrounding white space trimmed. ``None`` when
    the page has no such table.
    """
    parser = _Tables()
    parser.feed(html)
    parser.close()
    shown = [t["rows"] for t in parser.tables
             if not t["hidden"] and any(len(r) for r in t["rows"])]
    return shown[index] if len(shown) > index else None
