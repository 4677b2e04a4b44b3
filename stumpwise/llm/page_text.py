"""Main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

For every node of the page's tree: the characters of text for each tag under it, lowered
where much of the text is links. The subtree whose children's densities sum to the most
is the article. Menus, forms, notices and the like are taken out before, unless what is
marked as one turns out to hold the article, as with a page-wide form.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Quotes hold a tag's end back only where they start a value.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
                    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>|<|[^<]+", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object"}
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in _RAW}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
              "span strike strong sub sup time tt u var wbr".split())
#: Elements and roles without article text, and the words in class or id that mark such blocks.
_ASIDE = set("nav header footer aside button select dialog menu head".split()) | _RAW
_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
_MARKS = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|footer|"
    r"sidebar\w*|comment\w*|disqus|replies|respond|cookie\w*|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"share|sharing|social|related|recommended|widget|login|signup|search|masthead|topbar|toolbar|secondary|colophon|"
    r"copyright|pagination|pager|popular|trending)(?=$|[-_\s\d])", re.I)
_OTHER_ARTICLES = re.compile(r"(?:^|[-_\s])(?:comment\w*|related|recommended|teaser|sponsor\w*|promo\w*|advert\w*)", re.I)
#: A paragraph's start ends an open paragraph, and so on.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_BLOCKS = ("article", "body", "div", "table", "td", "li", "section", "blockquote", "main")
_HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What a page has where its article is.
_SIGNS = {"article", "main", "h1"}


@dataclass(eq=False, slots=True)
class Node:
    tag: str
    parent: Node | None = None
    aside: bool = False
    marked: bool = False  # an aside by its name only
    inside: bool = False  # an article or main element
    parts: list = field(default_factory=list)  # texts and child nodes in page order
    body: int = 0  # characters outside of headings and links
    signed: bool = False  # has an article, a main element or a title in it
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _attributes(text: str) -> dict[str, str]:
    return {m[0].lower(): m[1] or m[2] or m[3] for m in _ATTRIBUTE.findall(text)}


def _is_aside(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element holds no article text; ``inside`` an article, a header is its own heading."""
    if tag == "header" and inside:
        return False
    if tag in _ASIDE:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    values = _attributes(attributes)
    return (values.get("role", "").lower() in _ROLES or values.get("aria-hidden") == "true"
            or re.search(r"(?:^|\s)hidden(?:\s|$)", _ATTRIBUTE.sub(" ", attributes)) is not None
            or re.search(r"display\s*:\s*none", values.get("style", ""), re.I) is not None)


def _is_marked(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element's name or class says that it holds no article text."""
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = _attributes(attributes)
    marks = f"{values.get('class', '')} {values.get('id', '')}"
    if tag == "article":
        return _OTHER_ARTICLES.search(marks) is not None
    return _MARKS.search(re.sub(r"(?i)header", "", marks) if inside else marks) is not None


class _Path:
    """The open elements from the root to the current one, and how deep each kind of them lies."""

    def __init__(self, root: Node):
        self.nodes, self.depths = [root], {}

    def deepest(self, tags) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def open(self, node: Node) -> None:
        self.depths.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def close(self, depth: int) -> None:
        """Close the element at this depth and all inside; the root (0) stays open."""
        while len(self.nodes) > depth > 0:
            self.depths[self.nodes.pop().tag].pop()


def parse(html: str) -> Node:
    """The page's tree; unclosed and misplaced tags are put right as far as text needs it.

    The time grows in proportion to the page, whatever is unclosed or misplaced in it.
    """
    root = Node("html")
    path, place, last_end = _Path(root), 0, html.rfind(">")
    while place < len(html):
        node = path.nodes[-1]
        if place > last_end and not html.startswith("<!--", place):  # no tag can end here any more
            comment = html.find("<!--", place)
            end = comment if comment >= 0 else len(html)
            node.parts.append(unescape(html[place:end]))
            place = end
            continue
        token = _TOKEN.match(html, place)
        place = token.end()
        end, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            text = token[0]
            if text[:2] not in ("<!", "<?"):
                node.parts.append(unescape(text))
        elif end:
            path.close(path.deepest([tag]))
        elif tag in _RAW:
            closing = _RAW_END[tag].search(html, place)  # what is before it is not markup
            place = closing.end() if closing else len(html)
        elif tag in _VOID:
            if tag in ("br", "hr"):
                node.parts.append(" ")
        else:
            closed = path.deepest(_CLOSES.get(tag, () if tag in _INLINE else ("p",)))
            if closed > path.deepest(_HOLDS.get(tag, _BLOCKS)):
                path.close(closed)
                node = path.nodes[-1]
            if tag not in ("html", "body") or node is not root:
                child = Node(tag, node)
                child.inside = node.inside or tag in ("article", "main")
                child.aside = node.aside or _is_aside(tag, attributes, node.inside)
                child.marked = _is_marked(tag, attributes, node.inside)
                node.parts.append(child)
                path.open(child)
    _set_marked_aside(root)
    return root


def _set_marked_aside(root: Node) -> None:
    """Leave marked blocks out, but not those around the article.

    A page's own text outside of marked blocks decides: if it has neither an article nor a
    title, or next to no text, then the marked block that does is a container and is opened.
    """
    for node in reversed(_nodes(root)):
        node.body += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.parent is not None:
            if node.tag != "a" and node.tag not in _HEADINGS:
                node.parent.body += node.body
            node.parent.signed |= node.signed or node.tag in _SIGNS and not node.marked
    marked, body, signed, region = [], 0, False, [root]
    while True:
        while region:
            node = region.pop()
            body += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            for part in node.parts:
                if isinstance(part, Node) and not part.aside:
                    if part.marked:
                        marked.append(part)
                    else:
                        signed |= part.tag in _SIGNS
                        if part.tag != "a" and part.tag not in _HEADINGS:
                            region.append(part)
        if not marked:
            return
        fullest = max(marked, key=lambda n: (n.signed and not signed, n.body))
        if not (fullest.body > 10 * body if not signed else fullest.body > body == 0) and not (
                fullest.signed and not signed and fullest.body >= body):
            break
        marked.remove(fullest)
        signed |= fullest.tag in _SIGNS
        fullest.marked = False
        region.append(fullest)
    for node in marked:
        node.aside = True


def _nodes(root: Node) -> list[Node]:
    """Nodes outside of asides, parents before their children."""
    found = [root]
    for node in found:
        found.extend(p for p in node.parts if isinstance(p, Node) and not p.aside)
    return found


def measure(root: Node) -> list[Node]:
    """Fill in the composite density of every node and the sum over its children."""
    nodes = _nodes(root)
    for node in reversed(nodes):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        children = [p for p in node.parts if isinstance(p, Node) and not p.aside]
        node.chars = own + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        node.links = sum(c.links + (c.tag == "a") for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
    page = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        plain, linked = node.chars - node.link_chars, node.link_chars
        if node.chars:
            # text for each tag, on a logarithm whose base grows with the share of links
            base = math.log(node.chars / max(1, plain) * linked + page * node.chars + math.e)
            weight = math.log(max(1.0, node.chars / max(1, linked) * max(1, node.tags) / max(1, node.links)) + 1)
            node.density = node.chars / max(1, node.tags) * weight / base
        children = [p for p in node.parts if isinstance(p, Node) and not p.aside]
        node.density_sum = sum(c.density for c in children) or node.density
    return nodes


def main_node(root: Node) -> Node:
    """The article: the subtree of greatest density sum, widened to what belongs to it.

    The least density on the way from the densest node up to the body is the threshold for
    text: an ancestor whose other parts reach it holds more of the article, and so does an
    enclosing article element, or a block that has a heading before the text.
    """
    nodes = measure(root)
    densest = max(nodes, key=lambda n: n.density)
    threshold, at = densest.density, densest
    while at.parent is not None:
        threshold, at = min(threshold, at.density), at.parent
    dense = [n for n in nodes if n.density >= threshold and n.chars] or nodes
    best = max(dense, key=lambda n: n.density_sum)
    chosen = at = best
    while at.parent is not None:
        inside, at = at, at.parent
        others = [p for p in at.parts if isinstance(p, Node) and p is not inside and not p.aside]
        titled = at.tag not in ("html", "body") and any(
            isinstance(p, Node) and p.tag in ("h1", "h2") and not p.aside for p in at.parts[:at.parts.index(inside)])
        if at.tag in ("article", "main") or titled or any(p.density >= threshold for p in others):
            chosen = at
        if at.tag == "article":
            break
    _leave_link_lists_out(chosen)
    return chosen


def _leave_link_lists_out(chosen: Node) -> None:
    """Menus without a mark: blocks of several links and hardly any other text beside an article."""
    if 2 * chosen.link_chars < chosen.chars:
        for node in _nodes(chosen)[1:]:
            if (node.links > 1 and 5 * node.link_chars >= 4 * node.chars
                    and not node.inside and node.tag not in _INLINE):
                node.aside = True


def text_of(node: Node) -> str:
    """Text of the subtree without its asides: blocks and runs of white space become one space."""
    out, stack = [], [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.aside:
            gap = [] if part.tag in _INLINE else [" "]
            stack.extend([*gap, *reversed(part.parts), *gap])
    return " ".join("".join(out).split())


def extract(html: str | None) -> str:
    """The page's main text; empty for a null or empty page or one without text."""
    return text_of(main_node(parse(html))) if html else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every row of ``pages``, whatever other columns it has.

    The text is empty, never null, where the html is null or holds no article. Each row
    is read by itself, so repeated rows give repeated results.
    """
    def run(batches):
        for batch in batches:
            texts = pa.array([extract(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
