"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters outside links per
tag, lowered by the share of link text.  A node's sum adds up its children's
densities.  The node with the largest sum is the heart of the article.  The
densities on the path from there to the body give a threshold, and the article
is the highest node on the path that reaches it, with the titles and short
blocks beside it.  A page that marks its article itself is taken at its word.
Elements that never hold article text are left out of the tree.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from relaydesk.llm.tables import read_corpus_table
from relaydesk.llm.words import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|[^<]+|<", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that hold no article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "noscript", "svg", "template", "dialog", "menu", "head", "object", "canvas", "audio", "video"}
# A class, id or role marks such an element if it ends with one of these words, or begins with one and goes on about layout ...
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "respond", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# ... unless it begins with one of these, and so speaks of another element.
ABOUT_OTHERS = {"has", "with", "no", "without"}
LAYOUT_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "column", "container", "content", "form", "group", "header", "icons",
    "inner", "item", "items", "left", "link", "links", "list", "module", "outer", "overlay", "panel", "right", "section", "slot", "text",
    "top", "unit", "wrap", "wrapper",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
# A start tag ends an open element of these kinds, up to the nearest element that contains it.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDS_OWN = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}
WITHIN_PARAGRAPHS = {"button", "td", "th", "table"}
WHITE_SPACE_AROUND = {"br", "td", "th"}
# An ancestor joins the article if its density is at least this far from the body's to the heart's.
DENSITY_SHARE = 0.5
# Blocks beside the article with a larger share of link text are lists of links.
LINK_SHARE = 0.5

ENDABLE = frozenset(ENDS_OWN) | {"p"}
# Which of these an element hides from start tags inside it.
SHUTS = {
    container: frozenset(k for k, around in (*ENDS_OWN.items(), ("p", WITHIN_PARAGRAPHS)) if container in around)
    for container in {c for around in ENDS_OWN.values() for c in around} | WITHIN_PARAGRAPHS
}


class Node:
    __slots__ = ("name", "parent", "children", "chars", "link_chars", "tags", "link_tags", "aside", "marked", "density", "in_article", "open_kinds")

    def __init__(self, name: str, parent: Node | None, aside: bool, marked: bool = False):
        self.name, self.parent, self.aside, self.marked = name, parent, aside, marked
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0
        self.in_article: bool = name in ("article", "main") or (parent is not None and parent.in_article)
        # Elements open here that a start tag may end.
        self.open_kinds: frozenset[str] = parent.open_kinds if parent else frozenset()
        shut = SHUTS.get(name, frozenset())
        if name in ENDABLE or not shut.isdisjoint(self.open_kinds):
            self.open_kinds = (self.open_kinds - shut) | ({name} & ENDABLE)


def is_aside(name: str, attributes: dict[str, str], parent: Node) -> bool:
    if parent.aside or name in ASIDE:
        return True
    if name == "header":  # a page's header, not the head of an article
        return not parent.in_article
    if name in ("body", "html", "article", "main"):
        return False
    return "hidden" in attributes or NOT_DISPLAYED.search(attributes.get("style", "")) is not None


def is_marked(attributes: dict[str, str]) -> bool:
    for mark in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower().split():
        words = WORD.findall(mark)
        if words and words[0] not in ABOUT_OTHERS and (words[-1] in ASIDE_WORDS or (words[0] in ASIDE_WORDS and LAYOUT_WORDS.issuperset(words[1:]))):
            return True
    return False


def drop_marked(root: Node) -> None:
    """Make marked elements asides, but for those around a main element, the longest article or most of the page's text."""
    nodes = in_order(root)
    chars = {}
    for node in reversed(nodes):
        chars[node] = sum(len(c.strip()) if isinstance(c, str) else chars.get(c, 0) for c in node.children)
    kept = {n for n in nodes if n.name == "main"}
    kept |= set(sorted((n for n in nodes if n.name == "article" and not n.marked), key=chars.get)[-1:])
    around = set()
    for node in kept:
        while node is not None and node not in around:
            around.add(node)
            node = node.parent
    for node in nodes:
        if node.marked and node.name not in ("body", "html", "article", "main"):
            node.aside = node not in around and 2 * chars[node] <= chars[root]


def tree(page: str) -> Node:
    """The page's elements.  Every part of the page is looked at once, however broken its markup is."""
    root = node = Node("html", None, False)
    opened: Counter[str] = Counter()

    def close(upto: Node) -> Node:
        """End all open elements up to ``upto``; returns the one around it."""
        ended = node
        while ended is not upto.parent:
            opened[ended.name] -= 1
            ended = ended.parent
        return ended

    at, size, last_end = 0, len(page), page.rfind(">")
    while at < size:
        if page[at] == "<" and at > last_end:  # a tag that was cut off
            break
        token = TOKEN.match(page, at)
        at = token.end()
        name = token[2]
        if name is None:
            text = token[0]
            if text == "<" and page[at : at + 1].isalpha():  # a quote that never ends
                at = page.find(">", at) + 1 or size
            elif text[0] != "<" or text == "<":
                node.children.append(text)
            continue
        name = name.lower()
        if token[1]:
            if opened[name] > 0:
                open_node = node
                while open_node.name != name:
                    open_node = open_node.parent
                node = close(open_node)
            continue
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(page, at)
            at = page.find(">", end.end()) + 1 or size if end else size
            continue
        if name in ("html", "body") and (name == "html" or node.name == "body"):
            continue
        if name == "body":
            node = root
            opened.clear()
        kind = "p" if name in ENDS_PARAGRAPH else name
        if kind in node.open_kinds:
            open_node = node
            while open_node.name != kind:
                open_node = open_node.parent
            node = close(open_node)
        attributes = {k.lower(): v.strip("\"'") for k, v in reversed(ATTRIBUTE.findall(token[3]))}
        child = Node(name, node, is_aside(name, attributes, node), is_marked(attributes))
        node.children.append(child)
        if name not in VOID and not token[3].endswith("/"):
            node = child
            opened[name] += 1
    drop_marked(root)
    return root


def in_order(root: Node) -> list[Node]:
    """Nodes outside asides, parents first."""
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        out.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.aside)
    return out


def article(root: Node) -> Node:
    nodes = in_order(root)
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.aside:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags + (child.name not in INLINE)
                node.link_tags += child.link_tags + (child.name == "a")
        if node.name == "a":
            node.link_chars = node.chars
        own = node.chars - node.link_chars
        node.density = own / max(1, node.tags + node.link_tags) * (own / node.chars if node.chars else 0)
    body = next((n for n in nodes if n.name == "body"), root)
    sums = {id(n): sum(c.density for c in n.children if isinstance(c, Node) and not c.aside and c.name not in INLINE) for n in nodes}
    heart = max(nodes, key=lambda n: sums[id(n)])
    if not sums[id(heart)]:
        return body
    path = [heart]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    for name in ("article", "main"):
        named = [n for n in path if n.name == name]
        if named:
            return named[-1]
    enough = body.density + DENSITY_SHARE * (heart.density - body.density)
    at = next((k for k in range(len(path) - 2, -1, -1) if path[k].density >= min(enough, heart.density)), 0)
    while at + 2 < len(path) and only_text_beside(path[at + 1], path[at]):
        at += 1
    return path[at]


def only_text_beside(around: Node, node: Node) -> bool:
    """Whether what ``around`` adds to ``node`` is a title, a lead or other text, but no list of links."""
    added, links = around.chars - node.chars, around.link_chars - node.link_chars
    return links <= LINK_SHARE * added


def blocks(top: Node) -> list[str]:
    """Texts of the blocks below ``top`` in page order."""
    out: list[str] = []
    run: list[str] = []

    def close() -> None:
        text = SPACE.sub(" ", html.unescape("".join(run))).strip()
        run.clear()
        if text:
            out.append(text)

    waiting: list[Node | str | None] = [top]
    while waiting:
        item = waiting.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            run.append(item)
        elif item.aside:
            continue
        elif item.name in INLINE:
            if item.name in WHITE_SPACE_AROUND:
                run.append(" ")
            waiting.extend(reversed(item.children))
        else:
            close()
            waiting.append(None)
            waiting.extend(reversed(item.children))
    close()
    return out


def main_text(page: str) -> str:
    """The article of a page, a line per block; empty if the page has no text."""
    return "\n".join(blocks(article(tree(page)))) if page else ""


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html); null html counts as empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(page or "") for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return main_texts(read_corpus_table(spark, base, "pages")).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) AS n_chars")
