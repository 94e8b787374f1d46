"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, raised for plain text and lowered for links.
The node whose children's densities have the largest sum is the heart of the article; the least density on its way
up to the body is the threshold that tells further parts of the article from the rest of the page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody
tfoot thead tr ul""".split())
#: Tags that end an open one of the same group, up to the container that holds them.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
            "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
#: Parts of a page that never belong to the article.
OUTSIDE = frozenset("""aside button canvas datalist dialog footer form head iframe input menu nav noscript object script
search select style svg template textarea""".split())
OUTSIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
BROKEN_TAG = re.compile(r"<[a-zA-Z/!?]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _names(words: str) -> re.Pattern:
    return re.compile(rf"(^|[\s_-])({words})([\s_-]|\d*$)", re.I)


#: Words in classes and ids that mark such parts.
OUTSIDE_NAMES = _names("ads?|adverts?|advertisements?|breadcrumbs?|comments?|consent|cookies?|disqus|masthead|modal|navbar|newsletter|"
                       "pagination|popup|promoted|replies|sidebar|sponsored|sponsor|subscribe|toolbar")
#: Words that also occur in the names of an article's sections. They mark a part only if its text is thin, too.
DOUBTFUL_NAMES = _names("banner|footer|menu|nav|navigation|notices?|promo|related|share|sharing|social|widget")


class Node:
    """An element with its children (nodes and strings) and the counts that densities are made of."""

    __slots__ = ("tag", "names", "role", "parent", "in_article", "children", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag, attrs, parent):
        attrs = dict(attrs)
        self.tag, self.parent, self.children = tag, parent, []
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        # Ids of headings and within an article are often made from a heading's words.
        own_id = "" if tag in HEADINGS or self.in_article else attrs.get("id") or ""
        self.names = "" if tag in ("html", "body", "article", "main") else f"{attrs.get('class') or ''} {own_id}".strip()
        self.role = attrs.get("role") or ""

    def outside(self) -> bool:
        """Whether the element is a menu, advert, form or another part beside the article."""
        if self.tag in OUTSIDE or self.role in OUTSIDE_ROLES:
            return True
        if self.tag == "header":  # that of an article holds its headline
            return not self.in_article
        return bool(self.names) and bool(OUTSIDE_NAMES.search(self.names))


class TreeBuilder(HTMLParser):
    """Builds the tree of a page and mends unclosed tags as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", (), None)
        self.open = [self.root]
        self.depths: dict[str, list[int]] = {}  # where elements of each tag are open, so that none has to be searched for

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end(("p",), ("button", "td", "th", "table", "object"))
        if tag in SIBLINGS:
            same, until = SIBLINGS[tag]
            self._end(same.split(), until.split())
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._end((tag,), ("table",) if tag != "table" else ())

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def _innermost(self, tags) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _end(self, tags, until):
        """Close the innermost open element of ``tags``, unless one of ``until`` lies inside it."""
        depth = self._innermost(tags)
        if depth <= self._innermost(until):
            return
        ended = self.open[depth].tag
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
        if ended in ("td", "th") and "tr" in tags:  # a new row ends cell and row
            self._end(("tr",), until)


def _measure(root: Node, outside) -> list[Node]:
    """Drop nodes that are ``outside``, count characters and tags of all others, and list these children first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        node.children = [c for c in node.children if isinstance(c, str) or not outside(c)]
        stack.extend(c for c in node.children if not isinstance(c, str))
    order.reverse()
    for node in order:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            else:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    return order


def _density(node: Node, body: Node) -> float:
    """Composite text density: characters per tag, adjusted by the share of links in the node and in the body."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + e)
    return node.chars / tags * log(max(node.chars / links * tags / link_tags, 1)) / log(base + e - 1)


def _inner(node: Node) -> list[Node]:
    return [c for c in node.children if not isinstance(c, str)]


def _article(root: Node) -> list[Node]:
    """The subtree that holds the article, behind its headline if that stands elsewhere."""
    order = _measure(root, Node.outside)
    doubtful = [node for node in order if node.names and DOUBTFUL_NAMES.search(node.names)]
    thin = {id(node) for node in doubtful if _density(node, root) < _density(root, root)}
    if thin:
        order = _measure(root, lambda node: id(node) in thin)
    for node in order:
        node.density = _density(node, root)
    best = max(reversed(order), key=lambda node: sum(c.density for c in _inner(node)))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    top = best
    for below, node in zip(path, path[1:]):
        # Further up, other parts as dense as the whole way to the body belong to the article, as does all of <article>.
        if node.tag in ("article", "main") or any(c is not below and c.density >= threshold > 0 for c in _inner(node)):
            top = node
        if node.tag == "article":
            break
    before = order[::-1]  # parents first, later children before earlier ones
    within, stack = set(), [top]
    while stack:
        node = stack.pop()
        within.add(id(node))
        stack.extend(_inner(node))
    if any(node.tag == "h1" and id(node) in within for node in order):
        return [top]
    headline = next((node for node in before[before.index(top) + 1:] if node.tag == "h1" and node.chars), None)
    return [headline, top] if headline else [top]


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, single spaces within; empty if there is none."""
    builder = TreeBuilder()
    html = html or ""
    # A tag that the page breaks off is no text. The parser would read on from each such tag to the end.
    broken = BROKEN_TAG.search(html, html.rfind(">") + 1)
    builder.feed(html[:broken.start()] if broken else html)
    builder.close()
    blocks, line = [], []
    stack: list = _article(builder.root)[::-1]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append("".join(line))
            line.clear()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag in BLOCKS:
            stack += [None, *reversed(part.children), None]
        else:
            stack += [" ", *reversed(part.children), " "] if part.tag in ("br", "td", "th") else part.children[::-1]
    blocks.append("".join(line))
    return "\n".join(text for text in (" ".join(block.split()) for block in blocks) if text)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The columns of ``pages`` but for ``html_col``, with the main ``text`` of the page and its ``n_chars``.

    Pages are read whole. Null and empty pages, and pages without an article, give an empty text.
    """
    clash = [c for c in pages.columns if c.lower() in ("text", "n_chars") and c != html_col]
    out = map_texts(pages.drop(*clash), html_col, "text string", lambda: lambda pages: [[main_text(p) for p in pages]])
    return out.withColumn("n_chars", F.length("text").cast("long"))
