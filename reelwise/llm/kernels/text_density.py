"""Main content extraction from an HTML page using composite text density (Sun, Song and Liao, 2011)."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# HTML tags grouped by structural role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS
LINK_LIST_TAGS = CONTAINER_TAGS | {"dl", "ol", "table", "ul"}
# Maps a start tag to (the open tags it implicitly closes, the scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, ARIA roles and class/id tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
MIN_PEAK_RATIO = 0.5


class Node:
    """A DOM element with character, tag and link counts aggregated over its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Node | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.holds_title = tag in ("h1", "main")
        self.is_furniture = False
        self.article = self if tag == "article" else parent and parent.article

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent

    def walk(self, should_visit: Callable[[Node], bool]) -> Iterator[Node]:
        """Yield this node and its descendants in document order, pruning subtrees that fail ``should_visit``."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += [
                child
                for child in reversed(node.children)
                if isinstance(child, Node) and should_visit(child)
            ]


class ParsedPage(HTMLParser):
    """Parses a page into ``nodes`` in document order, body first. Handles unclosed and stray tags as browsers do."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node("body", {}, None)]
        self.current, self.n_open = self.nodes[0], {}
        # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in IMPLIED_END_TAGS and any(
            map(self.n_open.get, IMPLIED_END_TAGS[tag][0])
        ):
            tags_to_close, scope = IMPLIED_END_TAGS[tag]
            nearest = next(
                node.tag
                for node in self.current.path()
                if node.tag in tags_to_close or node.tag in scope
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)
        node = Node(tag, dict(attrs), self.current)
        self.nodes.append(node)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current, self.n_open[tag] = node, self.n_open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.n_open.get(tag):
            for node in self.current.path():
                self.n_open[node.tag] -= 1
                if node.tag == tag:
                    self.current = node.parent
                    break

    def handle_data(self, data: str) -> None:
        self.current.children.append(data)


def main_text(html: str | None) -> str:
    """Extract the text of the subtree with the highest density sum, plus comparable subtrees that meet the threshold.

    The threshold is the minimum density on the path from that subtree up to the body.
    """
    nodes = ParsedPage(html or "").nodes
    body = nodes[0]
    _accumulate_counts(nodes)
    for node in nodes:
        node.density = composite_density(node, body)
        node.is_furniture = _is_boilerplate(node, body)
    candidates = list(body.walk(lambda node: not node.is_furniture))
    for node in candidates:
        node.density_sum = _density_sum(node, body)
    peak = _find_container(max(candidates, key=lambda node: node.density_sum))
    threshold = min(node.density for node in peak.path())
    parts = [
        part
        for root in _select_content_nodes(candidates, peak, threshold)
        for part in _iter_text_parts(root, threshold)
    ]
    return b" ".join("".join(parts).encode().split()).decode()


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalized by the share of link characters and link tags relative to the body."""
    return _density_from_counts(
        node.chars, node.link_chars, node.tags, node.link_tags, body
    )


def _density_from_counts(
    chars: int, link_chars: int, tags: int, link_tags: int, body: Node
) -> float:
    if not chars:
        return 0.0
    tags = tags or 1
    link_penalty = (
        chars / (chars - link_chars or 1) * link_chars
        + (body.link_chars or 1) / (body.chars or 1) * chars
    )
    inverse_link_ratio = chars / (link_chars or 1) * tags / (link_tags or 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_penalty + math.e))


def _accumulate_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        if node.tag in NON_CONTENT_TAGS:
            continue
        node.chars += sum(
            len(child.strip()) for child in node.children if isinstance(child, str)
        )
        is_link = node.tag == "a" and "href" in node.attributes
        if is_link:
            node.link_chars = node.chars
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + is_link
            parent.holds_title |= node.holds_title


def _density_sum(node: Node, body: Node) -> float:
    """Sum the densities of a node's non-boilerplate children. For containers, direct text nodes count too."""
    total = 0.0
    for child in node.children:
        if isinstance(child, Node):
            total += 0 if child.is_furniture else child.density
        elif node.tag in CONTAINER_TAGS:
            total += _density_from_counts(len(child.strip()), 0, 0, 0, body)
    return total


def _is_boilerplate(node: Node, body: Node) -> bool:
    """Return whether a node is boilerplate.

    An article's own header is exempt, as is a wrapper that contains the title and most of the page's text.
    """
    attributes = node.attributes
    if (
        node.tag in NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    if node.holds_title and (
        node.article or node.tag not in BOILERPLATE_TAGS and 2 * node.chars > body.chars
    ):
        return False
    if node.tag in BOILERPLATE_TAGS or node.tag == "form":
        return True
    if not attributes:
        return False
    name_tokens = NAME_TOKEN_PATTERN.findall(
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    is_hidden = HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    return is_hidden or not BOILERPLATE_NAMES.isdisjoint(map(str.lower, name_tokens))


def _find_container(node: Node) -> Node:
    """Return the enclosing ``<article>``, or else the nearest container element, starting from the node itself."""
    return node.article or next(
        ancestor for ancestor in node.path() if ancestor.tag in CONTAINER_TAGS
    )


def _select_content_nodes(
    candidates: list[Node], peak: Node, threshold: float
) -> list[Node]:
    """Select the peak node, plus subtrees with a comparable density sum or the same tag and attributes.

    Only nodes that meet the density threshold are traversed. If the peak is an ``<article>``, the page has marked its
    content boundary explicitly, so only other articles can be added.
    """
    max_density_sum = max(node.density_sum for node in candidates)
    selected = {peak}
    for node in candidates[0].walk(
        lambda node: not node.is_furniture and node.density >= threshold
    ):
        matches_peak = peak.attributes.get("class") and (node.tag, node.attributes) == (
            peak.tag,
            peak.attributes,
        )
        if (matches_peak or node.density_sum >= MIN_PEAK_RATIO * max_density_sum) and (
            node.article or not peak.article
        ):
            selected.add(_find_container(node))
    selected -= set(peak.parent.path() if peak.parent else ())
    return [
        node
        for node in candidates[0].walk(lambda node: node.parent not in selected)
        if node in selected
    ]


def _iter_text_parts(root: Node, threshold: float) -> Iterator[str]:
    """Yield a subtree's text with a space around each block, skipping boilerplate and low-density link lists."""
    stack: list[Node | str] = [" ", *reversed(root.children)]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
            continue
        sep = " " if node.tag in BLOCK_TAGS or node.tag == "br" else ""
        is_link_list = (
            node.tag in LINK_LIST_TAGS
            and node.density < threshold
            and 2 * node.link_chars > node.chars
        )
        stack += (
            [sep]
            if node.is_furniture or is_link_list
            else [sep, *reversed(node.children), sep]
        )
