"""Extract the main content of web pages using composite text density.

A node's density is its characters per tag, penalised by its proportion of links. The article is
the element with the highest sum of child densities. The minimum density on the path from the body
to that element is the threshold for including other content. See Sun, Song and Liao, "DOM based
content extraction via text density", SIGIR 2011.

Density alone cannot distinguish a long comment or notice from an article, so elements whose markup
identifies them as boilerplate are excluded from both the density sums and the output.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tollgate.llm.frames import map_texts
from tollgate.llm.html_tree import HEADINGS, Node, parse_page

# Tags, and keywords in a role, class or id, that identify boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply responses search share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Body text elements. The article is their container, never one of these elements itself.
CONTENT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# A list or container in the article is a menu if link text exceeds this fraction of its characters.
MAX_LINK_DENSITY = 0.6
# Fraction of the highest density sum that the headline's container needs to count as the article.
MIN_ARTICLE_SHARE = 1 / 4

# Names such as "has-sidebar" describe layout, and digits inside a word indicate a generated name.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*", re.IGNORECASE)
_WORD_BREAK = re.compile(r"(?<!\d)\d{0,2}(?:[\W_]+|$)|(?<=[a-z])(?=[A-Z][a-z]{2})")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from `html`, one block per line.

    Character references are decoded and whitespace within a block is collapsed to one space. A line
    break ends a block. The text is empty if the page is null or has no article. There is no limit
    on page length or depth, and malformed markup is closed on a best-effort basis. No shuffle is
    required.
    """

    def extract(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            yield pa.array(map(main_text, chunk.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts(extract, "string", column="html"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(parse_page(html))
    return "\n".join(page.lines_of(page.article_parts()))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, times a log factor that is large for text and near 0 for links."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = (
        node.chars / max(node.chars - node.link_chars, 1) * link_chars
        + body.link_chars / body.chars * node.chars
    )
    text_to_link_ratio = node.chars / link_chars * tags / max(node.links, 1)
    return (
        node.chars
        / tags
        * math.log(text_to_link_ratio, math.log(link_penalty + math.e))
    )


def _is_headline(node: Node) -> bool:
    return node.tag == "h1" and node.chars > 0 and not node.links


def _is_mostly_links(node: Node) -> bool:
    return node.link_chars > MAX_LINK_DENSITY * node.chars


class _Page:
    """A page's DOM tree with text densities. Nodes are identified by index in document order."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.has_headline = [node.tag in ("h1", "main") for node in nodes]
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            parent = nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.links += node.links
            self.has_headline[node.parent] |= self.has_headline[index]
        self.density = [composite_density(node, nodes[0]) for node in nodes]
        self.density_sum = [0.0] * len(nodes)
        self.is_furniture = [False] * len(nodes)
        self.article_of = [0] * len(nodes)
        for index, node in enumerate(nodes[1:], 1):
            is_article = node.tag == "article"
            self.article_of[index] = (
                index if is_article else self.article_of[node.parent]
            )
            self.is_furniture[index] = self.is_furniture[node.parent] or self._declared(
                index
            )
            if not self.is_furniture[index]:
                self.density_sum[node.parent] += self.density[index]
        self.path = self._path_to(self._densest())
        self.threshold = min(self.density[index] for index in self.path)

    def article_parts(self) -> set[int]:
        """Return the indices of the densest subtree, siblings that continue it and its headline."""
        content_root = self.path[-1]
        if not content_root or self.article_of[content_root]:
            return {self.article_of[content_root]}
        content_node = self.nodes[content_root]
        parts = {content_root}
        for index in self.nodes[content_node.parent].children:
            sibling = self.nodes[index]
            same_markup = (sibling.tag, sibling.names) == (
                content_node.tag,
                content_node.names,
            )
            is_section = same_markup and (
                content_node.tag == "section" or content_node.names != ""
            )
            is_paragraph = content_node.parent > 0 and sibling.tag in CONTENT_TAGS
            if (is_section or is_paragraph) and self.density[index] >= self.threshold:
                parts.add(index)
        if not self.has_headline[content_root]:
            parts.update(self._headline_before(content_root))
        return parts

    def lines_of(self, parts: set[int]) -> Iterator[str]:
        """Yield the lines under `parts` in document order, skipping boilerplate and menus."""
        included = [0 in parts] * len(self.nodes)
        for index, node in enumerate(self.nodes[1:], 1):
            inherited = included[node.parent] and not self._is_menu(index)
            included[index] = (index in parts or inherited) and not self.is_furniture[
                index
            ]
            if included[index] and node.text:
                yield node.text

    def _densest(self) -> int:
        """Return the node with the highest density sum, or its container if it is a paragraph.

        A wrapper or comment thread can outscore a short article, so the headline's container is
        preferred unless plain body text follows it.
        """
        best = self._greatest_sum(range(len(self.nodes)))
        if headline_range := self._headline_box():
            candidate = self._greatest_sum(headline_range)
            meets_threshold = (
                self.density_sum[candidate]
                >= MIN_ARTICLE_SHARE * self.density_sum[best]
            )
            if meets_threshold and not (
                best >= headline_range.stop and self._is_running_text(best)
            ):
                best = candidate
        for index in self._path_to(best):
            if self.nodes[index].tag in CONTENT_TAGS and not self.has_headline[index]:
                return self.nodes[index].parent
        while self.nodes[best].tag in (
            "h1",
            "table",
            "tbody",
            "tr",
        ) or self._is_paragraph(best):
            best = self.nodes[best].parent
        return best

    def _greatest_sum(self, indices: range) -> int:
        return max(indices, key=lambda index: (self.density_sum[index], index))

    def _headline_box(self) -> range:
        """Return the index range of the smallest subtree with a headline and as much other text."""
        for index, node in enumerate(self.nodes):
            if _is_headline(node) and not self.is_furniture[index]:
                for first in reversed(self._path_to(index)[1:]):
                    container, last = self.nodes[first], first
                    if container.chars - 2 * container.link_chars > 2 * node.chars:
                        while self.nodes[last].children:
                            last = self.nodes[last].children[-1]
                        return range(first, last + 1)
        return range(0)

    def _is_running_text(self, index: int) -> bool:
        children = [self.nodes[i] for i in self.nodes[index].children]
        return all(
            child.tag in CONTENT_TAGS and not _is_mostly_links(child)
            for child in children
        )

    def _is_paragraph(self, index: int) -> bool:
        """Check for a single-line container with a matching sibling, below the body's top level."""
        node = self.nodes[index]
        if node.parent <= 0 or node.tags - node.links != 1:
            return False
        siblings = (self.nodes[i] for i in self.nodes[node.parent].children)
        signatures = [(sib.tag, sib.names, sib.tags - sib.links) for sib in siblings]
        return signatures.count((node.tag, node.names, 1)) > 1

    def _path_to(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path[::-1]

    def _declared(self, index: int) -> bool:
        """Check whether an element is marked as boilerplate and is not just an article wrapper."""
        node = self.nodes[index]
        markers = BOILERPLATE_TAGS & {node.tag}
        if node.names:
            words = _WORD_BREAK.split(_LAYOUT_NAME.sub("", node.names))
            markers |= BOILERPLATE_WORDS & {word.lower() for word in words}
        if not markers or not self.has_headline[index]:
            return bool(markers)
        is_article_header = markers == {"header"} and self.article_of[index] > 0
        return not is_article_header and 2 * node.chars <= self.nodes[0].chars

    def _is_menu(self, index: int) -> bool:
        node = self.nodes[index]
        is_container = (
            node.tag in ("div", "dl", "ol", "section", "table", "ul") or node.links > 2
        )
        return is_container and _is_mostly_links(node)

    def _headline_before(self, content_root: int) -> list[int]:
        """Return the last headline before `content_root` in its top-level section, and the lead."""
        first = self.path[1] if len(self.path) > 2 else 1
        for index in range(content_root - 1, first - 1, -1):
            node = self.nodes[index]
            if _is_headline(node) and (len(self.path) > 2 or node.parent == 0):
                lead = (
                    i
                    for i in self.nodes[node.parent].children
                    if index < i < content_root
                )
                return [index, *(i for i in lead if self.nodes[i].tag in CONTENT_TAGS)]
        return []
