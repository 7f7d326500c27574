"""Parse HTML, including malformed markup, into a tree of block elements and text lines."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a text line if `text` is set. Inline markup counts toward its line."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    children: list[int] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Return a page's nodes in document order, starting with the body. Parents precede children.

    Scripts, styles, form controls and hidden elements are skipped.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    if builder.rawdata.startswith("<") and builder.rawdata[1:2].strip():
        builder.rawdata = ""  # The page was truncated inside a tag or a comment.
    builder.close()
    builder.end_line()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        # Stack of open elements: (tag, enclosing block index, is hidden, is inside a link).
        self._open = [("body", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._line: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1][2]:
                self.end_line()
            return
        if tag in BLOCK_TAGS and not self._open[-1][2]:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.nodes[self._open[-1][1]].tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        elif tag == self._open[-1][0] and (
            tag in IMPLIED_END_TAGS or tag in ("a", "p")
        ):
            self.handle_endtag(tag)
        attributes = {name: value or "" for name, value in attrs}
        _, block, hidden, in_link = self._open[-1]
        hidden = hidden or tag in SKIPPED_TAGS or _is_hidden(attributes)
        if tag == "a" and "href" in attributes and not hidden:
            in_link = True
            self._links += 1
        elif tag in BLOCK_TAGS and not hidden:
            self.end_line()
            names = " ".join(
                attributes[name]
                for name in ("role", "class", "id")
                if name in attributes
            )
            block = self._add(Node(tag, block, names))
        self._open.append((tag, block, hidden, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_line()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        _, _, hidden, in_link = self._open[-1]
        if not hidden:
            self._line.append(data)
            if in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the text buffered since the last block boundary into the tree."""
        if text := " ".join("".join(self._line).split()):
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                self._links,
                self._links,
            )
            self._add(Node("", self._open[-1][1], "", text, *counts))
        self._line.clear()
        self._link_chars = self._links = 0

    def _add(self, node: Node) -> int:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)
        return len(self.nodes) - 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )
