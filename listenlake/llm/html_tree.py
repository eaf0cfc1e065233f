"""A lenient HTML parser that builds a flat list of nodes in linear time, without recursion."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Maximum length, in characters, of a short line such as a byline, label or caption.
SHORT_LINE_LENGTH = 80

# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HOMEPAGE_URL = re.compile(r"(?:(?:https?:)?//[^/]*)?/?")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Node:
    """An element, or a text node if `tag` is empty. Its subtree spans from its own index to `end` (exclusive).

    `block` is the index of the nearest enclosing block element, or the node's own index if it is a block.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    end: int
    text: str = ""

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main") or self.attributes.get("role") in (
            "article",
            "main",
        )

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes

    @property
    def is_prose(self) -> bool:
        return self.tag == "p" or self.tag in HEADING_TAGS

    @property
    def kind(self) -> tuple:
        """Grouping key for siblings generated by the same template: parent, tag and first CSS class."""
        return self.parent, self.tag, *self.attributes.get("class", "").split()[:1]


class Page:
    """A parsed page, with subtree statistics and ancestor flags stored in lists parallel to `nodes`."""

    def __init__(self, markup: str):
        self.nodes = nodes = parse(markup)
        self.own_chars = [len(" ".join(node.text.split())) for node in nodes]
        self.in_link = self.inherited([node.is_link for node in nodes])
        self.in_article = self.inherited([node.is_article for node in nodes])
        self.chars = self.totals(self.own_chars)
        self.link_chars = self.totals(
            [chars * in_link for chars, in_link in zip(self.own_chars, self.in_link)]
        )
        self.headlines = self.totals([node.tag == "h1" for node in nodes])

    def totals(self, values: list[int]) -> list[int]:
        """Sum the values over each node's subtree."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.nodes[idx].parent] += totals[idx]
        return totals

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Return, for each node, whether the flag is set on it or on any of its ancestors."""
        flags = list(flags)
        for idx, node in enumerate(self.nodes):
            flags[idx] = flags[idx] or flags[node.parent]
        return flags

    def path_to_body(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def children(self, idx: int) -> Iterator[int]:
        child = idx + 1
        while child < self.nodes[idx].end:
            yield child
            child = self.nodes[child].end

    def paragraphs(self, ignored: list[bool]) -> list[int]:
        """Count the blocks in each node's subtree with more than `SHORT_LINE_LENGTH` characters of non-link text."""
        non_link_chars = [0] * len(self.nodes)
        for node, chars, in_link, is_ignored in zip(
            self.nodes, self.own_chars, self.in_link, ignored
        ):
            if chars and not (in_link or is_ignored):
                non_link_chars[node.block] += chars
        return self.totals([chars > SHORT_LINE_LENGTH for chars in non_link_chars])

    def joined(self, text_ids: Iterable[int]) -> str:
        """Concatenate text nodes into one line, with whitespace collapsed and trimmed."""
        return " ".join("".join(self.nodes[idx].text for idx in text_ids).split())

    def own_text(self, block_id: int) -> str:
        """Return a block's text, excluding nested blocks."""
        return self.joined(self.texts[block_id])

    @cached_property
    def texts(self) -> dict[int, list[int]]:
        """Text node indices, grouped by block."""
        text_ids_by_block = defaultdict(list)
        for idx, node in enumerate(self.nodes):
            if node.text:
                text_ids_by_block[node.block].append(idx)
        return text_ids_by_block

    @cached_property
    def first_texts(self) -> list[int]:
        """For each node, the index of the first non-blank text node at or after it, or 0 if there is none."""
        first_text_ids = [0] * (len(self.nodes) + 1)
        for idx in reversed(range(len(self.nodes))):
            first_text_ids[idx] = (
                idx if self.own_chars[idx] else first_text_ids[idx + 1]
            )
        return first_text_ids

    @cached_property
    def in_time(self) -> list[bool]:
        return self.inherited([node.tag == "time" for node in self.nodes])

    @cached_property
    def leads_away(self) -> list[bool]:
        """For each node, whether it is inside a link to another page."""
        return self.inherited(
            [
                node.is_link and not node.attributes["href"].startswith("#")
                for node in self.nodes
            ]
        )

    @cached_property
    def leads_home(self) -> list[bool]:
        """For each node, whether it is inside a link to a site's homepage."""
        return self.inherited(
            [
                node.is_link and bool(_HOMEPAGE_URL.fullmatch(node.attributes["href"]))
                for node in self.nodes
            ]
        )


def parse(markup: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Comments, scripts, styles and the title are skipped."""
    builder = _TreeBuilder()
    for text, token in _scan(markup):
        if text:
            builder.add(
                "",
                {},
                html.unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                ),
            )
        tag = (token["tag"] or "").lower() if token else ""
        if tag in ("", "html", "head", "body"):
            continue
        if token["closing"]:
            builder.close(tag)
        else:
            builder.open(tag, token["attributes"])
    builder.close("body")
    return builder.nodes


def _scan(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """Tokenize HTML, yielding each text span with the markup token that follows it."""
    position = 0
    while token := _MARKUP.search(markup, position):
        text = markup[position : token.start()]
        position = token.end()
        raw_end_pattern = token["closing"] == "" and _RAW_TEXT_END.get(
            token["tag"].lower()
        )
        if raw_end_pattern and not token["attributes"].endswith("/"):
            position = raw_end_pattern.search(markup, position).end()
        yield text, None if raw_end_pattern else token
    yield markup[position:], None


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", {}, parent=0, block=0, end=1)]
        self._current = 0
        self._open = Counter(body=1)

    def add(self, tag: str, attributes: dict[str, str], text: str = "") -> None:
        idx = len(self.nodes)
        block_id = idx if tag in BLOCK_TAGS else self.nodes[self._current].block
        self.nodes.append(Node(tag, attributes, self._current, block_id, idx + 1, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.close("a")
        elif tag in BLOCK_TAGS and tag != "br":
            while (
                block := self.nodes[self.nodes[self._current].block].tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(block)
        self.add(
            tag,
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            },
        )
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._current = len(self.nodes) - 1
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and its open descendants. Unmatched end tags are ignored."""
        while self._open[tag]:
            node = self.nodes[self._current]
            node.end, self._current = len(self.nodes), node.parent
            self._open[node.tag] -= 1
            if node.tag == tag:
                break
