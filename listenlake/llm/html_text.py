"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each node's density is its characters per tag, penalized by the proportion of links. The node with the largest sum
of child densities is the core content node. The minimum density on the path from the body to that node is the
threshold that other subtrees must reach to be searched for additional content.

Density alone can't distinguish an article from an advert or a reader's comment in plain prose. Such boilerplate
(see `html_furniture`) is therefore counted as link text and excluded from the output.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from listenlake.llm.common.frames import to_utf8_bytes
from listenlake.llm.common.tasks import map_values
from listenlake.llm.html_furniture import MAX_LINK_DENSITY, find_boilerplate
from listenlake.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Page

# A dense subtree outside the core content node is included if its density sum exceeds this fraction of the core's.
_MIN_CORE_CONTENT_RATIO = 0.25
# Even a paragraph is treated as a menu if it has at least this many links and no words outside them.
_MIN_MENU_LINKS = 3

# Elements that contain prose, as opposed to layout containers.
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's main content as `text_column`, one line per block, with whitespace collapsed and trimmed.

    Null HTML and boilerplate-only pages produce an empty string. Malformed or truncated markup is parsed on a
    best-effort basis, with no length or depth limit. Rows are processed independently, so no shuffle is needed.
    """
    return pages.withColumn(
        text_column,
        map_values(_main_text_from_bytes, "string", to_utf8_bytes(html_column)),
    )


def main_text(page: str) -> str:
    densities = PageDensities(Page(page))
    return "\n".join(
        line
        for root_id in densities.article_parts()
        for line in densities.lines(root_id)
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized by the proportion of links in both. Zero divisors are clamped to one."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class PageDensities:
    """Text density and sum of child densities for every node in a page."""

    def __init__(self, page: Page):
        self._page, self._nodes = page, page.nodes
        self._is_furniture = find_boilerplate(page)
        is_noise = [
            in_link or is_boilerplate
            for in_link, is_boilerplate in zip(page.in_link, self._is_furniture)
        ]
        self._link_chars = page.totals(
            [chars * noise for chars, noise in zip(page.own_chars, is_noise)]
        )

        # Count only blocks and links as tags, so that inline formatting doesn't lower the density of prose.
        link_mask = [node.is_link for node in page.nodes]
        structural_mask = [
            is_link or node.tag in BLOCK_TAGS
            for node, is_link in zip(page.nodes, link_mask)
        ]
        tags = [
            total - own
            for total, own in zip(page.totals(structural_mask), structural_mask)
        ]
        link_tags = [
            total - own for total, own in zip(page.totals(link_mask), link_mask)
        ]
        link_ratio = self._link_chars[0] / max(page.chars[0], 1)
        node_stats = zip(page.chars, tags, self._link_chars, link_tags)
        self.density = [
            0.0 if noise else composite_density(*stats, link_ratio)
            for stats, noise in zip(node_stats, is_noise)
        ]
        self.density_sum = [0.0] * len(page.nodes)
        for node, density in zip(page.nodes[1:], self.density[1:]):
            self.density_sum[node.parent] += density

    def article_parts(self) -> list[int]:
        """Return the roots of the non-overlapping subtrees that make up the article, in document order."""
        densest = self._densest_in_subtrees()
        path = self._page.path_to_body(densest[self._root()])
        core = path[0]
        threshold = min(self.density[idx] for idx in path)
        scope = next((idx for idx in path if self._nodes[idx].is_article), 0)
        if self._nodes[scope].tag == "article":
            return [scope]

        headline = self._headline(path, scope)
        selected, excluded, idx = (
            {core, *self._loose_text(path, headline)},
            set(self._strays(path, headline)),
            scope,
        )
        min_density_sum = (
            0 if scope else _MIN_CORE_CONTENT_RATIO * self.density_sum[core]
        )
        while idx < self._nodes[scope].end:
            if self.density[idx] < threshold or idx in excluded:
                idx = self._nodes[idx].end
                continue
            if self.density_sum[densest[idx]] > min_density_sum:
                selected.add(densest[idx])
            idx += 1

        outermost = []
        for root_id in sorted(selected):
            if not outermost or root_id >= self._nodes[outermost[-1]].end:
                outermost.append(root_id)
        return outermost

    def lines(self, root_id: int) -> list[str]:
        """Return a subtree's text as one line per block, excluding boilerplate and link lists."""
        text_nodes, blocks_seen = [], 0
        for idx in range(root_id, self._nodes[root_id].end):
            node = self._nodes[idx]
            blocks_seen += node.tag in BLOCK_TAGS
            if node.text and not self._is_furniture[idx]:
                text_nodes.append(((blocks_seen, node.block), idx))
        blocks = (
            [idx for _, idx in group]
            for _, group in groupby(text_nodes, lambda entry: entry[0])
        )
        lines = [
            self._page.joined(text_ids)
            for text_ids in blocks
            if not self._is_list_of_links(text_ids)
        ]
        return [line for line in lines if line]

    def _is_list_of_links(self, text_ids: list[int]) -> bool:
        page = self._page
        link_ids = [idx for idx in text_ids if page.link_chars[idx]]
        if self._nodes[self._nodes[text_ids[0]].block].is_prose:
            non_link_texts = (
                self._nodes[idx].text for idx in text_ids if not page.in_link[idx]
            )
            return len(link_ids) >= _MIN_MENU_LINKS and not any(
                map(str.isalnum, "".join(non_link_texts))
            )
        return sum(page.chars[i] for i in link_ids) > MAX_LINK_DENSITY * sum(
            page.chars[i] for i in text_ids
        )

    def _root(self) -> int:
        """Return the search root: the top heading's nearest article ancestor with paragraph text, or the body."""
        page, nodes = self._page, self._nodes

        def heading_sort_key(idx: int) -> tuple:
            tag = nodes[idx].tag
            return (
                tag,
                page.link_chars[idx] == page.chars[idx],
                tag == "h1" and not page.in_article[idx],
            )

        top_heading = min(
            filter(self._is_heading, range(len(nodes))), key=heading_sort_key, default=0
        )
        content_chars = [
            chars * (not boilerplate)
            for chars, boilerplate in zip(page.own_chars, self._is_furniture)
        ]
        prose_chars = page.totals(
            [
                chars * (nodes[node.block].tag == "p")
                for node, chars in zip(nodes, content_chars)
            ]
        )
        return next(
            (
                idx
                for idx in page.path_to_body(top_heading)
                if nodes[idx].is_article and prose_chars[idx]
            ),
            0,
        )

    def _is_heading(self, idx: int) -> bool:
        """Check whether a node is a content heading. A heading that links to the homepage is the site name instead."""
        page = self._page
        is_candidate = (
            self._nodes[idx].tag in HEADING_TAGS
            and page.chars[idx] > 0
            and not self._is_furniture[idx]
        )
        return is_candidate and not (
            page.link_chars[idx] and page.leads_home[page.first_texts[idx]]
        )

    def _headline(self, path: list[int], scope: int) -> int:
        """Return the last `h1` in or before the core node, or 0 if there is none.

        An `h1` whose branch consists mostly of other links is treated as the site name above a menu, and gives 0.
        """
        page, core = self._page, path[0]
        headings = filter(self._is_heading, range(scope, self._nodes[core].end))
        headline = max(
            (idx for idx in headings if self._nodes[idx].tag == "h1"), default=0
        )
        if scope or headline >= core or headline in path:
            return headline
        branch = min(set(page.path_to_body(headline)) - set(path))
        return (
            0
            if 2 * (page.link_chars[branch] - page.link_chars[headline])
            > page.chars[branch]
            else headline
        )

    def _loose_text(self, path: list[int], headline: int) -> Iterator[int]:
        """Yield the nodes to include with the core node regardless of their length.

        These are the headline and the prose below it, plus any prose and continuation containers within the common
        ancestor of the headline and the core. If the core is a single paragraph, its siblings are also considered.
        """
        nodes = self._nodes
        core = path[0]
        common_ancestor = next(idx for idx in path if idx <= headline)
        container = common_ancestor or nodes[headline].parent
        intro_ids = (
            range(headline, min(nodes[container].end, core))
            if container
            else [headline]
        )
        yield from (idx for idx in intro_ids if self._is_running_text(idx, core))
        for path_id, sibling in self._branches(path):
            in_scope = 0 < common_ancestor <= nodes[sibling].parent or (
                path_id == core and nodes[core].is_prose
            )
            is_continuation = self._is_running_text(sibling, core) or self._is_sequel(
                sibling, path_id
            )
            if in_scope and is_continuation and sibling > headline:
                yield sibling

    def _strays(self, path: list[int], headline: int) -> Iterator[int]:
        """Yield the nodes to exclude regardless of their density.

        These are preceding text and isolated paragraphs outside the common ancestor of the headline and the core.
        """
        page = self._page
        nodes = self._nodes
        common_ancestor = next(idx for idx in path if idx <= headline)
        first_h1 = next(
            (
                i
                for i in range(headline)
                if nodes[i].tag == "h1" and self._is_heading(i)
            ),
            headline,
        )
        outside = [
            (path_id, sibling)
            for path_id, sibling in self._branches(path)
            if path_id <= common_ancestor
        ]
        paragraph_counts = page.paragraphs(self._is_furniture)
        by_kind = Counter()
        for _, sibling in outside:
            by_kind[nodes[sibling].kind] += paragraph_counts[sibling]
        for path_id, sibling in outside:
            continues = (
                by_kind[nodes[sibling].kind] > 1
                or nodes[sibling].is_prose
                or self._is_sequel(sibling, path_id)
            )
            if not (
                page.headlines[sibling]
                or page.in_article[sibling]
                or (continues and sibling > first_h1)
            ):
                yield sibling

    def _branches(self, path: list[int]) -> Iterator[tuple[int, int]]:
        """Yield a (node, sibling) pair for every sibling of each node on the path."""
        for path_id, parent in pairwise(path):
            yield from (
                (path_id, child)
                for child in self._page.children(parent)
                if child != path_id
            )

    def _is_running_text(self, idx: int, core: int) -> bool:
        """Check whether a node is prose. A table or list that contains the core node is treated as layout."""
        return (
            self._nodes[idx].tag in _PROSE_TAGS
            and not idx <= core < self._nodes[idx].end
        )

    def _is_sequel(self, idx: int, sibling: int) -> bool:
        """Check whether a container has the same `kind` as its sibling, starts with prose and has low link density."""
        page, nodes = self._page, self._nodes
        first_child = next(
            (child for child in page.children(idx) if page.chars[child]), idx
        )
        is_same_kind = (
            nodes[idx].kind == nodes[sibling].kind and "id" not in nodes[idx].attributes
        )
        return (
            is_same_kind
            and nodes[first_child].tag in _PROSE_TAGS
            and 3 * page.link_chars[idx] < page.chars[idx]
        )

    def _densest_in_subtrees(self) -> list[int]:
        """Return the block with the largest density sum in each node's subtree. Ties go to the outermost block."""
        densest = list(range(len(self._nodes)))
        for idx in range(len(self._nodes) - 1, 0, -1):
            parent = self._nodes[idx].parent
            best = densest[idx]
            if (
                self._nodes[best].tag in BLOCK_TAGS
                and self.density_sum[best] > self.density_sum[densest[parent]]
            ):
                densest[parent] = best
        return densest


def _main_text_from_bytes(page: bytes) -> str:
    return main_text(page.decode("utf-8-sig", errors="replace"))
