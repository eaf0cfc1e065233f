"""Detect HTML boilerplate: the menus, notices, adverts, forms and reader comments around and inside an article.

Text density can't distinguish these from the article when they are written in plain prose. They are instead detected
by tag or role, by keywords in their class or id, or by their DOM structure.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from listenlake.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    SHORT_LINE_LENGTH,
    Node,
    Page,
)

# Tags, ARIA roles and common class or id keywords that mark non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_LAYOUT_KEYWORDS = frozenset("side sidebar widget".split())
_OTHER_KEYWORDS = frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus "
    "foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup related replies "
    "reply share sharing signup social subscribe toolbar topbar".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | _LAYOUT_KEYWORDS | _OTHER_KEYWORDS

_ATTRIBUTE_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Suffixes that are often written without a hyphen, as in adbox or commentlist.
_CONTAINER_SUFFIX = re.compile(r"(?:area|bar|box|list|slot|unit)$")
# Modifiers such as has-sidebar or tag-cookies describe an element's contents or topic, not its role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Common comment section headings in English, French, German and Spanish, with or without a count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|leave a (?:comment|reply)|commentaires?|kommentare?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_ATTRIBUTION = re.compile(r"\b(?:wrote|says|a écrit|schrieb|escribió) ?:$")
_AUTHOR_NAME = re.compile(r"(?:\S+ ){0,2}\S*[^\s.:?!]")
_DATE = re.compile(r"\b\d{1,4}([-./])\d\d?\1\d{2,4}\b|\b\d+ \w+ ago\b")
_COPYRIGHT = re.compile(r"©|copyright\b", re.IGNORECASE)

_CONTAINER_TAGS = frozenset("article div li section".split())

# Text above this link density is treated as a link list.
MAX_LINK_DENSITY = 0.8


def find_boilerplate(page: Page) -> list[bool]:
    """Return a flag per node indicating whether it is boilerplate or has a boilerplate ancestor.

    Outer layout containers are often named after the sidebar they contain. Layout keywords are therefore ignored if
    no prose would remain on a page without article markup.
    """
    flags = _flag_boilerplate(page, _BOILERPLATE_KEYWORDS)
    has_prose = any(
        chars and not (flag or in_link)
        for chars, flag, in_link in zip(page.own_chars, flags, page.in_link)
    )
    if not has_prose and not any(page.in_article):
        flags = _flag_boilerplate(page, _BOILERPLATE_KEYWORDS - _LAYOUT_KEYWORDS)
    for detector in (
        _find_comment_sections,
        _find_comments_and_teasers,
        _find_unmarked_comments,
        _find_notices,
        _find_trailing_boilerplate,
        _find_link_containers,
    ):
        matches = list(detector(page, flags))
        for index in matches:
            flags[index] = True
        flags = page.inherited(flags) if matches else flags
    return flags


def _flag_boilerplate(page: Page, keywords: frozenset[str]) -> list[bool]:
    """Flag boilerplate nodes and their descendants by tag, attributes and keywords.

    Forms and keyword matches are exempt if they wrap the main element, the article, or its headline and text.
    """
    nodes, headlines = page.nodes, page.headlines
    main_content_counts = page.totals(
        [
            node.tag == "main" or (node.is_article and n_headlines > 0)
            for node, n_headlines in zip(nodes, headlines)
        ]
    )
    last_headline = max(
        (index for index, node in enumerate(nodes) if node.tag == "h1"), default=-1
    )
    flags = [False] * len(nodes)
    for index, node in enumerate(nodes):
        if node.tag:
            wraps_content = main_content_counts[index] or (
                headlines[index] and 2 * page.chars[index] > page.chars[0]
            )
            is_article_header = page.in_article[index] or (
                node.parent
                and index < last_headline < node.end
                and 2 * page.link_chars[index] < page.chars[index]
            )
            flags[index] = _is_explicit_boilerplate(node) or (
                not wraps_content
                and _has_boilerplate_keyword(node, keywords, is_article_header)
            )
    return page.inherited(flags)


def _is_explicit_boilerplate(node: Node) -> bool:
    attributes = node.attributes
    return (
        node.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _has_boilerplate_keyword(
    node: Node, keywords: frozenset[str], is_article_header: bool
) -> bool:
    """Check the node's tag and attributes for boilerplate keywords.

    Inline elements only match ad keywords, since a span named `comment` is likely to be highlighted source code.
    """
    tokens = {node.tag}
    if node.attributes or "-" in node.tag:
        tokens.update(_extract_attribute_tokens(node))
    if node.tag not in BLOCK_TAGS and "-" not in node.tag:
        return not tokens.isdisjoint(_AD_KEYWORDS)
    return (
        node.tag == "form"
        or ("header" in tokens and not is_article_header)
        or not tokens.isdisjoint(keywords)
    )


def _extract_attribute_tokens(node: Node) -> Iterator[str]:
    """Yield lowercase tokens from the node's tag, class, itemprop, id and ARIA label.

    Heading ids and labels of three or more words are skipped because they repeat the article's own text.
    """
    label = node.attributes.get("aria-label", "")
    names = [
        node.tag,
        node.attributes.get("class", ""),
        node.attributes.get("itemprop", ""),
    ]
    names += [
        node.attributes.get("id", "") * (node.tag not in HEADING_TAGS),
        label * (label.count(" ") < 2),
    ]
    for token in map(
        str.lower, _ATTRIBUTE_TOKEN.findall(_MODIFIER.sub("", " ".join(names)))
    ):
        yield from (token, _CONTAINER_SUFFIX.sub("", token))


def _find_comment_sections(page: Page, flags: list[bool]) -> Iterator[int]:
    """Yield each comment section heading and its following siblings, up to the next heading of equal or higher rank."""
    open_sections = {}
    for index, node in enumerate(page.nodes):
        if node.tag in HEADING_TAGS and node.tag <= open_sections.get(
            node.parent, node.tag
        ):
            open_sections.pop(node.parent, None)
            is_short = node.tag != "h1" and page.chars[index] <= SHORT_LINE_LENGTH
            if is_short and _COMMENTS_HEADING.fullmatch(page.own_text(index)):
                open_sections[node.parent] = node.tag
        if node.parent in open_sections:
            yield index


def _find_article_start(page: Page, flags: list[bool]) -> tuple[int, int, int]:
    """Return the indices of the headline, the next paragraph and their lowest common ancestor, each 0 if missing.

    If no paragraph follows the headline, fall back to the page's first paragraph, with 0 as the ancestor.
    """
    content_nodes = [
        (index, node.tag)
        for index, node in enumerate(page.nodes)
        if page.chars[index] and not flags[index]
    ]
    headline = next((index for index, tag in content_nodes if tag == "h1"), 0)
    paragraphs = [index for index, tag in content_nodes if tag == "p"] or [0]
    if paragraphs[-1] < headline:
        return headline, paragraphs[0], 0
    first_paragraph = next(index for index in paragraphs if index >= headline)
    return (
        headline,
        first_paragraph,
        next(
            index for index in page.path_to_body(first_paragraph) if index <= headline
        ),
    )


def _find_comments_and_teasers(page: Page, flags: list[bool]) -> Iterator[int]:
    """Yield articles nested in the main article, and repeated containers with bylines, after the first paragraph."""
    nodes = page.nodes
    _, first_paragraph, _ = _find_article_start(page, flags)
    if not first_paragraph:
        return
    in_main_article = page.inherited(
        [
            node.tag == "article" and n_headlines > 0
            for node, n_headlines in zip(nodes, page.headlines)
        ]
    )
    containers_by_kind = defaultdict(list)
    for index, node in enumerate(nodes):
        if (
            node.tag == "article"
            and in_main_article[node.parent]
            and index > first_paragraph
            and not page.headlines[index]
        ):
            yield index
        elif node.tag in _CONTAINER_TAGS and page.chars[index]:
            containers_by_kind[node.kind].append(index)
    for containers in containers_by_kind.values():
        is_apart = (
            containers[0] >= nodes[nodes[first_paragraph].parent].end
            and not in_main_article[containers[0]]
        )
        if (
            len(containers) > 1
            and containers[0] > first_paragraph
            and all(map(partial(_starts_with_byline, page, is_apart), containers))
        ):
            yield from containers


def _starts_with_byline(page: Page, is_apart: bool, box: int) -> bool:
    """Check whether the container `box` starts with a short author or date line followed by more text.

    A bare date or a link to another page could also start an article section, so these only match when the
    container is separate from the article's introduction (`is_apart`).
    """
    block = page.nodes[page.first_texts[box]].block
    text_nodes = page.texts[block]
    if page.headlines[box] or len(text_nodes) > SHORT_LINE_LENGTH:
        return False
    chars = sum(page.chars[index] for index in text_nodes)
    if chars > SHORT_LINE_LENGTH or chars == page.chars[box]:
        return False
    text = page.joined(text_nodes)
    link_chars = sum(
        page.chars[index] for index in text_nodes if page.leads_away[index]
    )
    if is_apart and (link_chars == chars or _DATE.search(text)):
        return True
    has_attribution = (
        0 < link_chars < chars and any(map(str.isdigit, text))
    ) or _ATTRIBUTION.search(text) is not None
    return page.nodes[block].tag not in HEADING_TAGS and (
        has_attribution or any(page.in_time[index] for index in text_nodes)
    )


def _find_unmarked_comments(page: Page, flags: list[bool]) -> Iterator[int]:
    """Yield comments with no clear byline: a name and one paragraph, in a section after the article's introduction.

    After a one-paragraph introduction these containers may be article content, so a reply link or form is also required.
    """
    nodes = page.nodes
    *_, intro = _find_article_start(page, flags)
    article = next(
        (index for index in page.path_to_body(intro) if nodes[index].tag == "article"),
        intro,
    )
    after_article = range(nodes[article].end, len(nodes))
    form_parents = {
        nodes[index].parent for index in after_article if nodes[index].tag == "form"
    }
    containers = [
        index
        for index in after_article
        if nodes[index].tag in _CONTAINER_TAGS and nodes[index].parent in after_article
    ]
    has_article_body = bool(containers) and page.paragraphs(flags)[intro] > 1
    for container in containers:
        children = [child for child in page.children(container) if page.chars[child]]
        has_reply_control = len(children) > 2 or nodes[container].parent in form_parents
        if (
            len(children) > 1
            and (has_article_body or has_reply_control)
            and _is_authored_comment(page, *children)
        ):
            yield container


def _is_authored_comment(page: Page, author: int, paragraph: int, *links: int) -> bool:
    """Check whether the nodes are a short author name (not a heading, label or question), a paragraph and only links."""
    nodes = page.nodes
    if (
        nodes[paragraph].tag != "p"
        or max(page.chars[author], nodes[author].end - author) > SHORT_LINE_LENGTH
    ):
        return False
    is_name = (
        _AUTHOR_NAME.fullmatch(page.joined(range(author, nodes[author].end)))
        is not None
    )
    is_plain_line = nodes[nodes[page.first_texts[author]].block].tag in _CONTAINER_TAGS
    return (
        is_name
        and is_plain_line
        and all(page.link_chars[link] == page.chars[link] for link in links)
    )


def _find_notices(page: Page, flags: list[bool]) -> Iterator[int]:
    """Yield containers with a button or a single paragraph that precede the headline, outside article markup."""
    nodes = page.nodes
    headline, _, intro = _find_article_start(page, flags)
    for node in nodes[:headline]:
        if (
            node.tag == "button"
            and nodes[node.block].end <= headline
            and not page.in_article[node.block]
        ):
            yield node.block
    paragraph_counts = page.paragraphs(flags)
    article_node_counts = page.totals(page.in_article)
    for child, parent in pairwise(page.path_to_body(intro)):
        yield from (
            sibling
            for sibling in page.children(parent)
            if sibling < child
            and paragraph_counts[sibling] == 1
            and not article_node_counts[sibling]
        )


def _find_trailing_boilerplate(page: Page, flags: list[bool]) -> Iterator[int]:
    """Yield the text nodes of trailing copyright lines and single paragraphs with a button, outside article markup."""
    nodes = page.nodes
    *_, intro = _find_article_start(page, flags)
    non_link_chars = [
        chars * (not (flag or in_link))
        for chars, flag, in_link in zip(page.own_chars, flags, page.in_link)
    ]
    blocks = dict.fromkeys(
        node.block
        for node, chars in zip(reversed(nodes), reversed(non_link_chars))
        if chars
    )
    non_link_chars, button_blocks = page.totals(non_link_chars), {
        node.block for node in nodes if node.tag == "button"
    }
    for block in blocks:
        container = block if block in button_blocks else nodes[block].parent
        is_standalone = (
            nodes[block].tag in ("div", "p")
            and container >= nodes[intro].end
            and non_link_chars[container] == non_link_chars[block]
        )
        is_copyright = (
            is_standalone or nodes[block].tag == "div"
        ) and _COPYRIGHT.match(page.own_text(block))
        if page.in_article[block] or not (
            is_copyright or (is_standalone and container in button_blocks)
        ):
            return
        yield from page.texts[block]


def _find_link_containers(page: Page, flags: list[bool]) -> Iterator[int]:
    """Boxes that hold a lesser heading and little else but several links, such as a list of further stories."""
    nodes = page.nodes
    ignored = [
        flag or nodes[node.block].tag in HEADING_TAGS
        for node, flag in zip(nodes, flags)
    ]
    content_chars = [chars * (not flag) for chars, flag in zip(page.own_chars, ignored)]
    non_link_chars = page.totals(
        [chars * (not in_link) for chars, in_link in zip(content_chars, page.in_link)]
    )
    link_counts = page.totals(
        [
            node.is_link and not (flag or nodes[node.block].is_prose)
            for node, flag in zip(nodes, flags)
        ]
    )
    for index, chars in enumerate(page.totals(content_chars)):
        is_container = nodes[index].tag in _CONTAINER_TAGS and not page.headlines[index]
        if (
            is_container
            and link_counts[index] > 1
            and non_link_chars[index]
            < min(link_counts[index], (1 - MAX_LINK_DENSITY) * chars)
        ):
            yield index
