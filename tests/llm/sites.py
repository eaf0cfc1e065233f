"""Synthetic web pages with known article text, randomly assembled from common page sections."""

from __future__ import annotations

import html
import random

WORDS = "the of and a to harbour boats weather crew nets tide morning northern fishing returned café R&D 1<2".split()

# How a page labels its sections: with semantic elements, with descriptive class names, or not at all.
MARKUP_STYLES = ("semantic", "named", "unnamed")

# HTML tag and descriptive class names for each section type.
_SECTION_MARKUP = {
    "header": ("header", ["header", "site-header", "masthead"]),
    "menu": ("nav", ["menu", "navbar", "main-nav"]),
    "notice": ("div", ["cookie-notice", "gdpr", "consent", "alert"]),
    "article": ("article", ["post", "content", "entry", "story"]),
    "advert": ("div", ["ad", "sponsored", "promo-box"]),
    "sidebar": ("aside", ["sidebar", "rail", "aside", "widget-area"]),
    "related": ("aside", ["related", "recommended", "more-stories"]),
    "comments": ("section", ["comments", "responses", "comment-list"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
}


class SyntheticPage:
    """A generated page, with its HTML in `markup` and the expected article text in `lines`."""

    def __init__(self, style: str, seed: int):
        self._style = style
        self._random = random.Random(seed)
        self.lines = []
        self.markup = (
            f"<!DOCTYPE html><title>{self._text(4)}</title><body>{self._body()}"
        )

    def _body(self) -> str:
        header = self._part(
            "header",
            f"<a href=/>{self._text(2)}</a>{self._maybe(f'<p>{self._text(6)}</p>')}",
        )
        header += self._part("menu", self._links(1))
        notice = self._part(
            "notice", f"<p>{self._text(25)}</p>{self._maybe('<button>Agree</button>')}"
        )
        related = self._part("related", f"<h3>{self._text(2)}</h3>{self._links(7)}")
        content = self._article() + self._maybe(related) + self._maybe(self._comments())
        about = self._maybe(f"<p>{self._text(25)}</p>")
        columns = [
            content,
            self._maybe(
                self._part(
                    "sidebar", f"<h3>{self._text(2)}</h3>{about}{self._links(4)}"
                )
            ),
        ]
        self._random.shuffle(columns)
        grid = self._random.choice(
            [
                "{}{}",
                "<div><div>{}</div><div>{}</div></div>",
                "<table><tr><td>{}<td>{}</table>",
            ]
        )
        footer = self._part(
            "footer",
            f"{self._maybe(self._links(1))}<p>&copy; 2026 {self._text(12)}</p>",
        )
        prefix, suffix = self._random.choice([("", ""), (notice, ""), ("", notice)])
        return (
            prefix
            + header
            + self._maybe(self._advert())
            + grid.format(*columns)
            + footer
            + suffix
        )

    def _article(self) -> str:
        headline = self._line("h1", 7)
        blocks = [
            self._paragraph(),
            *[self._block() for _ in range(self._random.choice([0, 1, 3, 6, 20]))],
        ]
        split_index = self._random.randint(1, len(blocks))
        parts = (
            "".join(blocks[:split_index]),
            self._maybe(self._advert()),
            "".join(blocks[split_index:]),
        )
        body = self._random.choice(
            ["{}{}{}", "<div>{}{}{}</div>", "<div>{}</div>{}<div>{}</div>"]
        ).format(*parts)
        return self._part("article", headline + body)

    def _block(self) -> str:
        match self._random.randrange(12):
            case 0:
                return self._line("h2", 4) + self._paragraph()
            case 1:
                return f"<ul>{''.join(self._line('li', 6) for _ in range(4))}</ul>"
            case 2:
                return f"<blockquote>{self._paragraph()}</blockquote>"
            case 3:
                return f"<table>{''.join('<tr>' + self._line('td', 2) + self._line('td', 1) for _ in range(3))}</table>"
        return self._paragraph()

    def _paragraph(self) -> str:
        start = self._text(self._random.choice([5, 20, 40, 90]))
        inline = self._text(2)
        end = self._text(6)
        self.lines.append(html.unescape(f"{start} {inline} {end}."))
        inline = self._random.choice(["{}", "<em>{}</em>", "<a href=/x>{}</a>"]).format(
            inline
        )
        return f"<p>{start}\n  {inline} {end}.</p>"

    def _comments(self) -> str:
        byline = self._random.choice(
            [
                "<a href=/u>{}</a>",
                "<b>{}</b> wrote:",
                "{} <time>today</time>",
                "<b>{}</b>",
            ]
        )
        template = f"<div><div>{byline}</div><p>{{}}</p>{self._maybe('<a href=#reply>Answer</a>')}</div>"
        word_counts = self._random.choices(
            [8, 30, 80], k=self._random.choice([1, 3, 12])
        )
        comments = "".join(
            template.format(self._text(1), self._text(num_words))
            for num_words in word_counts
        )
        form = self._maybe(
            "<form><label>Name <input></label><textarea></textarea><button>Send</button></form>"
        )
        return self._part(
            "comments", self._maybe(f"<h3>{self._text(2)}</h3>") + comments + form
        )

    def _advert(self) -> str:
        return self._part("advert", f"<a href=//shop.example/x>{self._text(10)}</a>")

    def _part(self, section_type: str, content: str) -> str:
        tag, class_names = _SECTION_MARKUP[section_type]
        if self._style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{content}</{tag}>"
        class_name = (
            f"c{self._random.randrange(999)}"
            if self._style == "unnamed"
            else self._random.choice(class_names)
        )
        return f"<div class={class_name}>{content}</div>"

    def _links(self, num_words: int) -> str:
        links = [
            f"<a href=/{i}>{self._text(num_words)}</a>"
            for i in range(self._random.randint(3, 9))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _line(self, tag: str, num_words: int) -> str:
        text = self._text(num_words)
        self.lines.append(html.unescape(text))
        return f"<{tag}>{text}</{tag}>"

    def _text(self, num_words: int) -> str:
        return html.escape(" ".join(self._random.choices(WORDS, k=num_words)))

    def _maybe(self, markup: str) -> str:
        return self._random.choice(["", markup])
