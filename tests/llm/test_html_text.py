"""Tests for HTML main text extraction. All pages here are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm.html_text import composite_density, extract_main_text, main_text
from listenlake.llm.queries import page_main_texts
from tests.llm.samples import check_and_collect, with_colliding_columns
from tests.llm.sites import SyntheticPage
from tests.support import read_exported_rows, create_df

PARAGRAPHS = [
    f"Paragraph {i} tells of the harbour, its boats and the weather. " * 3 + "End."
    for i in range(5)
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENT_TEXT = "A reader writes at length about something else entirely. " * 9
COOKIE_NOTICE_HTML = (
    "<div>We use small files to remember your visit. By staying you agree.</div>"
)
POST_HTML = f"<div><h1>News</h1>{ARTICLE_HTML}</div>"
COMMENT_HTML = f'<div class="x7"><div><a href="/u">kim</a> 3 days ago</div><p>{COMMENT_TEXT}</p><a href="#">Answer</a></div>'

LAYOUTS = {
    "semantic": f"<header>The Daily Tide</header><nav>{LINKS_HTML}</nav><main><article><header><h1>News</h1></header>"
    f"{ARTICLE_HTML}<footer>Filed under boats</footer></article><aside>{COMMENT_TEXT}</aside></main><footer>{COMMENT_TEXT}</footer>",
    "unlabelled": f"<div>{LINKS_HTML}</div>{COOKIE_NOTICE_HTML}<div><div><h1>News</h1>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div>"
    "<div>2026</div>",
    "headline apart": f"{LINKS_HTML}<div><h1>News</h1><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></div>{COOKIE_NOTICE_HTML}",
    "table": f"<table><tr><td colspan=2>{LINKS_HTML}<tr><td>{LINKS_HTML}<td><h1>News</h1>{ARTICLE_HTML}<tr><td>All rights kept</table>",
    "long comments": f"{LINKS_HTML}<div class=post><h1>News</h1>{ARTICLE_HTML}</div><div id=readerComments>"
    + f"<article><p>{COMMENT_TEXT}</p></article>" * 9,
    "wrapped in a form": f'<form><div class="has-sidebar">{LINKS_HTML}<div><h1>News</h1>{ARTICLE_HTML}</div></div></form>',
    "advert within": f"{LINKS_HTML}<div><h1>News</h1>"
    + ARTICLE_HTML.replace(
        "</p>",
        f'</p><div class="ad-slot">Buy now</div><form>Your name <input></form>{LINKS_HTML}',
        2,
    ),
    "two parts": f"{LINKS_HTML}<div><div><h1>News</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>{LINKS_HTML}"
    f"<div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}<p>{PARAGRAPHS[4]}</div></div>{LINKS_HTML}",
    "line breaks": f"{LINKS_HTML}<div><h1>News</h1>{'<br><br>'.join(PARAGRAPHS)}</div>{COOKIE_NOTICE_HTML}",
    "teasers": f"<article><h2><a href=/>Other</a></h2><p>Read on.</p></article><div><h1>News</h1>{ARTICLE_HTML}</div>{LINKS_HTML}",
    "unlabelled comments that outweigh it": f"{LINKS_HTML}<div>{POST_HTML}<div>{COMMENT_HTML * 14}</div></div>",
    "unlabelled comments in main": f"{LINKS_HTML}<main>{POST_HTML}<div>{COMMENT_HTML * 3}</div></main>",
    "timed comments": f"{LINKS_HTML}<main>{POST_HTML}<ol>"
    + f"<li><p>kim <time>today</time><p>{COMMENT_TEXT}" * 9,
    "headed comments": f"<article><h1>News</h1>{ARTICLE_HTML}<h2>Comments (2)</h2><h3>kim</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}",
    "nested articles": f"<article><h1>News</h1>{ARTICLE_HTML}<section>"
    + f"<article><p>{COMMENT_TEXT}</p></article>" * 3,
    "linked site name": f"<h1><a href='/'>The Daily Tide</a></h1>{LINKS_HTML}<div><h2>News</h2>{ARTICLE_HTML}</div>",
    "site name above its menu": f"<div><h1>The Daily Tide</h1>{LINKS_HTML}</div><div><h2>News</h2>{ARTICLE_HTML}</div>",
    "header of a post": f"{LINKS_HTML}<div><div class=entry-header><h1>News</h1></div><div>{ARTICLE_HTML}</div></div>",
    "two headers": f"<header><h1>Tide</h1>{LINKS_HTML}</header><div><header><h1>News</h1></header><div>{ARTICLE_HTML}</div></div>",
    "wrapper named after its sidebar": f"{LINKS_HTML}<div class=content-sidebar-wrap><div><h2>News</h2>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{LINKS_HTML}</div></div>",
    "short article in such a wrapper": f"<div class=sidebar-right><article><h1>News</h1>{ARTICLE_HTML}</article></div>"
    f"<div class=comments>{COMMENT_HTML * 30}</div>",
    "inline advert": f"{LINKS_HTML}<div><h1>News</h1>{ARTICLE_HTML}<span class=advert>Buy now</span></div>",
    "field outside a form": f"{LINKS_HTML}<div><h1>News</h1>{ARTICLE_HTML}<label>Your name <input></label></div>",
    "flat": f"{LINKS_HTML}<h1>News</h1>{ARTICLE_HTML}<div>&copy; 2026 The Daily Tide. <a href=/p>Privacy</a></div>",
    "paragraph of links": f"{LINKS_HTML}<div><h1>News</h1>{ARTICLE_HTML}<p>"
    + "<a href=/a>Share</a> | " * 3,
    "further stories": f"{LINKS_HTML}<div><h1>News</h1>{ARTICLE_HTML}<div><h3>More stories</h3>{LINKS_HTML}</div></div>",
    "long notice": f"<div><p>{COMMENT_TEXT * 4}</p></div>{LINKS_HTML}<article><h1>News</h1>{ARTICLE_HTML}</article>",
    "long notice with a button": f"<div><p>{COMMENT_TEXT * 4}</p><button>Agree</button></div>{LINKS_HTML}{POST_HTML}",
    "attributed comments": f"<main>{POST_HTML}<div>"
    + f"<div><b>kim</b> wrote:<p>{COMMENT_TEXT}</p></div>" * 4,
    "dated comments": f"{POST_HTML}<div>"
    + f"<div><span>kim</span> <span>2024-03-01</span><p>{COMMENT_TEXT}</p></div>" * 9,
    "comments under linked names": f"{POST_HTML}<div>"
    + f"<div><a href=/u>kim</a><p>{COMMENT_TEXT}</p></div>" * 14,
    "grid of teasers": f"<main>{POST_HTML}<div>"
    + f"<div><h3><a href=/x>Other</a></h3><p>{COMMENT_TEXT}</p></div>" * 6,
    "longer article beside it": f"<main><article><h1>News</h1>{ARTICLE_HTML}</article><article><p>{COMMENT_TEXT * 6}</article>",
    "longer prose beside it": f"<article><h2>News</h2>{ARTICLE_HTML}</article><div>"
    + f"<p>{COMMENT_TEXT}" * 9,
    "headline as permalink": f"{LINKS_HTML}<div><h1><a href=/news>News</a></h1><div>{ARTICLE_HTML}</div></div>",
    "other labels": f"<main><h1>News</h1>{ARTICLE_HTML}<p itemprop=comment>{COMMENT_TEXT}<p aria-label=Advertisement>{COMMENT_TEXT}",
    "joined names": f"<main><h1>News</h1>{ARTICLE_HTML}<div id=commentlist>{COMMENT_TEXT}</div><div class=adbox>Buy</div>",
    "custom elements": f"<main><h1>News</h1>{ARTICLE_HTML}<cookie-banner>Agree</cookie-banner><amp-ad>Buy</amp-ad>",
    "long notice above an undeclared article": f"<div><p>{COMMENT_TEXT * 4}</p></div>{LINKS_HTML}{POST_HTML}",
    "lone paragraph beside it": f"{LINKS_HTML}{POST_HTML}<div class=x1><h3>About</h3><p>{COMMENT_TEXT}</p></div>",
    "closing notice and copyright": f"{POST_HTML}<div><p>&copy; {COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</p><button>Agree</button>",
    "comments under bare names": f"{POST_HTML}<div>"
    + f"<div><b>kim</b><p>{COMMENT_TEXT}</p></div>" * 9,
    "one comment": f"{POST_HTML}<div><div><div>kim</div><p>{COMMENT_TEXT * 4}</p><a href=#>Answer</a></div></div>",
    "a box for each paragraph": f"{LINKS_HTML}<div><div class=x1><h1>News</h1><p>{PARAGRAPHS[0]}</div>"
    + "".join(f"<div class=x2><p>{paragraph}</div>" for paragraph in PARAGRAPHS[1:]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == ["News", *PARAGRAPHS]


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text", "just text"),
        (
            "<p>a &amp; b &lt;i&gt; &#233;&#x1F642;&nbsp;&amp;amp; &am</p>",
            "a & b <i> é🙂 &amp; &am",
        ),
        (
            "<P>un<B>bro</B>ken <a href=x title='>'>link</a>\n\t1 < 2</P>",
            "unbroken link 1 < 2",
        ),
        (
            '<p>a<script>s = "</p><p>no"</script>b<!-- <p>no -->c<span hidden>no</span></p>',
            "abc",
        ),
        (
            "<article><p><b>one<br><p>two</div></span><p>three<a href='cut",
            "one\ntwo\nthree",
        ),
        (
            "<article>before<p>inside</p>after<ul><li>x<li>y</ul></article>",
            "before\ninside\nafter\nx\ny",
        ),
        ("<![weird]><?xml x?><p>kept<!-- never closed <p>lost", "kept"),
        pytest.param("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb", id="overlong reference"),
        (
            '<div class="post has-comments tag-cookies"><p>kept</div><div class="post-comments"><p>lost',
            "kept",
        ),
        (f"<nav>{LINKS_HTML}</nav><footer>{COMMENT_TEXT}</footer>", ""),
    ],
)
def test_extracts_block_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "part, lines",
    [
        (
            "<section><h2>One</h2><p>a</p></section><section><h2>Two</h2><p>b</p></section>",
            ["One", "a", "Two", "b"],
        ),
        (
            "<ul><li><a href=/a>Boats</a> cost 3<li><a href=/b>Nets</a> cost 2</ul>",
            ["Boats cost 3", "Nets cost 2"],
        ),
        (
            "<h2>Comments on the plan</h2><p>Few came.",
            ["Comments on the plan", "Few came."],
        ),
        ("<h2>Comments</h2><p>First!<h2>Outlook</h2><p>Fair.", ["Outlook", "Fair."]),
        ("<p><a href=/r>The whole report</a></p>", ["The whole report"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        ("<div><b>2024-03-01</b><p>Launch.</div>" * 2, ["2024-03-01", "Launch."] * 2),
        (
            "<div><h2><a href=/net>A net</a></h2><p>Strong.</div>" * 2,
            ["A net", "Strong."] * 2,
        ),
        (
            "<section aria-label='The far side of the bay'><p>Rocks.</section>",
            ["Rocks."],
        ),
        (
            "<p>Copyright is hard to enforce at sea.",
            ["Copyright is hard to enforce at sea."],
        ),
    ],
)
def test_keeps_article_text_resembling_boilerplate(part, lines):
    assert main_text(f"{LINKS_HTML}<div><h1>News</h1>{ARTICLE_HTML}{part}</div>").split(
        "\n"
    ) == ["News", *PARAGRAPHS, *lines]


@pytest.mark.parametrize(
    "sequel, lines",
    [
        ("<div><p>The end.</div>", ["The end."]),
        ("<div><ul><li>Nets<li>Ropes</ul></div>", ["Nets", "Ropes"]),
        ("<blockquote>Fair winds.</blockquote>", ["Fair winds."]),
    ],
)
def test_keeps_short_trailing_block_in_separate_container(sequel, lines):
    page = f"{LINKS_HTML}<div><h1>News</h1><div>{ARTICLE_HTML}</div>{sequel}</div>{COOKIE_NOTICE_HTML}"
    assert main_text(page).split("\n") == ["News", *PARAGRAPHS, *lines]


@pytest.mark.parametrize("label", ["Why now?", "Step one:", "How the boats came home"])
def test_labelled_sections_after_intro_are_not_classified_as_comments(label):
    page = (
        f"{LINKS_HTML}<div>{POST_HTML}<div>"
        + f"<div><b>{label}</b><p>{COMMENT_TEXT}</p></div>" * 3
    )
    assert main_text(page).split("\n") == [
        "News",
        *PARAGRAPHS,
        *[label, COMMENT_TEXT.strip()] * 3,
    ]


@pytest.mark.parametrize(
    "style, least_exact", [("semantic", 1), ("named", 0.95), ("unnamed", 0.85)]
)
def test_meets_exact_match_and_recall_thresholds_on_random_pages(style, least_exact):
    pages = [SyntheticPage(style, seed) for seed in range(10_000, 10_500)]
    results = [(main_text(page.markup).split("\n"), page.lines) for page in pages]
    assert sum(actual == expected for actual, expected in results) >= least_exact * len(
        pages
    )
    assert sum(
        set(actual) >= set(expected) for actual, expected in results
    ) >= 0.99 * len(pages)


def test_keeps_comments_when_page_has_no_other_content():
    assert (
        main_text(f"{LINKS_HTML}<div><h1>Forum</h1>{COMMENT_HTML * 3}</div>").count(
            COMMENT_TEXT.strip()
        )
        == 3
    )


TAGS = "a article b button div form h1 h2 header li main p table time ul".split()
HTML_FRAGMENTS = [
    *map("<{}>".format, TAGS),
    *map("</{}>".format, TAGS),
    "<a href=/x>",
    "<br>",
    " ",
    "Comments",
    "© 1",
    "word",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10, max_size=60))
def test_malformed_html_yields_trimmed_lines_without_markup(fragments):
    text = main_text("".join(fragments))
    assert "<" not in text and all(
        line and line == " ".join(line.split()) for line in text.splitlines()
    )


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2) / math.log(base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.25) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<",
        "<div>" * 20_000 + "deep",
        "<p>word" * 30_000,
        "<a " * 50_000,
        "<p>same",
        "<p>same",
    ]
    expected_texts = [
        "",
        "",
        "<",
        "deep",
        "\n".join(["word"] * 30_000),
        "",
        "same",
        "same",
    ]
    df = with_colliding_columns(
        create_df(
            spark,
            "n int, html string, text int",
            [(*row, 0) for row in enumerate(pages)],
        )
    )
    assert check_and_collect(extract_main_text(df), "n", "text") == list(
        enumerate(expected_texts)
    )
    assert extract_main_text(df.limit(0)).collect() == []


def test_query_returns_exactly_the_article_element(spark, typical):
    expected = []
    for page in read_exported_rows(typical, "pages"):
        blocks = re.split(
            "<p>|</h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                [
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ],
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_main_texts(spark, typical).collect()) == sorted(expected)
