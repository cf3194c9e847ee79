"""Tests for main-text extraction, using synthetic pages with varied layouts and known articles."""

import html
import re

import pytest

from tests.llm.support import run_corpus_sql, generate_text, sort_rows
from venuelens.llm import queries
from venuelens.llm.main_text import extract_main_text
from venuelens.sources.tables import create_small_df

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 30)
ARTICLE = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a>' for n in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 200)}</p></div>" for n in range(3)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>{NOISE}</footer></article><aside>{NOISE}</aside></main><footer>{NOISE}</footer>""",
    "named boxes": f"""<div id="topMenu">{NOISE}</div><div class="cookie-notice">{NOISE}</div>
        <div class="post">{ARTICLE_HTML}</div><div id=comments>{COMMENTS_HTML}</div>""",
    "nameless boxes": f"""<div>{LINKS_HTML}</div><div>{NOISE}</div><div>{ARTICLE_HTML}</div>
        <div><h3>About</h3><p>{NOISE}</p></div><div>{NOISE}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{NOISE}<tr><td>{NOISE}</table>",
    "flat": f"<p>Welcome</p>{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<p>(c) Someone</p>",
    "interrupted": f"""<div><h1>Title</h1><p>{FIRST}</p><div class="ad-slot">{NOISE}</div>
        <p>Yes.</p>{LINKS_HTML}<form><label>{NOISE}</label><input></form><p>{SECOND}<p>End.</div>""",
    "sections": f"""<article><header><h1><a href="/">Title</a></h1></header>
        <section><p>{FIRST}</section><section>Yes.</section>
        <div><div><p>{SECOND}</div></div>End.</article><article>{NOISE}</article>""",
    "boxes as paragraphs": f"""<div><h1>Title</h1><div>{FIRST}</div><div>Yes.</div>
        <div>{SECOND}</div><div>End.</div></div><div>{NOISE}</div>""",
    "parts under a headline": f"""<div><h1>Title</h1><div><p>{FIRST}<p>Yes.</div>
        <div><p>{SECOND}<p>End.</div><div><div>{NOISE}</div></div></div>""",
    "misleading names": f"""<main><header><h1>Title</h1></header>
        <div class="post has-comments tag-social">{BODY}<p role=alert>{NOISE}</div></main>""",
    "closing table": f"""<div><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}
        <table><tr><td>End.</table></div><div>{NOISE}</div>""",
    "headline apart": f"<div><h1>Title</h1></div><div class=text>{BODY}</div><div>{NOISE}</div>",
    "wrapped": f"""<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div>
        <div class="sidebar">{NOISE * 9}</div></div></form>""",
    "code and hidden": f"""<title>{NOISE}</title><SCRIPT>if (a<b) x = "</p>{NOISE}"</SCRIPT>
        <div data-x="a>b">{ARTICLE_HTML}<!-- <p>{NOISE}</p> --><p hidden>{NOISE}</p><style>p {{}}</style>
        <p style="display: none">{NOISE}</p><svg/></div>""",
    "broken": f"</div></p><H1>Title</H1><p><b>{FIRST}<br><p>Yes.</i><p>{SECOND}<br>End.<a href='",
}


def extract_texts(spark, pages: list[str | None]) -> list[str]:
    rows = [(i, page, "old", 7) for i, page in enumerate(pages)]
    result_df = extract_main_text(
        create_small_df(spark, rows, "n int, html string, text string, x int")
    )
    assert result_df.columns == ["n", "html", "text", "x"]
    return [row.text for row in result_df.orderBy("n").collect()]


def test_extracts_article_from_every_layout(spark):
    actual = dict(zip(LAYOUTS, extract_texts(spark, [*LAYOUTS.values()]), strict=True))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE)


def test_extraction_spans_different_containers_until_text_density_drops(spark):
    intro = [generate_text(4, 40), generate_text(5, 40)]
    intro_html = "<div class=intro><p>{}<p>{}</div>".format(*intro)
    body_html = f"<div class=text>{BODY}</div>"
    title_html = "<h1>Title</h1>"
    body = ARTICLE.split("\n")[1:]
    cases = {
        f"<main>{title_html}{intro_html}{body_html}</main>": [*intro, *body],
        f"{title_html}<section>{intro_html}</section><div>Photo</div>{body_html}": [
            *intro,
            "Photo",
            *body,
        ],
        f"<main>{title_html}{intro_html}<article>{BODY}</article></main>": [
            *intro,
            *body,
        ],
        f"{title_html}{body_html}{intro_html}<div class=more>{NOISE}</div>": [
            *body,
            *intro,
            NOISE,
        ],
        f"{title_html}{body_html}{intro_html}{body_html}": [*body, *intro, *body],
        f"{title_html}{body_html}{LINKS_HTML}{intro_html}": body,
        f"{intro_html}<div>{ARTICLE_HTML}</div>": body,
        f"<main>{title_html}{body_html}</main>{intro_html}": body,
    }
    assert extract_texts(spark, [*cases]) == [
        "\n".join(["Title", *lines]) for lines in cases.values()
    ]


def test_decodes_html_entities_and_normalizes_whitespace(spark):
    page = "<p> a&amp;b &lt;p&gt;\n\t&#233;&#x4E2D;&nbsp;"
    page += " un<b>bro</b>ken <a>link</a> 1 < 2 &amp;lt;"
    assert extract_texts(spark, [page]) == ["a&b <p> é中 unbroken link 1 < 2 &lt;"]


def test_handles_edge_case_pages_and_rejects_invalid_window(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOISE}</nav>{LINKS_HTML}", ""),
        ("bare text", "bare text"),
        ("bare text", "bare text"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("kept" + "<a " * 50_000, "kept"),
        ("kept" + "<script <!--" * 50_000, "kept"),
        (f"<p>{FIRST}" * 5_000, "\n".join([FIRST] * 5_000)),
    ]
    assert extract_texts(spark, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert extract_texts(spark, []) == []
    with pytest.raises(ValueError):
        extract_main_text(create_small_df(spark, [], "html string"), window=0)


def test_page_main_text_query_matches_article_content(spark, data_dir):
    expected = []
    for page_id, url, page in run_corpus_sql(
        data_dir, "SELECT page_id, url, html FROM pages"
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_main_text(spark, data_dir)) == sort_rows(expected)
