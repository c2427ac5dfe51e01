"""Tests for main text extraction on synthetic HTML pages in several layouts."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from ratingyard.llm.html_text import extract_main_text, parse_main_text, page_main_texts
from tests.build import create_df, collect_rows
from tests.llm.build import generate_text, add_conflicting_columns

RNG = random.Random(3)
BLOCKS = [
    "A title",
    generate_text(RNG, 60),
    "Short.",
    generate_text(RNG, 90),
    "Thanks.",
]
COMMENT_TEXT = generate_text(RNG, 70)
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = f"<div><b>Someone</b><p>{COMMENT_TEXT}</p></div>" * 4

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header>{TITLE}By me"
    f"</header>{PARAGRAPHS}<footer>Tags</footer></article><aside>{COMMENT_TEXT}</aside><footer>c</footer>",
    "named": f'<div class="cookieNotice">{COMMENT_TEXT}</div><div id="post">{TITLE}<div class="ad-box">'
    f'{COMMENT_TEXT}</div>{PARAGRAPHS}</div><div id="comments">{COMMENTS}</div>',
    "unnamed": f"<div>{LINKS}</div><div>{TITLE}{PARAGRAPHS}</div><div>{LINKS}</div>"
    f"<div><h3>4 remarks</h3>{COMMENTS}</div>",
    "title outside": f'<div>{LINKS}</div>{TITLE}<div class="text">{PARAGRAPHS}</div><div>c</div>',
    "sections": f"{LINKS}<main>{TITLE}<section><p>{BLOCKS[1]}<p>{BLOCKS[2]}</section>"
    f"<section><p>{BLOCKS[3]}</section><p>{BLOCKS[4]}</main><div>c</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{PARAGRAPHS}</table><div>c</div>",
    "line breaks": f"{LINKS}<div>{'<br> <br>'.join(BLOCKS)}</div>{LINKS}",
    "page in a form": f'<body class="sidebar"><form>{LINKS}<div>{TITLE}{PARAGRAPHS}</div></form>',
    "hidden": f'<div>{TITLE}<p hidden>{COMMENT_TEXT}</p>{PARAGRAPHS}<span style="display: none">x</span>'
    f"<form><p>{COMMENT_TEXT}</p><button>Go</button></form><script>a='</p>'</script></div>",
    "link left open": f'<div><a href="/">Home</div><div>{TITLE}{PARAGRAPHS}</div>',
    "menu links left open": f'<ul><li><a href="/">Home<li><a href="/b">B</ul>{TITLE}{PARAGRAPHS}',
    "button left open": f"<form><button><div>Go</div></form><div>{TITLE}{PARAGRAPHS}</div>",
    "hidden span left open": f"<div><span hidden><div>x</div>{COMMENT_TEXT}</div>{TITLE}{PARAGRAPHS}",
    "comments as articles": f"<article>{TITLE}{PARAGRAPHS}<article><p>{COMMENT_TEXT}</p></article>"
    f"<article><b>Someone</b><p>{COMMENT_TEXT * 4}</p></article></article>",
    "article in an article": f"<article><article>{TITLE}{PARAGRAPHS}</article></article>",
    "body as an article": f"<article>{TITLE}<article>{PARAGRAPHS}</article></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


SPLIT_LAYOUTS = {
    "unnamed wrappers": "<div>{title}<div>{first}</div><div>{second}</div></div>",
    "lead and body": '{title}<div class="lead">{first}</div><div class="body">{second}</div>',
    "title in the lead": '<div class="lead">{title}{first}</div><div><div>{second}</div></div>',
    "advert between": '<div>{title}<div>{first}</div><p class="ad">Buy<div>{second}</div></div>',
    "rest in a wrapper": "<div>{title}{first}<div>{second}</div></div>",
    "lead in a wrapper": "<div>{title}<div>{first}</div>{second}</div>",
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
@pytest.mark.parametrize("sizes", [(60, 60, 60, 60), (15, 15, 200, 200)])
def test_extracts_article_split_across_containers_without_boilerplate(layout, sizes):
    rng = random.Random(5)
    texts = [generate_text(rng, size) for size in sizes]
    first, second = (
        "<p>{}</p><p>{}</p>".format(*half) for half in (texts[:2], texts[2:])
    )
    article = SPLIT_LAYOUTS[layout].format(title=TITLE, first=first, second=second)
    for page in (
        article,
        f"{LINKS}{article}<div>c</div>",
        f"{article}{LINKS}<div>{COMMENTS}</div>",
    ):
        assert parse_main_text(page).split("\n\n") == [BLOCKS[0], *texts]


def test_handles_html_edge_cases(spark):
    expected = [
        ("<p> a&amp;b\n<i>c</i>d<br>&#x1F600; &lt;p&gt;", "a&b cd 😀 <p>"),
        ("bare text", "bare text"),
        ("bare text", "bare text"),
        ("<p>a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
        ("</div></p><![odd]><p>kept", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>many words</p>" * 30_000, "\n\n".join(["many words"] * 30_000)),
        (f"<title>t</title><nav>{LINKS}</nav><footer>c</footer>", ""),
        ("", ""),
        (None, ""),
    ]
    rows = [(page_id, page) for page_id, (page, _) in enumerate(expected)]
    pages = add_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows), "text"
    )
    actual = sorted(collect_rows(extract_main_text(pages), "page_id", "text"))
    assert [text for _, text in actual] == [text for _, text in expected]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    actual = collect_rows(
        page_main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert sorted(actual) == sorted(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )


def test_fuzzed_markup_does_not_raise():
    rng = random.Random(4)
    fragments = [
        fragment
        for page in LAYOUTS.values()
        for fragment in re.findall("<[^>]*>|[^<]{1,40}", page)
    ]
    fragments += [
        "<",
        ">",
        "<!--",
        "<![",
        "<?",
        "&#",
        "&#xD800;",
        "\0",
        '"',
        "<a href",
        "<svg/>",
    ] * 5
    for _ in range(2_000):
        text = parse_main_text("".join(rng.choices(fragments, k=rng.randrange(60))))
        assert all(block == " ".join(block.split()) for block in text.split("\n\n"))
