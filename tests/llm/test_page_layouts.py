"""Main text of made-up pages whose article is known, in many layouts."""

import random

import pytest

from dupsift.llm.page_text import extract_main_text, main_text

SENTENCE = "The harbour was quiet, the boats lay still, and nobody had seen the pilot since noon."
PARAGRAPHS = [f"{SENTENCE} Part {i}." for i in range(9)]


def paragraphs(some=PARAGRAPHS):
    return "".join(f"<p>{p}</p>" for p in some)


@pytest.mark.parametrize(
    "attributes",
    [
        'title="the hidden truth about fish"', 'style="overflow: hidden "', 'data-id="comments-7"', 'class="share-price-report"',
        "data-note='a sidebar > menu'", 'class="shareholders promoted"', 'id="header-less"', 'data-hidden="true"', 'alt="nav" class=story',
    ],
)
def test_harmless_attributes_drop_nothing(attributes):
    page = f'<body><div class="site-header">Top</div><div {attributes}>{paragraphs()}</div><footer>End</footer></body>'
    assert main_text(page) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "attributes",
    [
        "hidden", "class='x ad'", 'id="comments-7"', 'class="cookieNotice"', 'class="related-posts"', 'class="main-nav"',
        'role="navigation"', "aria-hidden=true", 'class="share-buttons"', 'CLASS="Site-Footer"', "data-a='>' class=sidebar",
    ],
)
def test_furniture_is_left_out(attributes):
    page = f"<body><div>{paragraphs()}<div {attributes}><p>{SENTENCE} {SENTENCE}</p></div></div></body>"
    assert main_text(page) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 9])
def test_articles_in_rows_are_kept_whole(rows):
    cut = [PARAGRAPHS[i::rows] for i in range(rows)]
    laid_out = "".join(f'<div class="row"><div class="cell">{paragraphs(c)}</div></div>' for c in cut)
    page = f"<body><nav><a href=x>Home</a></nav><div><div>{laid_out}</div></div><footer>End</footer></body>"
    assert main_text(page) == "\n".join(p for c in cut for p in c)


def test_generated_pages_give_back_their_article(spark):
    pick = random.Random(8)
    rows, expected = [], {}
    for page in range(200):
        blocks, html = [], []
        for _ in range(pick.randrange(3, 12)):
            text = " ".join(pick.choice(["sea,", "salt", "<b>wind</b>", "caf&eacute;", "a &lt; b", "<a href=x>tide</a>", "rope\n"]) for _ in range(pick.randrange(12, 60)))
            tag = pick.choice(["p", "p", "p", "blockquote", "h2"])
            html.append(f"<{tag} class='c{pick.randrange(9)}'>{text}</{tag}>")
            for old, new in (("<b>", ""), ("</b>", ""), ("&eacute;", "é"), ("&lt;", "<"), ("<a href=x>", ""), ("</a>", "")):
                text = text.replace(old, new)
            blocks.append(" ".join(text.split()))
            if pick.random() < 0.4:
                html.append(pick.choice(["<aside>By the way, more, and more</aside>", "<div class=ad>Buy, now</div>", "<script>if (a < b) {}</script>", "<form>Name <input></form>", "<!-- note -->"]))
        before = "<header>Site</header><nav><a href=a>A</a></nav>" * pick.randrange(2)
        name = pick.choice(["div", "article", "section", "main"])
        rows.append((page, f"<html><head><title>T</title></head><body>{before}<{name}>{''.join(html)}</{name}><footer>F</footer></body></html>"))
        expected[page] = "\n".join(blocks)
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert {r.page_id: r.text for r in found.collect()} == expected
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
