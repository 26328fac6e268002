"""Tests for main text extraction from web pages. The pages and their user comments are synthetic."""

import html
import re
import time

import pytest
from pyspark.sql.functions import lit

from gaugebook.llm import queries
from gaugebook.llm.html_blocks import split_blocks
from gaugebook.llm.main_text import (
    BAD,
    GOOD,
    LIKELY,
    SHORT,
    classify_blocks,
    extract_main_text,
    reclassify_by_neighbours,
)
from tests.llm.corpus import collect_sorted_by_id
from tests.rows import make_df

SENTENCE = "The river rose in the night, and by the morning it had reached the steps of the mill."
PARAGRAPH = f"{SENTENCE} {SENTENCE}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
PAGES_SCHEMA = "page_id bigint, html string"


def test_ambiguous_blocks_are_reclassified_by_neighbours():
    blocks = split_blocks(
        f"<div>Log in</div>{MENU}<h1>Flood</h1><div><p>{PARAGRAPH}<p>It fell.<p>{PARAGRAPH}<p>The end.</div>"
        f"<div><p>{SENTENCE}</div><div><p>Top</div>{MENU}<p>{SENTENCE}<p>© The Paper"
    )
    initial_labels = classify_blocks(blocks)
    assert initial_labels == [
        SHORT,
        BAD,
        BAD,
        SHORT,
        GOOD,
        SHORT,
        GOOD,
        SHORT,
        LIKELY,
        SHORT,
        BAD,
        BAD,
        LIKELY,
        BAD,
    ]
    assert (
        reclassify_by_neighbours(blocks, initial_labels)
        == [BAD] * 3 + [GOOD] * 6 + [BAD] * 5
    )


def test_extracts_only_article_text(spark):
    boilerplate = (
        f"<header>{PARAGRAPH}</header><nav>{MENU}</nav><div class='cookie-notice'>{PARAGRAPH}</div>"
        f"<aside><article>{PARAGRAPH}</article></aside><form><p>{PARAGRAPH}</form><div hidden>{PARAGRAPH}</div>"
        f"<div id=userComments>{PARAGRAPH}</div><script>var end = '</p>';</script><style>p {{}}</style>"
        f"<footer>{SENTENCE}</footer>"
    )
    expected = {
        f"<title>Site</title>{boilerplate}<article><h1>Flood</h1><p>Yes.</article>{boilerplate}": "Flood Yes.",
        f"{boilerplate}<div class=story><h2>Flood</h2><p>{PARAGRAPH}</div>{boilerplate}": f"Flood {PARAGRAPH}",
        "<article><p>One.<div class=ad>Buy</div><p class=promo>Now<p>Two <span class=share>Post</span>": "One. Two",
        f"<article><header><h1>Flood</h1></header><p>Yes.{MENU}<article>{PARAGRAPH}</article></article>": "Flood Yes.",
        f"<form><div class=sidebar-layout><main><p>Yes.</main><p>{PARAGRAPH}</div></form>": "Yes.",
        "<main><p> a&amp;lt;\n\t&#x1F600;&nbsp;<b>bo</b>ld<br>x <!-- <p>no --></i><td>1 < 2": "a&lt; 😀 bold x 1 < 2",
        f"<article><p>See <a href=/map>the map</a> of it.<pre>a | b</pre>{'<p><b>z' * 5000}": (
            "See the map of it. a | b" + " z" * 5000
        ),
        f"<div>{PARAGRAPH}</div><div><h1>Flood</h1><p>{PARAGRAPH}<p>{PARAGRAPH}{MENU}<p>End.</div><p>{PARAGRAPH}": (
            f"Flood {PARAGRAPH} {PARAGRAPH} End."
        ),
        f"<section><h1>Flood</h1><p>{PARAGRAPH}</section><section><p>{SENTENCE}": f"Flood {PARAGRAPH} {SENTENCE}",
        "<div>" * 5000 + "<![odd]>plain text": "plain text",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        f"<nav>{MENU}</nav>": "",
        "": "",
        None: "",
    }
    pages = make_df(spark, PAGES_SCHEMA, enumerate([*expected] * 2)).withColumn(
        "text", lit(0)
    )
    assert [
        row["text"] for row in collect_sorted_by_id(extract_main_text(pages), "page_id")
    ] == [*expected.values()] * 2
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


STORY = f"<h1>Flood</h1><p>{PARAGRAPH}</p>"
USER_COMMENT = (
    "I was there at the time and it was not as bad as they say in the paper. " * 3
)
TEASER = f"<article><h3>Drought</h3><p>{SENTENCE}</article>"


def main_text(page):
    blocks = split_blocks(page)
    labels = reclassify_by_neighbours(blocks, classify_blocks(blocks))
    return " ".join(
        block.text for block, label in zip(blocks, labels, strict=True) if label == GOOD
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{STORY}</div><div><h3>Your say</h3>{f'<div><b>ann, 3 May</b><p>{USER_COMMENT}</div>' * 3}</div>",
        f"<main><div>{STORY}</div><ol>{f'<li><div><p>{USER_COMMENT}</div><div>by bo</div>' * 2}</ol></main>",
        f"<div>{STORY}{f'<div><div><a href=/ann>ann</a></div><p>{USER_COMMENT}<div>Reply</div></div>' * 2}</div>",
        f"<article>{STORY}<h2>1 Comment</h2><h4>ann</h4><p>{USER_COMMENT}</article>",
        f"<article>{STORY}<div>Advertisement</div></article>",
        f"<p>We use cookies. {USER_COMMENT}</p>{STORY}<p>Sign up for our newsletter. {USER_COMMENT}",
        f"{TEASER}<article>{STORY}</article><div>{TEASER}<article><p>{USER_COMMENT}</article></div>",
        f"<div>{STORY}</div><div>{TEASER}</div>",
    ],
    ids=[
        "thread",
        "signed list",
        "linked bylines",
        "trailer",
        "advert",
        "notices",
        "teasers",
        "only teasers marked",
    ],
)
def test_boilerplate_without_class_or_id_is_removed(page):
    assert main_text(page) == f"Flood {PARAGRAPH}"


@pytest.mark.parametrize(
    "rest",
    [
        f"<div><h2>Day</h2><p>{PARAGRAPH}</div>" * 3,
        f"<div><b>The miller</b><p>{PARAGRAPH}</div>" * 2 + f"<p>{PARAGRAPH}",
        f"<ol>{f'<li><b>Step</b><p>{PARAGRAPH}' * 2}</ol>",
        f"<table>{f'<tr><td>Monday<td>{PARAGRAPH}' * 2}</table>",
        f"<h2>Comments from the mayor</h2><p>{PARAGRAPH}",
    ],
    ids=["sections", "interview", "steps", "table", "heading"],
)
def test_repeated_structures_within_article_are_preserved(rest):
    page = f"<div>{STORY}{rest}</div>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


@pytest.mark.parametrize(
    "layout",
    [
        f"<form id=page>{MENU}<div>{{}}</div><form><p>{USER_COMMENT}</form></form>",
        f"<div class='layout sidebar-right'><div>{{}}</div><div class=sidebar><p>{USER_COMMENT}</div></div>",
        f"<header><h1>The Paper</h1></header><div class=social-layout>{{}}</div><footer>{SENTENCE}</footer>",
        f"<nav>{MENU}<main>{{}}</main><p>{USER_COMMENT}",
    ],
    ids=["form", "named after its sidebar", "below the site's name", "unclosed menu"],
)
def test_article_inside_boilerplate_like_wrapper_is_preserved(layout):
    assert (
        main_text(layout.format(f"{STORY}<p>{PARAGRAPH}</p>"))
        == f"Flood {PARAGRAPH} {PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<div>{STORY}</div><div id=comments><h1>Your say</h1><p>{USER_COMMENT * 9}</div>",
            f"Flood {PARAGRAPH}",
        ),
        (f"<div class=banner><h1>The Paper</h1><p>{SENTENCE}</div>", ""),
        (
            f"<header><h1>The Paper</h1></header><div class=consent><p>{USER_COMMENT * 9}</div>",
            "",
        ),
    ],
    ids=["titled comments", "banner", "long notice"],
)
def test_large_boilerplate_is_not_treated_as_article_wrapper(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("unit", ["<a ", "<!--", "</", "<?", "<![", '<a href="'])
def test_unterminated_markup_is_dropped_in_linear_time(unit):
    start_time = time.process_time()
    assert main_text(f"<p>{PARAGRAPH}{unit * 100_000}") == PARAGRAPH
    assert time.process_time() - start_time < 5


def test_trailing_text_is_preserved():
    assert [main_text(f"<p>Fish {suffix}") for suffix in ("&amp", "&", "<")] == [
        "Fish &",
        "Fish &",
        "Fish <",
    ]


def test_extracted_text_matches_article_on_sample_pages(spark, sample_dir):
    pages = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "pages"), "page_id"
    )
    for page, row in zip(
        pages,
        collect_sorted_by_id(queries.page_texts(spark, sample_dir), "page_id"),
        strict=True,
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
