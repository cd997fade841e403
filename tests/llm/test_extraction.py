"""Tests for HTML main text extraction. Inline pages are synthetic, some deliberately malformed."""

import html
import random
import re

import pytest

from tests.support import collect_by_key, collect_rows
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tillbook.llm.queries import page_texts

PROSE = " ".join(["Some words of running text."] * 6)
MENU = "<ul>" + '<li><a href="/">A menu entry</a></li>' * 5 + "</ul>"

PAGES = {
    None: "",
    "": "",
    "<nav>Only furniture</nav><script>'<p>code'</script><!-- <p>note -->": "",
    "Just text, 1 < 2": "Just text, 1 < 2",
    "<P title='a>b'> A&amp;lt;B\n &#233;&nbsp;<b>bo</b>ld<BR>next": "A&lt;B é bold\nnext",
    # Boilerplate inside an article is dropped; its header, lists and short closing text are kept.
    f"""<header>Site</header><div>{PROSE}</div><article class="post tag-cookies"><header><h1>Hi</h1>
    </header><p>{PROSE}<div class="adSlot">Buy</div><ul><li>One<li><a>Two</a></ul><form>Mail</form>
    <p>End.</p><section id="comments"><article><p>{PROSE * 3}</article></section></article>
    <aside>{PROSE}</aside>""": f"Hi\n{PROSE}\nOne\nTwo\nEnd.",
    # Without semantic markup, extraction falls back to word density.
    f"""<div>{MENU}</div><div><h1>Title</h1><p>{PROSE} <a>See</a> {PROSE}</p><p>Bye.</p></div>
    <div>{MENU}<div>All rights reserved</div></div>""": f"Title\n{PROSE} See {PROSE}\nBye.",
    # The headline's container separates the main text from comments and notices with no class or ID.
    f"""<div>{PROSE}</div><div><h1>Title</h1><div>{PROSE}</div><div>Bye.</div>{MENU}</div>
    <div><div><p>{PROSE}</p></div></div>""": f"Title\n{PROSE}\nBye.",
    f"<table><tr><td>{MENU}<td class=story>{PROSE}<br>By <a>me</a><td>{PROSE}": f"{PROSE}\nBy me",
    f"<article><h1>Brief</h1></article><article><p>{PROSE}</article>": "Brief",
    f"<div class=content-sidebar-wrap><h1>Title</h1><p>{PROSE}</div>": f"Title\n{PROSE}",
    f"<article>A teaser</article><article><p>{PROSE}</article>": PROSE,
    f"<form><main><p hidden>No</p><p>{PROSE}</p></main></form>": PROSE,
    f"<p>{PROSE}<script>never closed": PROSE,
    "<p>&#" + "9" * 5000 + ";": "\ufffd",
    "<div>" * 20_000 + "deep" + "</p>" * 20_000 + "<a " * 20_000: "deep",
    "<article>" + f"<p>{PROSE}" * 10_000: "\n".join([PROSE] * 10_000),
}


@pytest.fixture(scope="module")
def sample_pages(spark, sample_corpus):
    return read_corpus_table(spark, sample_corpus, "pages")


def test_extracts_exact_article_text_from_sample_pages(
    spark, sample_corpus, sample_pages
):
    def extract_article(page: str) -> tuple[str, int]:
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return text, len(text)

    expected = {
        page_id: extract_article(page)
        for page_id, page in collect_rows(sample_pages, "page_id", "html")
    }
    assert (
        collect_by_key(page_texts(spark, sample_corpus), "page_id", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize("examples", [0, 250])
def test_handles_varied_layouts_and_malformed_html(spark, sample_pages, examples):
    weights = fit_token_weights(label_by_markup(sample_pages.limit(examples)))
    assert all(
        (weight > 0) == ("word" in kind) for kind, weight in weights.by_kind().items()
    )
    pages_df = spark.createDataFrame(
        [(page, 1) for page in [*PAGES, None]], "html string, text int"
    )
    extracted = [
        text for (text,) in collect_rows(extract_main_text(pages_df, weights), "text")
    ]
    assert extracted == [*PAGES.values(), ""]
    assert extract_main_text(pages_df.limit(0), weights).isEmpty()


@pytest.mark.parametrize("examples", [0, 250])
def test_merges_lead_and_body_from_sibling_containers(spark, sample_pages, examples):
    weights = fit_token_weights(label_by_markup(sample_pages.limit(examples)))
    containers = [
        "<div>{}</div>",
        "<div class=post>{}</div>",
        "<main>{}</main>",
        "<article>{}</article>",
    ]
    bodies = [
        (f"<p>{PROSE}</p>", 1),
        (f"<p>{PROSE}</p>", 3),
        (f"<div>{PROSE}</div>", 3),
    ]
    lead = f"<h1>Title</h1><p>{PROSE}</p>"
    expected = {
        f"{MENU}{container.format(lead)}<div>{block * n}</div>{MENU}": "Title"
        + f"\n{PROSE}" * (n + 1)
        for container in containers
        for block, n in bodies
    }
    expected |= {
        f"{container.format(lead)}<p>All rights reserved": f"Title\n{PROSE}"
        for container in containers
    }
    pages_df = spark.createDataFrame([(page,) for page in expected], "html string")
    assert (
        collect_by_key(extract_main_text(pages_df, weights), "html", "text") == expected
    )


def test_learns_content_tags_from_labelled_pages(spark):
    recipe = (
        f"<p>{PROSE}</p><ul><li>Salt</li><li>Flour</li></ul>",
        f"{PROSE}\nSalt\nFlour",
    )
    pages_df = spark.createDataFrame([recipe] * 50, "html string, text string")
    assert extract_main_text(pages_df, TokenWeights()).first().text == PROSE
    assert (
        extract_main_text(pages_df, fit_token_weights(pages_df)).first().text
        == recipe[1]
    )


def test_max_subarray_matches_brute_force_and_returns_first_on_ties():
    rng = random.Random(0)
    for size in range(40):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        sums = [
            sum(scores[start:stop])
            for stop in range(size + 1)
            for start in range(stop + 1)
        ]
        assert sum(scores[find_max_subarray(scores)]) == max(sums)
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)
