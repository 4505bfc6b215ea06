"""Tests for main text extraction on synthetic HTML pages with known article text."""

import html
import random

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_df_with_ids, generate_words, table
from thermotide.llm.html_extraction import (
    ContentModel,
    fit_content_model,
    self_labelled_pages,
    with_main_text,
)
from thermotide.llm.html_tokens import LINK_WORDS, WORDS

PAGES_SCHEMA = "page_id long, html string"

LAYOUTS = {
    "semantic": """<header><h1>{noise}</h1></header><nav>{links}</nav><main><article><header>
        <h1>{title}</h1></header>{first}<aside>{noise}</aside>{rest}<footer>{noise}</footer>
        </article><section id="comments"><article><p>{talk}</p></article></section></main>""",
    "classes": """<div class="cookie-notice"><p>{noise}</div><div id="topMenu">{links}</div>
        <div class="page has-sidebar"><div class="post-body"><h1>{title}</h1>{first}
        <div class="ad-slot">{noise}{links}</div>{rest}</div><div class="sidebar">{talk}</div></div>
        <div class="comment-list"><p>{talk}</p></div><div>{noise}</div>""",
    "one big form": """<form action="/"><div class="menu">{links}</div><h1>{title}</h1>{first}{rest}
        <div class="footer">{noise}</div></form>""",
    "interrupted": """<ARTICLE data-x='a>b'><H1>{title}</H1><div class="share">{links}</div>{first}
        <form><label>{noise}</label><input></form><p hidden>{noise}</p><!-- <p>{noise}</p> -->
        <script>if (a < b) write("</p>{noise}")</script>{rest}</ARTICLE><div><p>{talk}</p></div>""",
    "no hints": """<table><tr><td>{links}</td></tr></table><div><div><h1>{title}</h1>{first}{rest}
        </div></div><div>{links}</div><div><div>All rights reserved</div></div>""",
}


def generate_page(rng, layout):
    title, noise, comments = (
        " ".join(generate_words(rng, count)) for count in (rng.randint(1, 6), 12, 150)
    )
    blocks = [
        " ".join(generate_words(rng, count)) + " <&>"
        for count in (60, rng.randint(1, 40), 30)
    ] + ["End."]
    first, *rest = (f"<p>\n {html.escape(block)}</p>" for block in blocks)
    links = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in generate_words(rng, 20)
    )
    body = LAYOUTS[layout].format(
        title=title,
        first=first,
        rest="".join(rest),
        noise=noise,
        talk=comments,
        links=f"<ul>{links}</ul>",
    )
    head = f"<!DOCTYPE html><head><title>{noise}</title><style>p {{ margin: 0 }}</style></head>"
    return f"{head}<body>{body}</body>", "\n".join([title, *blocks])


@pytest.fixture(scope="module", params=["prior", "hand labels", "own markup"])
def model(request, spark):
    rng = random.Random(0)
    pages = [generate_page(rng, layout) for layout in list(LAYOUTS) * 30]
    if request.param == "hand labels":
        return fit_content_model(
            table(spark, "html string, text string", [*pages, (None, None)])
        )
    if request.param == "own markup":
        return fit_content_model(
            self_labelled_pages(make_df_with_ids(spark, dict(pages), PAGES_SCHEMA))
        )
    return ContentModel()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_held_out_pages(model, layout):
    rng = random.Random(1)
    for page, article in (generate_page(rng, layout) for _ in range(20)):
        assert model.main_text(page) == article


TITLE_WRAPPER = '<div class="post-title"><h1>{title}</h1></div>'
FRAGMENTED_LAYOUTS = {
    "title wrapper": TITLE_WRAPPER + '<div class="post-body">{first}{rest}</div>',
    "nameless body": TITLE_WRAPPER + "<div><div>{first}{rest}</div></div>",
    "two articles": """<article><h1>{title}</h1>{first}</article><div class="ad">Buy now</div>
        <article>{rest}</article>""",
    "nameless sequel": "<article><h1>{title}</h1>{first}</article><div>{rest}</div>",
    "nameless opening": '<h1>{title}</h1>{first}<div class="story">{rest}</div>',
}


def generate_fragmented_page(rng, layout):
    title, *blocks = (
        " ".join(generate_words(rng, count)) for count in (2, *[100] * 20)
    )
    paragraphs = [f"<p>{block}</p>" for block in blocks]
    split_index = rng.randint(1, 18)
    body = FRAGMENTED_LAYOUTS[layout].format(
        title=title,
        first="".join(paragraphs[:split_index]),
        rest="".join(paragraphs[split_index:]),
    )
    links = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in generate_words(rng, 20)
    )
    page = f"<body><ul>{links}</ul>{body}<ul>{links}</ul><div>All rights reserved</div></body>"
    return page, "\n".join([title, *blocks])


@pytest.mark.parametrize("layout", FRAGMENTED_LAYOUTS)
def test_extracts_full_article_split_across_elements(model, layout):
    rng = random.Random(2)
    for page, article in (generate_fragmented_page(rng, layout) for _ in range(10)):
        assert model.main_text(page).split("\n") == article.split("\n")


def test_self_labelling_learns_body_when_only_title_is_marked_up(spark):
    rng = random.Random(3)
    (page, article), *train_pages = (
        generate_fragmented_page(rng, "nameless body") for _ in range(20)
    )
    model = fit_content_model(
        self_labelled_pages(make_df_with_ids(spark, dict(train_pages), PAGES_SCHEMA))
    )
    assert model.main_text(page).split("\n") == article.split("\n")


def test_only_word_tokens_have_positive_weights(model):
    assert all(
        (weight > 0) == (kind in (WORDS, LINK_WORDS))
        for (_, kind), weight in model.weights.items()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p>un<b>broken</b> <i>words</i>,\t\n here<br>next<p>open",
            "unbroken words, here\nnext\nopen",
        ),
        (
            "<article>&lt;p&gt; &#233;&#xE9;&eacute; &amp;amp; &amp &nope; 1 < 2",
            "<p> ééé &amp; & &nope; 1 < 2",
        ),
        (
            "<p><a href='/'>Linked words</a> open this longer block of plain text",
            "Linked words open this longer block of plain text",
        ),
        (
            "<article><p class=ad>buy<p>kept<ul><li>one<li>two</ul></b></div>",
            "kept\none\ntwo",
        ),
        ("<article>cut off in a <a href='x", "cut off in a"),
        (f"<article>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("no markup at all", "no markup at all"),
        ("<p>same size</p>" + "<div></div>" * 50 + "<p>also two</p>", "same size"),
        ("<nav>only a menu</nav><footer>and a footer</footer><script>never closed", ""),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(model, page, text):
    assert model.main_text(page) == text


def test_training_on_labels_corrects_prior_model_errors(spark):
    def generate_poem(rng):
        lines = [" ".join(generate_words(rng, 3)) for _ in range(12)]
        return "".join(f"<div>{line}</div>" for line in lines), "\n".join(lines)

    rng = random.Random(0)
    model = fit_content_model(
        table(
            spark, "html string, text string", [generate_poem(rng) for _ in range(20)]
        )
    )
    page, text = generate_poem(rng)
    assert model.main_text(page) == text != ContentModel().main_text(page)


def test_handles_large_deeply_nested_null_and_duplicate_pages(spark):
    large_page = "<article>" + "<p>\N{CYCLONE} line</p>" * 60_000
    rows = [
        (1, large_page),
        (2, "<div>" * 50_000 + "deep"),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "<" * 9),
    ]
    result_df = with_main_text(
        corpus.with_conflicting_columns(table(spark, PAGES_SCHEMA, rows), "text"),
        ContentModel(),
    )
    texts = ["\n".join(["\N{CYCLONE} line"] * 60_000), "deep", "", "", "", "<" * 9]
    expected = [(page_id, text, len(text)) for (page_id, _), text in zip(rows, texts)]
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == expected
    corpus.assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_prior_model_and_no_rows(spark):
    pages_df = table(spark, PAGES_SCHEMA)
    model = fit_content_model(self_labelled_pages(pages_df))
    assert model == ContentModel() and with_main_text(pages_df, model).collect() == []
