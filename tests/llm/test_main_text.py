"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from tablewright.llm.queries import page_main_text, read_table
from tests.llm.corpus import collect_multiset, replace_random_words, frame, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
TITLE = prose(1, 6)
FIRST = prose(2, 45)
SECOND = prose(3, 60)
BOILERPLATE_TEXT = prose(4, 25, "south")
MENU_HTML = "".join(f'<li><a href="/{n}">{prose(n, 2, "south")}</a>' for n in range(6))
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><main><article>{ARTICLE_HTML}</article>"
    f"<section><p>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</p></section></main><aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>",
    "classes": f'<div id="topBar"><ul>{MENU_HTML}</ul></div><div class="cookie-notice"><p>{BOILERPLATE_TEXT}</p></div>'
    f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{f"<div><p>{BOILERPLATE_TEXT}</p></div>" * 9}</div>',
    "no hints": f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div><p>{BOILERPLATE_TEXT}</p></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{TITLE}<br>{FIRST}<br><br>{SECOND}<tr><td>{prose(5, 8, 'south')}</table>",
    "interrupted": f'<article><header><h1>{TITLE}</h1></header><div class="ad slot"><a href="#">{BOILERPLATE_TEXT}</a></div>'
    f"<p>{FIRST}<form><label>{BOILERPLATE_TEXT}</label><input></form><p hidden>{BOILERPLATE_TEXT}"
    f"<p>{SECOND}<footer>{BOILERPLATE_TEXT}</footer></article>",
    "wrapped": f'<form id="page"><div class="with-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{BOILERPLATE_TEXT}</div></div></form>',
    "teasers": f"<div>{ARTICLE_HTML}</div><div><article><h3><a href=/a>{BOILERPLATE_TEXT}</a></h3><p>{prose(6, 5)}</p></article></div>",
    "scripts": f'<title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><article>{ARTICLE_HTML}<script>"</p>{BOILERPLATE_TEXT}"</script><!-- <p>x -->',
}


@pytest.fixture(scope="module")
def learned(spark, sample_root):
    return fit_token_weights(read_table(spark, str(sample_root / "sf0.01"), "pages"))


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    subarray_sums = [
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    ]
    assert sum(scores[start:stop]) == max(subarray_sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == (0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, learned):
    for weights in (learned, TokenWeights()):
        assert (
            extract_page_text(LAYOUTS[layout], weights) == f"{TITLE} {FIRST} {SECOND}"
        )


def test_words_score_positive_and_tags_negative(learned):
    assert learned.counts and all(
        (learned[key] < 0) == (key[1] in ("open", "close")) for key in learned.counts
    )


def test_training_on_labelled_pages_changes_extraction(spark):
    def make_page(tag, n):
        article = f"<h1>{prose(n, 30)}</h1><p>{prose(-n, 30)}</p>"
        return f"<div><{tag}>{article}</{tag}><address>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</address></div>"

    weights = fit_token_weights(
        frame(
            spark,
            [(n, None, make_page("article", n)) for n in range(1, 900)],
            PAGES_SCHEMA,
        )
    )
    assert BOILERPLATE_TEXT in extract_page_text(make_page("div", 1), TokenWeights())
    assert (
        extract_page_text(make_page("div", 1), weights)
        == f"{prose(1, 30)} {prose(-1, 30)}"
    )


def test_trains_on_label_column_without_semantic_tags(spark):
    def make_page(n):
        article = f"<h1>{prose(n, 30)}</h1><p>{prose(-n, 30)}</p>"
        return f"<div><div>{article}</div><address>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</address></div>"

    def fit_weights(rows):
        return fit_token_weights(
            frame(spark, rows, "html string, story string"), label="story"
        )

    weights = fit_weights(
        [
            (
                make_page(n),
                replace_random_words(f"{prose(n, 30)}\n{prose(-n, 30)}", n, 2),
            )
            for n in range(1, 900)
        ]
    )
    assert BOILERPLATE_TEXT in extract_page_text(make_page(1000), TokenWeights())
    assert (
        extract_page_text(make_page(1000), weights)
        == f"{prose(1000, 30)} {prose(-1000, 30)}"
    )

    invalid_rows = [
        (make_page(1), None),
        (make_page(2), ""),
        (make_page(3), prose(3, 30, "east")),
        (None, FIRST),
        (None, None),
    ]
    semantic_page = LAYOUTS["interrupted"]
    assert (
        fit_weights([*invalid_rows, (semantic_page, None)]).counts
        == fit_weights([(semantic_page, f"{TITLE} {FIRST} {SECOND}")]).counts
        != {}
    )


def test_sampling_ignores_unlabelled_pages_and_keeps_all_manual_labels(spark):
    def fit_counts(rows, max_pages):
        pages = frame(spark, rows, "html string, story string")
        return fit_token_weights(pages, label="story", max_pages=max_pages).counts

    def count_positive_examples(counts, element):
        return sum(
            in_text
            for key, (in_text, _) in counts.items()
            if key[:3] == ("near", "words", element)
        )

    manually_labelled = [
        (f"<pre>{prose(n, 30)}</pre>", prose(n, 30)) for n in range(70)
    ]
    tag_labelled = [(f"<MAIN\nid=a><p>{FIRST}</p></MAIN>", None)]
    unlabelled = [(f"<main-menu><p>{prose(n, 10)}</p>", None) for n in range(3000)]
    counts = fit_counts(
        [*manually_labelled, *manually_labelled, *tag_labelled, *unlabelled],
        max_pages=50,
    )
    assert (
        count_positive_examples(counts, "pre"),
        count_positive_examples(counts, "p"),
    ) == (70, 1)


def test_decodes_html_entities_and_splits_words_only_on_block_tags():
    page = f"<main><h1>a<b>b</b> &amp;lt; &#233;&#x4E2D;</h1><p>1 < 2\n\t<i title='>'>c</i>&nbsp;d<br>&#{'9' * 5000};"
    assert extract_page_text(page, TokenWeights()) == "ab &lt; é中 1 < 2 c d �"


@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <article> <nav> <a </ <!-- <script> <li> = " > x &'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments), TokenWeights())
    assert text == " ".join(text.split())


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(7, 100_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<nav>{BOILERPLATE_TEXT}</nav>"),
        (4, "u", "<div>" * 20_000 + long_text),
        *[(5, "u", LAYOUTS["semantic"])] * 2,
    ]
    pages = frame(spark, rows, PAGES_SCHEMA)
    expected_texts = ["", "", "", long_text, *[f"{TITLE} {FIRST} {SECOND}"] * 2]
    result = extract_main_text(pages, fit_token_weights(pages))
    assert collect_multiset(result, *result.columns) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_rows(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages, fit_token_weights(pages)).collect() == []


def test_extracts_sample_articles_with_and_without_article_tag(
    spark, sample_root, learned
):
    sf_dir = str(sample_root / "sf0.001")
    pages = {
        row.page_id: row.html for row in read_table(spark, sf_dir, "pages").collect()
    }
    for row in page_main_text(spark, sf_dir).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
        assert (
            extract_page_text(pages[row.page_id].replace("article>", "div>"), learned)
            == row.text
        )
