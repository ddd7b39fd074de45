"""All HTML pages in these tests are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.extraction import extract_main_text, extract_article_text
from tests.llm.corpus import generate_text, with_clashing_columns

ONE, TWO, NOISE = (
    f"{generate_text(n, 15)}, {generate_text(n + 10, 15)}, {generate_text(n + 20, 9)}."
    for n in range(3)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}"
LINKS_HTML = "".join(f"<li><a href='/{n}'>{NOISE}</a>" for n in range(9))
HTML_FRAGMENTS = [" ", *"< > </ <! <![ p div li a td h1 form & # x; , ' = /".split()]


@pytest.mark.parametrize(
    "page",
    [
        f"<title>No</title><nav><ul>{LINKS_HTML}</ul></nav><article>{ARTICLE_HTML}</article><footer>{NOISE}",
        f"<div class='ad'>{NOISE}</div><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<aside>{NOISE}</aside></main>",
        f"<div id=x>{ARTICLE_HTML}</div><div id='readerComments'>{f'<p>{NOISE}</p>' * 30}</div>",
        f"<article>{ARTICLE_HTML}<section class=comments><article><p>{NOISE * 9}</article></section>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{NOISE * 9}</div>",
        f"<div><h1>Title</h1>{ONE}</p>Short.</p>{TWO}</div>",
        f"<form><div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{NOISE}</div>",
        f"<article>{ARTICLE_HTML}<form><label>Mail</label></form><p hidden>{NOISE}<ul>{LINKS_HTML}</ul>",
        f"<script>x='</p>{NOISE}'</script><style>p {{}}</style>{ARTICLE_HTML}<!-- {NOISE} --><a href='",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<article><header><h1>Title</h1></header><section><p>{ONE}<p>Short.</section><p>{TWO}",
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert extract_article_text(page) == ARTICLE_TEXT


def test_includes_similar_siblings_of_top_candidate():
    page = f"<h1>Title</h1><div class=a>{f'<p>{ONE}' * 5}</div><div>Buy</div><div class=a>{TWO}"
    assert extract_article_text(page).split("\n\n") == ["Title", *[ONE] * 5, TWO]


@pytest.mark.parametrize(
    "between, kept",
    [
        (
            "<h2>Subheading</h2><p>Short sentence.</p>",
            ["Subheading", "Short sentence."],
        ),
        ("<p>No full stop</p><p><a href='/'>Read on.</a></p>", ["No full stop"]),
        (
            "<div><h2>Wrapped</h2></div><ul><li>Item</ul><div>Buy</div>",
            ["Wrapped", "Item"],
        ),
        (
            "Bare text<blockquote>Quote</blockquote><p class=ad>Buy.</p>",
            ["Bare text", "Quote"],
        ),
    ],
)
def test_includes_prose_of_any_length_between_article_sections(between, kept):
    page = f"<div class=a>{f'<p>{ONE}' * 5}</div>{between}<div class=a>more</div><h2>Next</h2>"
    assert extract_article_text(page).split("\n\n") == [*[ONE] * 5, *kept, "more"]


@pytest.mark.parametrize("sentence", ["The end.", "« Vraiment ? »", "終わり。"])
def test_includes_short_trailing_sentence_without_links(sentence):
    page = f"<div>{f'<p>{ONE}' * 5}</div><p>{sentence}<p>Top<p>Find out more <a href=/>here</a>."
    assert extract_article_text(page).split("\n\n") == [*[ONE] * 5, sentence]


def test_link_density_outweighs_length():
    teasers = f"<p><a href='/'>{NOISE}</a> more</p>" * 10
    assert (
        extract_article_text(f"<div>{teasers}</div><div>{ARTICLE_HTML}</div>")
        == ARTICLE_TEXT
    )


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt; &#233;&euro;\n\t<b>b<i>c</b>d<br>e <a href=x>f</a><p><li>g</div>"
    assert extract_article_text(page) == "a&lt; é€ bcd e f\n\ng"


def test_prefers_short_article_over_longer_surrounding_text():
    assert (
        extract_article_text(
            f"<div>{NOISE}</div><article><p>Of.</p></article><p>{NOISE}</p>"
        )
        == "Of."
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    blocks = extract_article_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<p><span>", "<li><ul><b>"]
)
def test_deeply_nested_html_is_fully_parsed_in_linear_time(opening):
    start_time = time.process_time()
    assert extract_article_text(f"<article>{opening * 20_000}{ONE}") == ONE
    assert time.process_time() - start_time < 20


def test_extraction_preserves_rows_and_columns(spark):
    long_html = f"<p>{ONE}</p>" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (None, long_html),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted_df = extract_main_text(pages_df.coalesce(2))
    assert extracted_df.columns == [*pages_df.columns, "text"]
    texts = [row.text for row in extracted_df.collect()]
    assert texts == ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n\n".join([ONE] * 5000)]
    assert extract_main_text(pages_df.limit(0)).collect() == []
