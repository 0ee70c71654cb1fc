"""Test template inference and text extraction on synthetic sites with known article text."""

import random
import re
from html import unescape

import pytest

from bondrecon.llm import queries
from bondrecon.llm.html_extraction.page import Page
from bondrecon.llm.html_extraction.slots import get_main_text
from bondrecon.llm.html_extraction.templates import infer_templates, extract_main_text
from bondrecon.llm.tables import read_corpus_table
from tests.llm import corpora
from tests.llm.corpora import prose

PAGE_SCHEMA = "url string, html string, article string"


def make_unlabelled_site(host, num_pages, advert_moves=False):
    """Yield pages with no semantic markup to identify the article."""
    rng = random.Random(host)
    shared_quote = prose(rng, 12)
    for page_index in range(num_pages):
        title = prose(rng, 5)
        paragraphs = (
            [prose(rng, 60) for _ in range(rng.randint(1, 4))]
            if page_index
            else ["Short."]
        )
        paragraphs += [shared_quote] * (page_index % 3 > 0)
        comments = "".join(
            f"<div class=k><div class=u>{prose(rng, 2)}</div><p>{prose(rng, 70)}</p></div>"
            for _ in range(rng.randint(1, 5))
        )
        parts = [
            f"<div class=x>{prose(rng, 8)}</div>",
            f"<div class=y><h2>{title}</h2>{''.join(f'<p>{text}' for text in paragraphs)}"
            "<div class=z>Tell your friends about us</div></div>",
        ]
        body = "".join(reversed(parts) if advert_moves and page_index % 2 else parts)
        boilerplate = "Terms apply. " * 200
        html = (
            f"<body><div class=t>{boilerplate}</div>{body}<div class=c>{comments}</div>"
        )
        yield f"http://{host}/{page_index}", html, " ".join([title, *paragraphs])


def make_near_duplicate_pages(
    host, num_pages, html_template="<div class=y><h2>{}</h2><p>{}</p><p>{}</p></div>"
):
    """Yield pages with the same article body and different headlines."""
    rng = random.Random(f"copies on {host}")
    body = prose(rng, 60), prose(rng, 60)
    for page_index in range(num_pages):
        parts = f"Headline {page_index}", *body
        yield f"http://{host}/c{page_index}", "<nav>Home</nav>" + html_template.format(
            *parts
        ), " ".join(parts)


def assert_articles_extracted(spark, rows):
    pages_df = corpora.with_colliding_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "members"
    )
    result_rows = extract_main_text(pages_df).collect()
    assert len(result_rows) == len(rows)
    assert [row.text for row in result_rows] == [row.article for row in result_rows]
    corpora.assert_colliding_columns_preserved(result_rows)


def test_template_extracts_articles_when_single_page_extraction_fails(spark):
    rows = [
        *make_unlabelled_site("a", 12),
        *make_unlabelled_site("b", 12, advert_moves=True),
    ]
    assert not any(
        get_main_text(Page(html), {}, None) == article for _, html, article in rows
    )
    assert_articles_extracted(spark, rows)


def test_repeating_classes_are_children_of_root_class(spark):
    pages_df = spark.createDataFrame(make_unlabelled_site("a", 12), PAGE_SCHEMA)
    members = infer_templates(pages_df).first().members
    (root,) = (member for member in members if member.token == 0)
    repeating_classes = {
        (member.size, member.parent) for member in members if member.repeats
    }
    assert repeating_classes == {(2, root.class_id), (6, root.class_id)}


def test_handles_nulls_duplicates_and_very_long_pages(spark):
    duplicate_page = (
        "http://c/",
        "<nav>Home</nav><article><p>Same story</p></article>",
        "Same story",
    )
    long_page = (
        "http://d/",
        "<div>" * 3000 + "<p>word</p>" * 30_000,
        " ".join(["word"] * 30_000),
    )
    edge_cases = [
        (None, "<p>a</p>", "a"),
        ("http://e/", None, ""),
        ("", "", ""),
        (None, None, ""),
    ]
    assert_articles_extracted(spark, [*[duplicate_page] * 9, long_page, *edge_cases])


def test_extracts_articles_regardless_of_duplicate_count(spark):
    rows = [
        row
        for num_pages in (7, 8, 1000)
        for row in make_near_duplicate_pages(f"n{num_pages}", num_pages)
    ]
    rows += make_near_duplicate_pages(
        "wrapped", 8, "<div class=y><div class=h><h2>{}</h2></div><p>{}<p>{}</div>"
    )
    rows += make_unlabelled_site("mixed", 12)
    rows += make_near_duplicate_pages(
        "mixed", 20, "<body><div class=y><h2>{}</h2><p>{}<blockquote>{}</div>"
    )
    repeated_text_html = (
        "<article><h1>Song</h1>Refrain<p>A long verse</p>Refrain</article>"
    )
    rows += [
        ("http://exact/", repeated_text_html, "Song Refrain A long verse Refrain")
    ] * 8
    assert_articles_extracted(spark, rows)


def make_site_with_layouts(host, page_counts):
    """Yield pages for one layout per page count, each with its own class names and terms notice."""
    for layout, num_pages in zip("abcd", page_counts):
        for page_index, (_, html, article) in enumerate(
            make_unlabelled_site(f"{host}{layout}", num_pages)
        ):
            html = html.replace("class=", f"class={layout}").replace(
                "Terms", f"Terms {layout}"
            )
            yield f"http://{host}/{layout}{page_index}", html, article


def test_infers_template_for_each_layout_of_a_host(spark):
    rows = [
        *make_site_with_layouts("even", (12, 12, 12)),
        *make_site_with_layouts("uneven", (40, 6, 6)),
    ]
    url, html, article = rows[0]
    variant_html = html.replace("<h2>", "<div class=video>Clip</div><h2>")
    assert_articles_extracted(
        spark, [*rows, (f"{url}v", variant_html, f"Clip {article}")]
    )


def test_templates_apply_to_unseen_pages_with_same_layout(spark):
    rows = list(make_site_with_layouts("even", (12, 12, 12)))
    holdout_rows = rows[5::12]
    train_df = spark.createDataFrame(
        [row for row in rows if row not in holdout_rows], PAGE_SCHEMA
    )
    result_df = extract_main_text(
        spark.createDataFrame(holdout_rows, PAGE_SCHEMA), infer_templates(train_df)
    )
    assert sorted(row.text for row in result_df.collect()) == sorted(
        row[2] for row in holdout_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain 1 < 2 &amp;amp; &#233;&#x41;&nbsp;x", "plain 1 < 2 &amp; éA x"),
        (
            "<title>T</title><script>'</p><p>no'</SCRIPT><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        (
            "<p>un<b>break</b>able<br>line\n\t two<p title='a>b'>next",
            "unbreakable line two next",
        ),
        (
            "<header>h</header><article><header><h1>T</h1>by</header><p>a</article>",
            "T a",
        ),
        (
            "<article>a <span class=ad>b <span>c</span> d</span> e<aside>f</aside></article>",
            "a e",
        ),
        (
            "<article><p>a</p><div id=comments><article>long comment</article></div></article>",
            "a",
        ),
        (
            "<form><main><p>a</p><form><label>b</label></form><p hidden>c</main></form>",
            "a",
        ),
        (
            "<article><ul><li>a<li><a href=/>menu</a></ul><p><a href=/>b</a></article>",
            "a b",
        ),
        ("<article><div class=post-header><h1>T</h1></div><p>a</article>", "T a"),
        (
            "<div><p>lead</p><div>a long box</div></div><div id=q>x</div>",
            "lead a long box",
        ),
        ("<p>a &#" + "9" * 5000 + ";<div " + 'x="' * 50_001, "a \ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_template(html, text):
    assert get_main_text(Page(html), {}, None) == text


def test_sample_page_text_matches_article_element(spark, sample_dir):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    for row in (
        queries.page_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    ):
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)
