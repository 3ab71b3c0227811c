"""Tests for exact article extraction across several synthetic page layouts."""

import html
import re

import pytest

from claimsieve.functions.rows import create_literal_df
from claimsieve.llm.extraction import PageTemplate, assign_cohorts, extract_main_text
from claimsieve.llm.html_tree import parse_html
from claimsieve.llm.queries import main_texts
from claimsieve.llm.tables import read_pages
from tests.llm.corpus import PAGES_SCHEMA, generate_text, add_conflicting_columns
from tests.support import collect_by_key

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1><p>{noise}</p></header>{body}<div class="share-bar">{noise}</div></article>
        <section id="comments"><article>{comment}</article></section></main><aside>{noise}</aside>
        <form><label>Mail</label>{noise}</form><footer>{notice}</footer>""",
    "named": """<div class="page has-sidebar"><div id="menu">{menu}</div><h1>{title}</h1>
        <div class="post">{body}</div><div class="comment-list"><p>{comment}</p></div></div>
        <div class="cookie-notice">{notice}</div>""",
    "unnamed": """<div><div>{menu}</div><div><p>{notice}</p></div><div><h2>{title}</h2>{body}
        <div>Tell a friend</div><ul><li>{menu}</ul></div><div>{noise}</div></div>""",
    "unnamed_comments": """<div class="x1">{menu}</div><div class="x2"><h1>{title}</h1>{body}</div>
        <div class="x3"><h3>Replies</h3><div class="x4"><b>{noise}</b><p>{comment}</p></div>
        <div class="x4"><b>{noise}</b><p>{noise}</p></div></div>""",
    "comments_inside": """<div class="cookieBar">{noise}</div><article><h1>{title}</h1>{body}
        <div><h4>More</h4>{menu}</div><div><h3>Replies</h3><div><h5>{noise}</h5><p>{comment}</div>
        <div><h5>{noise}</h5><p>{noise}</div></div></article>""",
    "grid": """<div class="row">{menu}</div><div class="row"><div class="col"><h1>{title}</h1>
        <div class="post-body share-enabled">{body}</div></div><div class="col"><div>{noise}</div>
        </div></div><div class="row"><p>{noise}</p></div>""",
    "divs_as_paragraphs": "<div>{menu}</div><div><h1>{title}</h1>{divs}</div><div>{noise}</div>",
    "table": """<form><table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{noise}</table></form>""",
    "flat": "<p>{notice}</p><div>{menu}</div><h1>{title}</h1>{body}<hr><center>Imprint</center>",
}


def page(layout, n, copy_of=None):
    seed = n if copy_of is None else copy_of
    title = generate_text((seed, "title"), 4)
    paragraphs = [generate_text((seed, i), 30) for i in range(1 + seed % 4)]
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        divs="<aside>Buy now</aside>".join(
            f"<div>{paragraph}</div>" for paragraph in paragraphs
        ),
        menu=" | ".join(
            f'<a href="/">{generate_text((n, "menu", i), 2)}</a>' for i in range(20)
        ),
        notice=generate_text("notice", 200),
        noise=generate_text((n, "noise"), 5),
        comment=generate_text((n, "comment"), 150),
    )
    return f"<html><title>t</title><body>{markup}</body></html>", "\n".join(
        [title, *paragraphs]
    )


def extract(spark, rows, **options):
    pages = create_literal_df(spark, rows, PAGES_SCHEMA)
    return collect_by_key(extract_main_text(pages, **options), "text", "page_id")


def assert_extracted_articles(pages):
    """Assert that each ``(markup, text)`` pair yields its text when run in order as one cohort."""
    actual = PageTemplate([parse_html(markup) for markup, _ in pages]).articles()
    assert actual == [text for _, text in pages]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, layout):
    rows = [(n, f"https://example.org/{n}", page(layout, n)[0]) for n in range(40)]
    assert extract(spark, rows, cohort_pages=16) == {
        n: page(layout, n)[1] for n in range(40)
    }


def test_templates_are_learned_per_host(spark):
    urls = [
        "http://a.example/1",
        "https://user@A.example:8080/2",
        "http://b.example/",
        None,
        None,
    ]
    actual = extract(
        spark, [(n, url, page("flat", n)[0]) for n, url in enumerate(urls)]
    )
    assert ["Imprint" in actual[n] for n in range(5)] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_duplicate_pages_keep_shared_article(spark):
    markup, text = page("semantic", 1)
    rows = [(n, "http://example.org/", f"{markup}<!-- {n} -->") for n in range(9)]
    assert set(extract(spark, rows).values()) == {text}


@pytest.mark.parametrize("n_sections", [40, 1_000])
@pytest.mark.parametrize("ending", ["", '<ul><li><a href="/">Top</a></ul>'])
def test_removes_shared_footer_from_long_page_among_short_pages(n_sections, ending):
    pages = [page("flat", n) for n in range(32)]
    sections = [
        (generate_text((n, "h2"), 3), generate_text((n, "p"), 20))
        for n in range(n_sections)
    ]
    extra_html = "".join(f"<h2>{title}</h2><p>{body}</p>" for title, body in sections)
    markup = (
        pages[16][0]
        .replace("<hr>", f"{extra_html}<hr>")
        .replace("</body>", f"{ending}</body>")
    )
    pages[16] = markup, "\n".join([pages[16][1], *map("\n".join, sections)])
    assert_extracted_articles(pages)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_copies", [22, 26, 29, 31])
def test_duplicate_articles_count_once_in_mixed_cohort(layout, n_copies):
    assert_extracted_articles(
        [page(layout, n, 3 if n < n_copies else None) for n in range(32)]
    )


@pytest.mark.parametrize(
    "layout", ["divs_as_paragraphs", "grid", "table", "unnamed_comments"]
)
def test_extracts_article_instead_of_ads_when_all_pages_are_duplicates(layout):
    assert_extracted_articles([page(layout, n, copy_of=3) for n in range(32)])


@pytest.mark.parametrize("layout", ["flat", "table", "unnamed"])
def test_pages_sharing_boilerplate_are_not_treated_as_duplicates(layout):
    pages = [page(layout, n) for n in range(32)]
    pages[-2:] = [
        (markup.replace(generate_text("notice", 200), ""), text)
        for markup, text in pages[-2:]
    ]
    assert_extracted_articles(pages)


def test_extracts_every_article_from_host_with_mostly_duplicates(spark):
    pages = [page("semantic", n, 3 if n % 10 else None) for n in range(200)]
    rows = [
        (n, f"https://example.org/{n}", markup) for n, (markup, _) in enumerate(pages)
    ]
    assert extract(spark, rows) == {n: text for n, (_, text) in enumerate(pages)}


@pytest.mark.parametrize("wrapper", ["<font>", "<div>", '<div class="box"><section>'])
@pytest.mark.parametrize("depth", [130, 5_000])
def test_removes_boilerplate_and_hidden_text_at_any_nesting_depth(wrapper, depth):
    inner_html = """<nav><p>menu</nav><h1>title {0}</h1><p>first {0}<div hidden>unseen {0}</div>
        <p>last {0}<div class="comments"><div><p>reply {0}</div></div><footer>end {0}</footer>"""
    text = "title {0}\nfirst {0}\nlast {0}"
    assert_extracted_articles(
        [(wrapper * depth + inner_html.format(n), text.format(n)) for n in range(2)]
    )


def test_heavily_duplicated_row_is_spread_across_cohorts_without_row_loss(
    spark, either_route
):
    page_ids = [*range(40), *[0] * 1_000]
    rows = [(n, "http://example.org/", page("semantic", n)[0]) for n in page_ids]
    pages = create_literal_df(spark, rows, PAGES_SCHEMA)
    sizes = (
        assign_cohorts(pages.withColumn("host", pages["url"]), 32)
        .groupBy("cohort")
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) < 3 * 32
    actual = sorted(
        (row.page_id, row.text) for row in extract_main_text(pages).collect()
    )
    assert actual == [(n, page("semantic", n)[1]) for n in sorted(page_ids)]


def test_handles_edge_case_markup_and_rows(spark):
    headings = [generate_text(n, 3) for n in range(6_000)]
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain 1 < 2 &amp;lt; &#x1F600;&nbsp;&eacute;": "plain 1 < 2 &lt; 😀 é",
        '<P title="a>b">in<B>line\n text<BR>next<p>open': "inline text\nnext\nopen",
        "<script>a('</p>')</script><p>x<!-- <p>y --><span hidden>z</span><style>cut": "x",
        "<article><p>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table>": "a\nb\nc\nd\ne\nf",
        "<article><p>a<div><div><h2>b</h2>c</div><div><h2>d</h2>e</div></div>": "a\nb\nc\nd\ne",
        "<div>" * 5_000 + "deep": "deep",
        "".join(
            f"<h{n % 2 + 2}>{text}</h{n % 2 + 2}>" for n, text in enumerate(headings)
        ): ("\n".join(headings)),
    }
    rows = [(n, "http://example.org/", markup) for n, markup in enumerate(cases)]
    pages = create_literal_df(spark, [*rows, rows[3], (None, None, "x")], PAGES_SCHEMA)
    actual = extract_main_text(
        add_conflicting_columns(pages, "text", "n_chars", "cohort")
    ).collect()
    assert len(actual) == len(rows) + 2 and all(
        row.n_chars == len(row.text) for row in actual
    )
    assert {row.page_id: row.text for row in actual} == dict(
        enumerate(cases.values())
    ) | {None: "x"}
    assert extract(spark, []) == {}


def test_extracted_text_matches_article_elements_of_stored_pages(
    spark, medium_dir, either_route
):
    def get_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    expected = {
        row.page_id: get_article_text(row.html)
        for row in read_pages(spark, medium_dir).collect()
    }
    assert collect_by_key(main_texts(spark, medium_dir), "text", "page_id") == expected
