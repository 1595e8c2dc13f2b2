"""The sites in these tests, including their ads and reader comments, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_pages_df, prose, fetch_sql_rows
from tests.support import assert_same_rows
from wardflow.llm import extraction, queries
from wardflow.llm.template import Template, find_nested_classes

MENU_HTML = '<a href="/">Home</a> <a href="/news">News</a>'
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{teaser}</aside><footer>Tags</footer>
        </article><section id="comments">{comments}</section></main><form><p>Sign up</p></form>""",
    "named": """<div class="cookie-notice">We use cookies</div><div class="page has-sidebar">
        <div class="post"><h1>{title}</h1><div class="text">{body}<div class="ad">{advert}</div>
        </div><div class="commentList">{comments}</div></div>
        <div id="sidebar"><p>{teaser}</p></div></div>""",
    "opaque": """<div class="qx">{menu}</div><div class="zk"><p>{legal}</p><p>Agree</p></div>
        <div class="wv"><div class="mm"><h1>{title}</h1>{body}<div class="jj">{advert}</div>
        <p>{last}</p><p class="tt">Tell your friends</p><p>Printed on every page.</p></div>
        <div class="rr"><h3>Readers say</h3>{comments}</div></div><div class="uu">{teaser}</div>""",
    "bare": """<div>{menu}</div><div><div><p>{teaser}</p><p>{legal}</p></div>
        <div><h1>{title}</h1>{body}</div><div>{comments}</div></div><div>{advert}</div>""",
    "table": """<table><tr><td colspan=2>{legal}<tr><td>{menu}<p>{teaser}<td><h1>{title}</h1>{body}
        <tr><td>{advert}</table>""",
}


def make_site_page(layout, page_id):
    """Return a page's HTML in the given layout and its expected article text."""
    title = prose(page_id, 5)
    blocks = [prose(100 * page_id + n, 15 + 9 * n) for n in range(1, 2 + page_id % 5)]
    blocks += ["A line that many articles share."] * (page_id % 3 > 0)
    comments = [
        f"<div><p>reader{page_id}x{n}</p><p>{prose(7000 + 10 * page_id + n, 25)}</p></div>"
        for n in range(page_id % 7)
    ]
    closing_blocks = [prose(9000 + page_id, 8)] * ("{last}" in LAYOUTS[layout])
    content = LAYOUTS[layout].format(
        menu=MENU_HTML,
        title=title,
        body="".join(f"<p>{block}</p>" for block in blocks),
        last="".join(closing_blocks),
        teaser=prose(5000 + page_id, 12),
        advert=prose(6000 + page_id % 3, 20),
        legal=prose(8000, 200),
        comments="".join(comments),
    )
    page = f"<html><head><title>{title}</title></head><body>{content}</body></html>"
    return page, "\n\n".join([title, *blocks, *closing_blocks])


def test_page_texts_returns_article_text_per_page(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )

    result_df = queries.page_texts(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<page_id:bigint,url:string,text:string,n_chars:bigint>"
    )
    rows = fetch_sql_rows(sample_dir, "SELECT page_id, url, html FROM pages")
    assert_same_rows(
        result_df,
        [
            (n, url, extract_article(page), len(extract_article(page)))
            for n, url, page in rows
        ],
    )


def test_learns_templates_per_host_for_every_layout(spark, as_on_a_cluster):
    cases_by_url = {
        f"https://{layout.upper() if n % 2 else layout}.example.org/{n}": make_site_page(
            layout, n
        )
        for layout in LAYOUTS
        for n in range(1, 200 if layout == "opaque" else 20)
    }
    rows = [(n, url, page) for n, (url, (page, _)) in enumerate(cases_by_url.items())]
    actual = dict(
        extraction.extract_main_text(create_pages_df(spark, rows))
        .select("url", "text")
        .collect()
    )
    assert actual == {url: text for url, (_, text) in cases_by_url.items()}
    page, text = make_site_page("opaque", 1)
    assert extraction.main_text(page, Template()) != text


def add_style_classes(case, prefix):
    """Return the (HTML, article text) pair with a style-specific prefix on each class attribute."""
    return case[0].replace('class="', f'class="{prefix}'), case[1]


def assert_articles(spark, cases_by_host):
    cases_by_url = {
        f"https://{host}.example.org/{n}": case
        for host, cases in cases_by_host.items()
        for n, case in enumerate(cases)
    }
    rows = [(n, url, page) for n, (url, (page, _)) in enumerate(cases_by_url.items())]
    actual = (
        extraction.extract_main_text(create_pages_df(spark, rows))
        .select("url", "text")
        .collect()
    )
    assert sorted(url for url, _ in actual) == sorted(cases_by_url)
    mismatched_urls = [url for url, text in actual if text != cases_by_url[url][1]]
    assert (
        not mismatched_urls
    ), f"wrong pages on {sorted({url.split('/')[2] for url in mismatched_urls})}"


def test_learns_minority_layouts_within_host(spark, as_on_a_cluster):
    common = [make_site_page("semantic", n) for n in range(1000, 1600)]
    rare = [make_site_page("opaque", n) for n in range(1, 21)]
    style_variants = [
        add_style_classes(make_site_page("opaque", n), "abcdefghijkl"[n // 10])
        for n in range(120)
    ]
    # Add a div that is more frequent than the rare layout but appears on only two of its pages.
    with_extra_div = [
        (page.replace("</body>", '<div class="kk"></div></body>'), text)
        for page, text in common[:30] + rare[:2]
    ]
    cases_by_host = {
        "minority": common[:200] + rare + rare[:2],
        "even": style_variants,
        "nested": common
        + [
            (page.replace("<body>", "<body><div>"), text)
            for page, text in style_variants
        ],
        "crossing": common[30:200] + rare[2:] + with_extra_div,
    }
    assert_articles(spark, cases_by_host)


def test_articles_with_rare_markup_are_not_treated_as_boilerplate(spark):
    def make_blockquote_page(page_id, visitor_id):
        (page, text), quote = make_site_page("opaque", page_id), prose(
            4000 + page_id, 6
        )
        page = page.replace("</h1>", f"</h1><blockquote>{quote}</blockquote>")
        page = page.replace('"uu">', f'"uu">visitor {visitor_id} ')
        return page, text.replace("\n\n", f"\n\n{quote}\n\n", 1)

    common = [make_site_page("opaque", n) for n in range(1, 100)]
    cases_by_host = {
        "copies": common
        + [make_blockquote_page(101, visitor_id) for visitor_id in range(9)],
        "few": common + [make_blockquote_page(n, 0) for n in range(100, 104)],
        "one-shared-line": common
        + [make_blockquote_page(n, 0) for n in range(100, 130, 3)],
    }
    assert_articles(spark, cases_by_host)


# Each case pairs markup inside an article with the text blocks expected in the output.
IN_ARTICLE_CASES = {
    "anchor": ('<h2 id="social-history">{name}</h2><p>{own}</p>', ["{name}", "{own}"]),
    "section": ('<section id="related-work"><p>{own}</p></section>', ["{own}"]),
    "titled": (
        '<section id="discussion"><h2>Discussion</h2><p>{own}</p></section>',
        ["Discussion", "{own}"],
    ),
    "topic": (
        '<div id="cookie-dough"><h2>{name}</h2><p>{own}</p></div>',
        ["{name}", "{own}"],
    ),
    "subheading": ("<h2>Ingredients</h2><p>{own}</p>", ["Ingredients", "{own}"]),
    "wrapped": (
        "<section><h2>Method</h2><ul><li>{own}</ul></section>",
        ["Method", "{own}"],
    ),
    "table": (
        "<table><tr><th>Who<th>What<tr><td>{name}</table>",
        ["Who", "What", "{name}"],
    ),
    "advert": ('<div class="ad-slot"><h3>{name}</h3><p>{own}</p></div>', []),
    "labelled": ("<section><h3>Advertisement</h3><p>{own}</p></section>", []),
    "notice": ('<section id="notice-for-members"><p>{recurring}</p></section>', []),
    "teasers": (
        '<section id="related-reading"><h3>See</h3><p><a href="/">{own}</a></section>',
        [],
    ),
    "comments": ('<section id="comments"><h3>Comments</h3><p>{own}</p></section>', []),
    "thread": (
        '<section id="discussion"><h3>Talk</h3><div><p>{name}<p>{own}</div></section>',
        [],
    ),
}


def test_keeps_article_sections_and_removes_embedded_boilerplate(spark):
    def make_page(markup, blocks, page_id):
        fields = {"name": prose(page_id + 100, 3), "own": prose(page_id + 200, 30)}
        fields["recurring"] = prose(page_id % 6, 30)
        title = prose(page_id, 5)
        first = prose(page_id + 300, 40)
        last = prose(page_id + 400, 40)
        article = (
            f"<h1>{title}</h1><p>{first}</p>{markup.format(**fields)}<p>{last}</p>"
        )
        page = f"<body><nav>{MENU_HTML}</nav><article>{article}</article><footer>Legal</footer></body>"
        return page, "\n\n".join([title, first, *blocks, last]).format(**fields)

    cases_by_host = {
        f"{host}-{interval}": [
            make_page(*(case if n % interval == 0 else ("", [])), n) for n in range(40)
        ]
        for host, case in IN_ARTICLE_CASES.items()
        for interval in (1, 4)
    }
    assert_articles(spark, cases_by_host)


def test_handles_edge_case_rows_and_hosts_without_distinct_articles(spark):
    (page, text), long_text = make_site_page("semantic", 4), prose(1, 400_000)
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, "http://a.example/", ""), ""),
        ((None, None, page), text),
        ((3, "not a url", f"<p>{long_text}"), long_text),
        ((4, "http://a.example/", "<div>" * 20_000 + "deep"), "deep"),
        *[((5, "http://copies.example/", page), text)] * 9,
        *(
            ((6, "http://b.example/", f"{page}<div>visitor {n}</div>"), text)
            for n in range(9)
        ),
    ]
    result_df = extraction.extract_main_text(
        create_pages_df(spark, [row for row, _ in cases])
    )
    assert_same_rows(result_df, [(*row[:2], expected) for row, expected in cases])
    assert extraction.extract_main_text(create_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b &#x41;&eacute;\n\t c</p>", "a &lt; b Aé c"),
        (
            "<p>un<b>closed<P>next<br>line<br> <br>block",
            "unclosed\n\nnext line\n\nblock",
        ),
        ('<script>x="</p><p>"</script><!-- <p>no --><p title="a>b">1 < 2</p>', "1 < 2"),
        (
            "<article><p>a <button>Like</button>b<p hidden>c<ul><li>d<li>e",
            "a b\n\nd\n\ne",
        ),
        (
            "<article><h1>a</h1><p>b</p><article><p>a comment</p></article></article>",
            "a\n\nb",
        ),
        ("<form><nav>menu</nav><div><p>one</p><p>two</p></div></form>", "one\n\ntwo"),
        ("<nav>menu</nav><article></article><footer>only furniture</footer>", ""),
        ("<h1>Only a headline</h1>", "Only a headline"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_extracts_main_text_with_empty_template(page, expected):
    assert extraction.main_text(page, Template()) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["x", "<", '"', "<a href>", "<svg>", "<div class=ad>"]
            + [
                f"<{slash}{tag}>"
                for tag in "p h1 div article td br form".split()
                for slash in ("", "/")
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extraction.main_text("".join(fragments), Template())
    assert text == text.strip() and "\n\n\n" not in text


def test_find_nested_classes_requires_consistent_order_and_nesting():
    classes = {
        token: (token // 10, True) for token in (10, 11, 12, 20, 21, 30, 31, 40, 41)
    }
    page_tokens = [10, 20, 21, 20, 99, 21, 30, 11, 31, 40, 41, 41, 40, 12]
    assert find_nested_classes(page_tokens, classes) == {1: [10, 11, 12], 2: [20, 21]}
