import html
import math
import re
from collections import Counter, defaultdict
from itertools import product, starmap
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm import queries
from casewright.llm.dom import Page
from casewright.llm.html_extraction import extract_main_text, build_style_tree
from tests.llm.support import prose, read_table_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in "abcd")
COOKIE_NOTICE = "<p>We use cookies. Subscribe to our newsletter for more.</p>"
COPYRIGHT_NOTICE = "<p>Copyright {} The Site. All rights reserved.</p>"
# Synthetic page layouts. Without semantic names, only the style tree can detect boilerplate.
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <div class="cookieNotice">{{other}}</div><main><article><header>{{title}}</header>{{body}}
        <div class="share-buttons">Share</div><footer>{{other}}</footer></article>
        <section id="comments"><article><p>{{long}}</p></article></section></main>
        <aside><p>{{other}}</p></aside><form><p>Sign up</p><input></form>""",
    "wrapped": f"""<form><div class="page has-sidebar"><ul>{NAV_LINKS}</ul><div class="post">{{title}}
        <div class="text">{{body}}</div></div><div id="sidebar">{{other}}</div></div></form>""",
    "unnamed": """<div><div>Welcome to our pages. Visit {number}</div><div>{title}{body}</div>
        <div>{fixed}</div></div><div>All rights reserved</div>""",
    "inset": """<div class="x1">{fixed}</div><div class="x2">{title}<p class="x3">Read this
        first: we use biscuits.</p>{body}<div class="x4">Liked it? Tell a friend.</div></div>""",
    "table": f"""<table><tr><td>Our fine site<tr><td><ul>{NAV_LINKS}</ul><td>{{title}}{{body}}
        <td>{{fixed}}</table>""",
    "apart": """<div class="a"><h1>The Site</h1></div><div class="b">{title}</div>
        <div class="c">{body}</div><div class="d"><p>{other}</p></div>
        <div class="e">{fixed}</div>""",
    "flat": "<div>{other}</div>{title}{body}<div><div><p>{other}</p></div></div>",
    "sections": "<main><section>{title}</section><section>{body}</section></main>{other}",
    "thread": """<div class="k1">{fixed}</div><div class="k2">{title}{body}
        <div class="k3"><h3>2 Comments</h3><p>{other}</p></div></div><div>{thread}</div>""",
}
RICH_ARTICLE = """<div class="q"><header><h1>{}</h1></header><p>{}</p><h2>{}</h2>
    <table><tr><th>{}<tr><td>{}</table><p><a href="/">{}</a></p><blockquote>{}</blockquote></div>
    <div><article><p>{teaser}</p></article></div>"""


def make_page(layout, n):
    blocks = [prose(n, 4), *(prose(1_000 * n + k, 40) for k in range(2 + n % 3))]
    markup = LAYOUTS[layout].format(
        title=f"<h1>{blocks[0]}</h1>",
        body="".join(f"<p>{block}" for block in blocks[1:]) + "</p>",
        other=prose(n + 500, 8),
        long=prose(n + 600, 400),
        fixed=f"<p>{prose(0, 300)}</p><p>{prose(999, 300)}</p>",
        thread="".join(
            f'<div class="k4"><p>{prose(-99 * n - k, 30)}</div>' for k in range(9)
        ),
        number=n,
    )
    return markup, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def extracted(spark):
    """Return one row per test page with its case name, extracted text and expected text."""
    cases = [
        (name, f"http://{name}.org/", *make_page(name, n))
        for name in LAYOUTS
        for n in range(1, 7)
    ]
    cases += [
        ("alone", f"http://{n}.net", *make_page(n, 9)) for n in ("semantic", "wrapped")
    ]
    cases += [
        ("alone", None, *make_page("semantic", 8)),
        ("alone", "no host", *make_page("wrapped", 8)),
    ]
    cases += [("copies", "http://mirror.org/", *make_page("wrapped", 1))] * 5
    cases += [("copies", "http://named-mirror.org/", *make_page("semantic", 1))] * 5
    cases += [("copies", "http://semantic.org/", *make_page("semantic", 1))] * 50
    for n, n_blocks in [(1, 2), (2, 2), (3, 2), (4, 2), (5, 6), (5, 6), (5, 6)]:
        blocks = [prose(10 * n + k, 30) for k in range(n_blocks)]
        markup = "".join(f"<div>{block}</div>" for block in blocks)
        cases.append(("copies", "http://boxes.org/", markup, "\n\n".join(blocks)))
    for n in range(4):
        blocks = [
            prose(n, 3),
            prose(n + 9, 50),
            "Summary",
            "Size",
            str(n),
            "a link",
            "Thanks.",
        ]
        markup = RICH_ARTICLE.format(*blocks, teaser=prose(n + 20, 10))
        for host in ("rich.org", f"rich{n}.org"):
            cases.append(("rich", f"http://{host}/", markup, "\n\n".join(blocks)))
    edge_cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><script>var a = '<p>';</script>": "",
        "bare &amp; <b>bo</b>ld&nbsp;&#233;\n text": "bare & bold é text",
        "<p>a<br>b<br> <br>c<![x]><p hidden>no<p>d <span class=ad>buy</span>e<a href=": (
            "a b\n\nc\n\nd e"
        ),
        f"<div><h2>Title</h2><p class=lead>Lead</p><div><p>{prose(2, 50)}<p>End</div></div>": (
            f"Title\n\nLead\n\n{prose(2, 50)}\n\nEnd"
        ),
        "<form><div><a href=/>Home</a></div><div><p>One<p>Two</div></form>": "One\n\nTwo",
        f"<section><p>{prose(3, 99)}<p>b</section><section><p>c</section><div>not this</div>": (
            f"{prose(3, 99)}\n\nb\n\nc"
        ),
        "<div><p>a</div>" * 20_000: "\n\n".join("a" * 20_000),
        "<div>" * 3_000 + "deep": "deep",
        f"<p>{prose(1, 5)}" * 20_000: "\n\n".join([prose(1, 5)] * 20_000),
    }
    cases += [
        ("odd", f"http://odd{n}.org", *case)
        for n, case in enumerate(edge_cases.items())
    ]
    df = table(spark, cases, "name string, url string, html string, expected string")
    result = extract_main_text(df.selectExpr("*", "1 AS text", "2 AS layout")).collect()
    assert len(result) == len(cases)
    return result


@pytest.mark.parametrize("name", [*LAYOUTS, "alone", "copies", "rich", "odd"])
def test_extracts_only_main_text(extracted, name):
    rows = [row for row in extracted if row.name == name]
    assert rows and [row.text[:400] for row in rows if row.text != row.expected] == []


def test_removes_near_duplicate_notices_of_any_length(spark):
    notices = {
        "short": f"{prose(0, 9)} seen {{number}} times",
        "counter": f"{prose(0, 45)} seen {{number}} times",
        "phrase": f"{prose(0, 45)}. Checked by {{name}}",
    }
    pages, expected = [], []
    for host, notice in notices.items():
        for n in range(1, 7):
            title = prose(n, 4)
            first = prose(n + 10, 80)
            last = prose(n + 20, 80)
            notice_div = f"<div>{notice.format(number=n, name=prose(n + 30, 1))}</div>"
            markup = f"<article><h1>{title}</h1><p>{first}</p>{notice_div}<p>{last}</p></article>"
            pages.append((len(pages), f"http://{host}.org/{n}", markup))
            expected.append(f"{title}\n\n{first}\n\n{last}")
    result = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    assert [row.text for row in sorted(result)] == expected


@pytest.mark.parametrize("n_pages", [1, 10])
def test_keeps_unique_text_despite_boilerplate_keyword_in_class_or_id(spark, n_pages):
    layouts = {
        "open": '<article class="post comments-open"><h2>{0}</h2><p>{1}<p>{2} {3} {4}</article>',
        "work": """<article><h1>{0}</h1><section id="related-work"><p>{1}</section>
            <section id="social-impact"><p>{2} {3} {4}</section></article>""",
        "price": '<article><h1>{0}</h1><p>{1}<p>{2} <span class="share-price">{3}</span> {4}',
    }
    pages, expected = [], []
    for (host, layout), n in product(layouts.items(), range(n_pages)):
        parts = [prose(5 * n + k, size) for k, size in enumerate((4, 50, 20, 1, 20))]
        markup = f"<ul>{NAV_LINKS}</ul>{layout.format(*parts)}"
        pages.append((len(pages), f"http://{host}.org/{n}", markup))
        expected.append("{}\n\n{}\n\n{} {} {}".format(*parts))
    result = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    assert [row.text for row in sorted(result)] == expected


def test_entropy_classifies_individual_blocks_and_overrides_name_hints(spark):
    layouts = {
        "plain": "<h1>{0}</h1>{notice}<p>{1}<p>{2}{rights}",
        "declared": "<article><h1>{0}</h1><p>{1}<h3>Stay in touch</h3>{notice}<p>{2}</article>",
        "misnamed": "<article><h1>{0}</h1><div class=notice>{1}</div><p>{2}{rights}</article>",
        "tied": "<h1>{0}</h1><div><p>{1}</p></div><div><p>{2}</p></div>{rights}",
    }
    pages, expected = [], []
    for (host, layout), n in product(layouts.items(), range(10)):
        blocks = [prose(n, 4), prose(n + 10, 40), prose(n + 10, 40)[::-1]]
        markup = layout.format(
            *blocks, notice=COOKIE_NOTICE, rights=COPYRIGHT_NOTICE.format(2010 + n)
        )
        pages.append((len(pages), f"http://{host}.org/{n}", markup))
        expected.append("\n\n".join(blocks))
    result = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    assert [row.text for row in sorted(result)] == expected


def test_style_tree_matches_python_reference(spark):
    sites = [(name, make_page(name, n)[0]) for name in LAYOUTS for n in (1, 2, 2, 3)]
    sites += [("mixed", make_page(name, 1)[0]) for name in LAYOUTS]
    styles = defaultdict(Counter)
    phrases = defaultdict(Counter)
    for parsed in starmap(Page, sites):
        for position, node in enumerate(parsed.nodes):
            styles[node.id][tuple(node.style)] += 1
            texts = (
                re.sub("[0-9]+", "0", text)
                for idx, text in parsed.blocks
                if idx == position
            )
            phrases[node.id].update(
                {p for text in texts for p in re.split("[.!?:] ", text)}
            )

    pages = table(
        spark, [(0, f"http://{host}/", markup) for host, markup in sites], PAGES_SCHEMA
    )
    tree = build_style_tree(pages).collect()
    assert {row.id for row in tree} == set(styles) and len(tree) == len(styles)
    for row in tree:
        m, phrase_counts = styles[row.id].total(), phrases[row.id]
        weights = [n * (len(phrase) + 1) for phrase, n in phrase_counts.items()]
        phrase_entropies = [math.log(n, max(m, 2)) for n in phrase_counts.values()]
        entropy = -sum(
            n / m * math.log(n / m, max(m, 2)) for n in styles[row.id].values()
        )
        assert (row.pages, row.styles) == (m, len(styles[row.id]))
        assert row.presentation == pytest.approx(entropy, abs=1e-8)
        assert row.content == pytest.approx(
            1 - fmean(phrase_entropies or [0], weights or [1]), abs=1e-8
        )


def extract_expected_article(markup):
    article = re.search("(?s)<article>(.*)</article>", markup)[1]
    blocks = [re.sub("<[^>]*>", " ", block) for block in re.split("<p>|<h1>", article)]
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for row in read_table_rows(sample_dir, "pages"):
        text = extract_expected_article(row["html"])
        expected[row["page_id"]] = (row["url"], text, len(text))
    result = queries.html_extraction(spark, sample_dir).collect()
    assert {row.page_id: row[1:] for row in result} == expected


def test_sample_extraction_requires_entropy_without_semantic_markup(spark, sample_dir):
    rows = read_table_rows(sample_dir, "pages")
    hosts = [row["url"].split("/")[2] for row in rows]
    pages = []
    for row, host in zip(rows, hosts):
        notice = COOKIE_NOTICE if hosts.count(host) >= 3 else ""
        markup = (
            row["html"]
            .replace("</article>", f"{notice}</article>")
            .replace('"ad"', '"k7"')
        )
        markup = re.sub("(</?)(nav|article|footer)>", r"\1div>", markup)
        pages.append((row["url"], markup, extract_expected_article(row["html"])))
    df = table(spark, pages, "url string, html string, article string")
    errors_with_entropy, errors_without_entropy = (
        extract_main_text(df, min_pages=n).filter("text != article").collect()
        for n in (3, len(rows) + 1)
    )
    assert errors_with_entropy == [] and len(errors_without_entropy) > 0.8 * len(rows)


fragments = [
    "<",
    ">",
    "</",
    "p",
    "div",
    "td",
    "li",
    "svg",
    " ",
    "!",
    "[",
    "--",
    "&#",
    "9" * 5_000,
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*fragments, "<p>", "<div>", "<svg>", "</div>", "<br>"]))
)
def test_arbitrary_markup_parses_to_valid_tree(parts):
    parsed = Page("host", "".join(parts))
    assert all(node.parent < position for position, node in enumerate(parsed.nodes))
    assert all(text == " ".join(text.split()) != "" for _, text in parsed.blocks)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
