"""Tests for main text extraction. All sites and pages are synthetic."""

import html
import random
import re
from functools import reduce
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldersift.llm import wrappers
from foldersift.llm.html_tokens import parse_page
from foldersift.llm.main_text import (
    extract_article_text,
    extract_main_text,
    infer_wrappers,
)
from foldersift.llm.queries import page_articles
from tests.llm.support import LONG_TEXT, generate_text, read_table_rows
from tests.support.tables import collect_sorted_rows, df_from_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p>by {other}</p></header>{body}
        <div class="share">Share</div></article>
        <section id="comments">{comments}</section></main><aside><p>{other}</p></aside>""",
    "named": """<div class="page has-sidebar"><div class="menu">{menu}</div>{notice}
        <div class="post"><h1>{title}</h1><div class="ad-slot">{other}</div><div class="text">{body}
        </div></div><div class="comment-list">{comments}</div><form><p>{other}</form></div>""",
    "nameless": """<div><div>{menu}</div></div>{notice}<div><div><h1>{title}</h1>{body}
        <div>Thank you for reading to the end of this piece.</div></div>
        <div><h3>More</h3>{menu}</div></div><div>All rights are reserved by the site.</div>""",
    "coded": """<div class="x1">{menu}</div><div class="x2"><div class="x3"><h1>{title}</h1>{body}
        </div><div class="x4">{comments}</div></div><div class="x5">{other}</div>""",
    "slugged": """<div id="top-{slug}">{menu}</div><div class="story story-{slug}"><h1>{title}</h1>
        {body}<div>Thank you for reading to the end of this piece.</div></div>""",
    "crowded": """<div class="text-and-sidebar"><h1>{title}</h1>{body}<div class="y1">{comments}
        </div><div class="y2">{menu}</div></div>""",
    "tabular": """<table><tr><td>The Site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}
        <tr><td>All rights are reserved by the site.</table>""",
    "split": """<div id="top">{menu}</div><div id="c"><h1>{title}</h1><div class="t">{first}</div>
        <div class="ad">{other}</div><div class="t">{rest}</div></div><div>{other}</div>""",
    "led": """<nav>{menu}</nav><div class="piece"><h1>{title}</h1><div class="v1">{first}</div>
        <div class="v2">{rest}</div></div><footer>{other}</footer>""",
    "boxed": """<nav>{menu}</nav><article><h1>{title}</h1>{first}<span class="ad">{other}</span>
        <a class="share" href="/">Share <b>{other}</b></a>{rest}</article>""",
}


def make_page(layout, seed):
    rng = random.Random(f"{layout}{seed}")

    def make_text(n_words):
        return generate_text(rng.random(), n_words)

    title = make_text(5)
    blocks = [make_text(rng.randint(15, 60)) for _ in range(rng.randint(2, 7))]
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    comment_template = '<div class="k"><div class="w">{}</div><p>{}</p></div>'
    first = f"<p>{blocks[0]}</p>"
    rest = "".join(rng.choice(block_templates).format(b) for b in blocks[1:])
    page = LAYOUTS[layout].format(
        title=title,
        first=first,
        rest=rest,
        body=first + rest,
        menu="<ul>"
        + f'<li><a href="/">{make_text(2)}</a>' * rng.randint(2, 6)
        + "</ul>",
        notice=rng.choice(["", "<div><p>We keep a record of your visits.</p></div>"]),
        comments="".join(
            comment_template.format(make_text(2), make_text(50))
            for _ in range(rng.randrange(7))
        ),
        other=make_text(8),
        slug=title.replace(" ", "-"),
    )
    return page, "\n".join([title, *blocks])


def induce_wrapper(*pages):
    expressions = (
        wrappers.build_expression(parse_page(page).shape, count()) for page in pages
    )
    return reduce(wrappers.generalise, expressions)


def test_mismatches_become_optional_and_repeated_groups():
    first = "<h1>a</h1><div><div>b</div></div><dl><dt>c<dd>d</dl>"
    second = "<div><div>e</div><div>f</div></div><dl><dt>g<dd>h<dt>i<dd>j</dl>"
    assert wrappers.pattern(induce_wrapper(first, second)) == (
        "<html>(<h1>#text</h1>)?<div>(<div>#text</div>)+</div>"
        "<dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl></html>"
    )


def test_induced_wrapper_matches_all_input_pages():
    rng = random.Random(4)

    def make_content(depth):
        if not depth or rng.random() < 0.2:
            return "#text"
        tags = rng.choices(["div", "section", "pre", "ul"], k=rng.randint(1, 3))
        return "".join(f"<{tag}>{make_content(depth - 1)}</{tag}>" for tag in tags)

    for _ in range(400):
        pages = [make_content(2) for _ in range(4)]
        wrapper = wrappers.generalise(
            induce_wrapper(*pages[:2]), induce_wrapper(*pages[2:])
        )
        assert all(
            re.fullmatch(wrappers.pattern(wrapper), f"<html>{p}</html>") for p in pages
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_extracts_articles_with_and_without_semantic_markup(spark, max_broadcast_bytes):
    cases = [(name, *make_page(name, n)) for name in LAYOUTS for n in range(25)]
    rows = [
        (n, f"https://{name}.example/{n}", page)
        for n, (name, page, _) in enumerate(cases)
    ]
    result_df = extract_main_text(
        df_from_tuples(spark, PAGES_SCHEMA, rows).repartition(4), max_broadcast_bytes
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (*_, text) in enumerate(cases)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_host_with_multiple_templates_gets_one_wrapper_per_template(
    spark, max_broadcast_bytes
):
    cases = [make_page(name, n) for name in LAYOUTS for n in range(25)]
    rows = [(n, f"https://one.example/{n}", page) for n, (page, _) in enumerate(cases)]
    result_df = extract_main_text(
        df_from_tuples(spark, PAGES_SCHEMA, rows).repartition(4), max_broadcast_bytes
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]


def test_block_shared_only_by_duplicate_articles_is_not_boilerplate(spark):
    page, text = make_page("crowded", 99)
    page, text = page.replace("</h1>", "</h1><pre>code</pre>"), text.replace(
        "\n", "\ncode\n", 1
    )
    cases = [make_page("crowded", n) for n in range(15)]
    cases += [(f"<!--{n}-->{page}", text) for n in range(6)]
    rows = [(n, "//a.example", page) for n, (page, _) in enumerate(cases)]
    actual = collect_sorted_rows(
        extract_main_text(df_from_tuples(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert actual == [(n, text) for n, (_, text) in enumerate(cases)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c &lt;p&gt;&#x1F600;\n\t d&nbsp;",
            "a &amp; bc <p>😀 d",
        ),
        (
            '<P title="x>y">1 < 2<br>three<script>"</p><p>no"</script></p><!-- <p>no',
            "1 < 2\nthree",
        ),
        ("<title>no</title><style>p{}</style>bare text", "bare text"),
        ("<p>seen<p hidden>no<p style='display: none'>no", "seen"),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        (
            '<pre><span class="comment"># kept</span> too</pre><a class="ad">no</a>',
            "# kept too",
        ),
        ("<form><h1>title</h1><p>text</p></form>", "title\ntext"),
        (
            '<p>a <span class="ad">BUY <span>now</span></span>b<i hidden>no</i> c',
            "a b c",
        ),
        ('<p>a<img class="ad"> b <code><span class="hidden">c</span></code>', "a b c"),
        (
            "<p>so <math><mi>x</mi></math> and <my-note>y</my-note> go on",
            "so x and y go on",
        ),
        (
            '<article><header><h1><a href="/">t</a></h1><p>lead</header><p>body',
            "t\nlead\nbody",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>x</div>" * 5000, "\n".join("x" * 5000)),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize("depth", [60, 100, 5000])
@pytest.mark.parametrize("layout", ["semantic", "led", "boxed"])
def test_removes_menus_and_footers_at_any_nesting_depth(layout, depth):
    page, text = make_page(layout, 1)
    assert extract_article_text("<div>" * depth + page) == text


def test_handles_boilerplate_and_end_tags_within_deep_nesting():
    open_tags = "<div>" * 200
    close_tags = "</div>" * 200
    menu = f'<div class="menu">{open_tags}menu{close_tags}more menu</div>'
    footer = f"<footer>{open_tags}<h1>The Site</h1>small print{close_tags}</footer>"
    comments = '<div class="comment">reply' * 5000
    page = f"{open_tags}{menu}<article>{open_tags}<h1>title</h1><p>text{close_tags}</article>{footer}{comments}"
    assert extract_article_text(page) == "title\ntext"


_PIECES = [
    *"<>/\"'=& x",
    "<a href>",
    *"<p> </p> <div </div> <li> <!-- <svg <h1>".split(),
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(_PIECES), max_size=30).map("".join))
def test_malformed_html_yields_trimmed_nonempty_blocks(markup):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_article_text(markup).splitlines()
    )


def test_edge_case_pages_get_one_result_each(spark):
    regular_rows = [
        (n, f"//a.example/{n}", *make_page("coded", n)) for n in range(10, 16)
    ]
    duplicate_rows = [
        (n, "//b.example", f"<!--{n}--><nav>menu</nav><p>same", "same")
        for n in range(6)
    ]
    rows = [
        (None, None, f"<p>{LONG_TEXT}", LONG_TEXT),
        *duplicate_rows,
        *regular_rows,
        *[
            (
                20,
                "HTTP://me@A.example:80/",
                "<pre>another layout</pre>",
                "another layout",
            )
        ]
        * 2,
        (21, "//a.example/", None, ""),
        (22, "no url", "", ""),
    ]
    pages = df_from_tuples(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    result_df = extract_main_text(
        pages.selectExpr("*", "7 AS host", "7 AS wrapper", "7 AS text")
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, url, text) for page_id, url, _, text in rows
    ]
    assert extract_main_text(df_from_tuples(spark, PAGES_SCHEMA, [])).collect() == []


def test_varying_markup_inside_boilerplate_does_not_grow_wrapper(spark):
    def make_html(n):
        boxes = "".join(
            f'<div class="{generate_text(f"{n} {k}", 3)}"><p>menu</div>'
            for k in range(40)
        )
        return f"<nav>{boxes}</nav><p>text {n}"

    pages = df_from_tuples(
        spark,
        PAGES_SCHEMA,
        [(n, f"//wild.example/{n}", make_html(n)) for n in range(60)],
    )
    patterns = collect_sorted_rows(infer_wrappers(pages), "pattern")
    assert patterns == [("<html><nav>(#text)+</nav><p>#text</p></html>",)]
    actual = collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    assert actual == [(n, f"text {n}") for n in range(60)]


def make_page_with_unique_boxes(seed, n_boxes):
    """Return the HTML and expected text of an article.

    The page has a static notice with no class or id, and links in divs with page-unique classes.
    """
    class_names = (
        generate_text(f"{seed} {k}", 5).replace(" ", "") for k in range(n_boxes)
    )
    boxes = "".join(
        f'<div class="{name}"><a href="/">more</a></div>' for name in class_names
    )
    title = generate_text(f"title {seed}", 5)
    body = generate_text(seed, 40)
    article = f"<h1>{title}</h1><p>{body}</p><div>Thank you for reading.</div>"
    return f"<article>{article}</article><section>{boxes}</section>", f"{title}\n{body}"


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 24])
@pytest.mark.parametrize(
    ("boxes", "n_parts"),
    [([30] * 200, 3), ([3000] + [1] * 9, 1)],
    ids=["varied", "outsized"],
)
def test_removes_static_notice_when_template_exceeds_wrapper_size_limit(
    spark, boxes, n_parts, max_broadcast_bytes
):
    cases = [
        ("wild", *make_page_with_unique_boxes(n, n_boxes))
        for n, n_boxes in enumerate(boxes)
    ]
    cases += [
        (host, *make_page("nameless", n))
        for host in ("wild", "tame")
        for n in range(25)
    ]
    rows = [
        (n, f"//{host}.example/{n}", page) for n, (host, page, _) in enumerate(cases)
    ]
    pages = df_from_tuples(spark, PAGES_SCHEMA, rows).repartition(4)
    actual = collect_sorted_rows(
        extract_main_text(pages, max_broadcast_bytes), "page_id", "text"
    )
    assert actual == [(n, text) for n, (*_, text) in enumerate(cases)]
    assert infer_wrappers(pages).where("template = '/article[1]'").count() == n_parts


@pytest.mark.parametrize(
    ("max_nodes", "n_partitions"), [(5000, 8), (100, 1), (100, 8), (100, 211)], ids=str
)
def test_removes_rare_notice_regardless_of_node_limit_and_partitioning(
    spark, max_nodes, n_partitions
):
    cases = [make_page_with_unique_boxes(n, 1) for n in range(640)]
    notice = '<div class="z">Some of our links earn us money.</div></article>'
    rows = [
        (n, "//wild.example", page if n % 80 else page.replace("</article>", notice))
        for n, (page, _) in enumerate(cases)
    ]
    pages = df_from_tuples(spark, PAGES_SCHEMA, rows).repartition(n_partitions)
    actual = collect_sorted_rows(
        extract_main_text(pages, max_nodes=max_nodes), "page_id", "text"
    )
    assert actual == [(n, text) for n, (_, text) in enumerate(cases)]


def test_preserves_headings_and_body_repeated_across_articles(spark):
    def recipe(n):
        page = f"""<article><h1>Dish {n}</h1><h2>Ingredients</h2><ul><li>{n} eggs</ul>
            <h3>Method</h3><p>Stir {n} times.<h4>More</h4><ol><li><a href="/">Dish {n}a</a></ol>"""
        return page, f"Dish {n}\nIngredients\n{n} eggs\nMethod\nStir {n} times."

    def reprint(n):
        body = "<div><p>The same story.<p>In the same words.</div><div>Thanks.</div>"
        return (
            f"<article><h1>{n}</h1>{body}",
            f"{n}\nThe same story.\nIn the same words.",
        )

    cases = [
        (factory.__name__, *factory(n))
        for factory in (recipe, reprint)
        for n in range(6)
    ]
    rows = [(n, f"//{host}.example", page) for n, (host, page, _) in enumerate(cases)]
    actual = collect_sorted_rows(
        extract_main_text(df_from_tuples(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert actual == [(n, text) for n, (*_, text) in enumerate(cases)]


def test_section_with_id_matching_its_heading_is_not_boilerplate():
    page = """<article><h1>Title</h1><h2 class="section-header">Start</h2><p>One.</p>
        <section id="related-work"><h2>Related work</h2><p>See <a href="/">this</a> too.</section>
        <section id="binary-search"><h2>Binary search</h2><p>Halve it.</section>
        <section id="related-posts"><h2>More</h2><p><a href="/">Other</a><p>A teaser.</section>
        <section class="comments-area"><h2>Replies</h2><p>First!</section></article>"""
    sections = ["Related work", "See this too.", "Binary search", "Halve it."]
    assert extract_article_text(page).split("\n") == [
        "Title",
        "Start",
        "One.",
        *sections,
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_export):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_export, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_articles(spark, sample_export)) == sorted(expected)
