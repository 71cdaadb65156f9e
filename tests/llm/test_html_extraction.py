"""Test main text extraction on synthetic sites with known article text."""

import json
import random

import pytest

from salesloom.llm.dom import read_page
from salesloom.llm.html_extraction import extract_main_text
from salesloom.llm.wrappers import Node, TreeMatcher, align_layout
from tests.llm.support import row_multiset, generate_text, with_conflicting_columns

LEGAL_TEXT = generate_text("legal", 150)

# Per-host page templates wrapping {title} and {body}. Only the first two identify boilerplate in
# their markup.
SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header>
        <div class="cookie-bar">{pooled}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{fresh}</div>
        <form><label>Mail</label><input></form></article>
        <section id="comments"><article><p>{chatter}</p></article></section></main>
        <aside><p>{fresh}</p></aside><footer>{legal}</footer>""",
    "classes": """<form id="all"><div class="page has-sidebar"><div class="topMenu">{links}</div>
        <div class="post post-{number}"><div class="post-header"><h1>{title}</h1></div>
        <div class="text">{body}</div></div><div class="comment-list"><p>{chatter}</p></div>
        <div class="sidebar">{fresh}</div></div></form>""",
    "opaque": """{optional}<div class="a">{links}</div><div class="b">
        <div class="c"><h1>{title}</h1>
        <div class="d">Tell your friends</div>{body}<p>Reprints need our consent.</p>
        <div class="e">{pooled}</div></div><div class="f"><p>{fresh}</p></div></div>
        <div class="g"><p>{legal}</p></div>""",
    "nameless": """{optional}<div><ul><li>{links}</ul></div><div>{pooled}</div>
        <div><h1>{title}</h1>{body}</div><div><p>{legal}</p></div>""",
    "discussed": """<header>{links}<h1>{title}</h1></header><div class="k">{body}</div>
        <div class="m"><h3>{number} voices</h3>{signed}</div>""",
    "interleaved": """<div class="k"><h1>{title}</h1>{body}<div class="m">{signed}</div></div>""",
    "table": """<table><tr><td>{links}<tr><td><ul><li>{links}</ul><td><h1>{title}</h1>{body}
        <td>{pooled}<tr><td>{legal}</table>""",
}


def make_page(host, page_number):
    rng = random.Random(f"{host}{page_number}")
    title = f"Story {page_number} {generate_text(rng.random(), 4)}"
    blocks = [
        generate_text(rng.random(), rng.randint(12, 50))
        for _ in range(rng.randint(2, 7))
    ]
    block_templates = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    body = f"<p>{blocks[0]}</p>" + "".join(
        rng.choice(block_templates).format(text) for text in blocks[1:]
    )
    html = SITE_TEMPLATES[host].format(
        number=page_number,
        title=title,
        body=body,
        links=" ".join(
            f'<a href="/{word}">{word}</a>'
            for word in generate_text(page_number, 8).split()
        ),
        pooled=generate_text(("pool", page_number % 3), 25),
        fresh=generate_text(rng.random(), 10),
        chatter=generate_text(rng.random(), 400),
        signed="".join(
            f'<div class="n"><b>reader{n}</b><p>{generate_text(rng.random(), 300)}</p></div>'
            for n in range(page_number % 4)
        ),
        legal=LEGAL_TEXT,
        optional='<div class="z"><p>Closed on Sunday</p></div>' * (page_number % 2),
    )
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        "\n".join([title, *blocks]),
    )


def run_extraction(spark, pages):
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).coalesce(3)
    return extract_main_text(with_conflicting_columns(pages_df))


@pytest.fixture(scope="module")
def site_texts(spark):
    urls = {
        (host, n): f"https://{host}.example/{n}"
        for host in SITE_TEMPLATES
        for n in range(12)
    }
    urls |= {
        (host, 99): f"http://lone-{host}.example/" for host in ("semantic", "classes")
    }
    pages = [(n, url, make_page(*key)[0]) for n, (key, url) in enumerate(urls.items())]
    text_by_url = dict(run_extraction(spark, pages).select("url", "text").collect())
    return {key: text_by_url[url] for key, url in urls.items()}


@pytest.mark.parametrize("host", SITE_TEMPLATES)
def test_extracts_exact_article_text(site_texts, host):
    host_texts = {key: text for key, text in site_texts.items() if key[0] == host}
    assert host_texts == {key: make_page(*key)[1] for key in host_texts}


def test_handles_edge_case_pages_and_duplicate_only_hosts(spark):
    html, text = make_page("semantic", 1)
    long_page_blocks = [generate_text(n, 30) for n in range(12_000)]
    cases = [
        (1, None, None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://b.example", "<nav>only a menu</nav><footer>and this</footer>", ""),
        (4, "not a url", "bare &amp; <b>broken", "bare & broken"),
        (None, None, "<div>" * 3000 + "deep", "deep"),
        (
            5,
            "//c.example",
            "".join(
                f"<h2>{a}</h2><p>{b}"
                for a, b in zip(long_page_blocks[::2], long_page_blocks[1::2])
            ),
            "\n".join(long_page_blocks),
        ),
        *[(6, "http://copies.example/", html, text)] * 5,
    ]
    for n in range(10, 16):
        cases.append(
            (n, "//near.example", *(s.replace("Story", f"S{n}") for s in (html, text)))
        )
    result_df = run_extraction(spark, [case[:3] for case in cases])
    assert row_multiset(result_df, "page_id", "url", "text") == row_multiset(
        (*case[:2], case[3]) for case in cases
    )


def test_preserves_article_paragraphs_on_hosts_with_near_duplicates(spark):
    def make_article(page_number, seed, with_list, extra_html=""):
        title = f"Story {page_number}"
        body = [generate_text((seed, n), 100) for n in range(4)]
        items = [
            generate_text((page_number, "item", n), 50) for n in range(2 * with_list)
        ]
        html = f"<h1>{title}</h1><p>{'<p>'.join(body)}<ul><li>{'<li>'.join(items)}</ul>{extra_html}"
        return f"<article>{html}</article>", "\n".join([title, *body, *items])

    boilerplate = "<p>Reprints need our consent.</p>"
    cases = [("//wire.example", *make_article(n, "wire", False)) for n in range(1000)]
    cases += [("//wire.example", *make_article(n, n, True)) for n in range(1000, 1020)]
    cases += [("//wire.example", *make_article(1020, "wire", True))]
    for n in range(60):
        note = generate_text(("note", n % 3 if n else "once"), 25)
        html, text = make_article(
            n, n, False, f'{boilerplate}<div class="e">{note}</div>'
        )
        cases.append(("//notes.example", html, text if n else f"{text}\n{note}"))
    result_df = run_extraction(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    text_by_page_id = dict(result_df.select("page_id", "text").collect())
    assert [n for n, case in enumerate(cases) if text_by_page_id[n] != case[2]] == []


def test_removes_boilerplate_at_any_nesting_depth(spark):
    cases = []
    for depth in (70, 3000):
        for n in range(4):
            html, text = make_page("semantic", n)
            cases.append(
                (depth + n, f"//deep{depth}.example", "<div>" * depth + html, text)
            )
    result_df = run_extraction(spark, [case[:3] for case in cases])
    assert row_multiset(result_df, "page_id", "text") == row_multiset(
        (case[0], case[3]) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).count() == 0


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a\n  b&nbsp;c &lt;&#233;&#x41;&gt; <i>d</i>e</p>", ["a b c <éA> de"]),
        (
            "<p><b>one<br>two<p>three</p>four</p>five",
            ["one", "two", "three", "four", "five"],
        ),
        ('<script>t="</p>"</script><style>p{}</style>a<!-- <p>b -->c<![odd]>', ["ac"]),
        (
            '<p title="a>b">x<span hidden>y</span><span style="display: none">z</span></p>',
            ["x"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></span>", ["a", "b", "c", "d"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in read_page(html)[1]] == blocks


def parse_html_tree(html):
    return Node.parse(json.dumps(read_page(html)[0]))


def test_tree_matcher_skips_inserted_sibling_with_same_tag():
    shared_html = "<div><ul><li>menu</ul></div><div><h1>a</h1><p>b<p>c</div>"
    reference = parse_html_tree(shared_html)
    page = parse_html_tree(f"<div>banner</div>{shared_html}")
    assert TreeMatcher().match(page, reference) == (7, {1: 0, 2: 1})
    root, banner, *others = align_layout(page, reference, site=0)
    assert [root, *others] == align_layout(reference, reference, site=0)
    assert banner not in others


@pytest.mark.parametrize("ending", ["", "<blockquote>quote</blockquote>"])
def test_tree_matcher_fully_matches_long_sibling_lists(ending):
    shared_html = "<h2>a</h2><p>b</p>" * 200 + "<div>fixed line</div>"
    reference = parse_html_tree(shared_html)
    page = parse_html_tree("<h3>c</h3><pre>d</pre>" * 70 + shared_html + ending)
    assert TreeMatcher().match(page, reference) == (
        402,
        {140 + n: n for n in range(401)},
    )
    assert align_layout(reference, reference, site=0)[-1] in align_layout(
        page, reference, site=0
    )
