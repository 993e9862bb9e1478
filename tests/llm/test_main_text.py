"""Test malformed HTML parsing and main text extraction on held-out pages. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from addressflow.llm import queries
from addressflow.llm.main_text import fit_page_model, label_by_markup, main_text
from addressflow.llm.page_layouts import generate_synthetic_pages
from addressflow.llm.page_tree import PageTree
from tests.helpers import frame, rows_of
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns

LABELLED_SCHEMA = "html STRING, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def blog_page(seed):
    """Return (HTML, article text) for a page with no semantic tags. Comments may be longer than the article."""
    rng = random.Random(seed)

    def random_lines(max_lines):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, max_lines))]
        return [" ".join(prose(rng, length).split()) for length in lengths]

    article = random_lines(1) + random_lines(6)
    paragraphs = "".join(f"<p>{line}" for line in article[1:])
    comments = "".join(
        f"<div><b>reader</b><p>{line}</p></div>" for line in random_lines(5)
    )
    page = f"""<div><a href="/">Home</a> <a href="/all">Archive</a></div>
        <div id="cookieNotice">{random_lines(1)[0]}</div>
        <div><h1>{article[0]}</h1>{paragraphs}<div class="ad">{random_lines(1)[0]}</div></div>
        <div class="comments">{comments}</div>
        <form>Write to us <input></form><div>&copy; us</div>"""
    return page, "\n".join(article)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;\n\t<i title='>'>c</i>d ", ["a &amp; b é cd"]),
        ("<p>d<P><b>e<br>f</p>g<!-- <p>c --> 1 < 2", [*"def", "g 1 < 2"]),
        ("<title>t</title><script>x='</p>'</script><style>p{}</style>shown", ["shown"]),
        pytest.param(
            "&#" + "9" * 5_000 + ";" + "<a <!--" * 50_000, ["\ufffd"], id="unclosed"
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div></b><table><td>d<td>e<tr><th>f",
            [*"abcdef"],
        ),
        (
            "a<span hidden>x</span>b<div style='display: none'><p>y</div><button>z</button>",
            ["ab"],
        ),
        ("<svg/><p>after<![weird]><?xml?> <a href=", ["after"]),
        ("<script src=/js/>var a=1;</script><svg><path/></svg>b<p/>c", ["b", "c"]),
        ("", []),
    ],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert PageTree(markup).blocks == blocks


def test_model_trained_on_markup_labels_generalizes(spark, data_dir):
    pages = queries.read_corpus(spark, data_dir, "pages")
    rows_by_id = collect_by_id(
        queries.extract_page_texts(pages, label_by_markup(pages, 30)), "page_id"
    )
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<br>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert tuple(rows_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )


def test_learns_layout_from_labelled_pages(spark):
    model = fit_page_model(
        frame(spark, LABELLED_SCHEMA, [*map(blog_page, range(60)), (None, None)])
    )
    held_out = frame(spark, LABELLED_SCHEMA, map(blog_page, range(100, 200)))
    assert held_out.filter(main_text(model) == held_out.text).count() >= 98


def test_handles_edge_case_pages(spark):
    labelled = frame(spark, LABELLED_SCHEMA, map(blog_page, range(60)))
    page, text = blog_page(0)
    long_page = page.replace("</h1>", "</h1>" + "<p>More of it.</p>" * 50_000)
    rows = [(1, None, None), (2, "", ""), (3, "", "<div>" * 5_000), (4, "", long_page)]
    rows += [(None, "twice", page)] * 2
    pages = with_clashing_columns(
        frame(spark, PAGES_SCHEMA, rows), "text", "n_chars", "rank"
    )
    long_text = text.replace("\n", "\n" + "More of it.\n" * 50_000, 1)
    expected = [(None, text), (None, text), (1, ""), (2, ""), (3, ""), (4, long_text)]
    assert (
        rows_of(queries.extract_page_texts(pages, labelled), "page_id", "text")
        == expected
    )


def test_long_scripts_do_not_exclude_pages_from_training(spark):
    script = f"<script>{'x' * 210_000}</script>"
    rows = [
        (n, "", f"{script}<nav>Home</nav><article><p>Story {n}.</article>")
        for n in range(9)
    ]
    pages = frame(spark, PAGES_SCHEMA, rows)
    result_df = queries.extract_page_texts(pages, label_by_markup(pages))
    assert rows_of(result_df, "text") == [(f"Story {n}.",) for n in range(9)]


def test_empty_training_set_raises_and_empty_input_returns_no_rows(spark):
    pages = frame(spark, PAGES_SCHEMA, [(1, "", "<p>No article is marked up.")])
    with pytest.raises(ValueError, match="to learn from"):
        queries.extract_page_texts(pages, label_by_markup(pages))
    assert (
        rows_of(
            queries.extract_page_texts(
                pages.limit(0), frame(spark, LABELLED_SCHEMA, [blog_page(0)])
            )
        )
        == []
    )


def test_query_handles_hand_written_and_unseen_layouts(spark, rng, tmp_path):
    lines = [
        "On the law of tides",
        *(" ".join(prose(rng, 30).split()) for _ in range(4)),
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    section = (
        f'<section id="related-work"><h2>Related work</h2><p>{lines[1]}</p></section>'
    )
    table = '<table><thead class="head"><tr><th>Port<th>Tide</thead><tr><td>Quay<td>High</table>'
    hand_written = {
        f'<article class="post category-legal">{article}</article>': lines,
        f'<article class="social">{article}</article>': lines,
        f"<article>{article}{section}</article>": [*lines, "Related work", lines[1]],
        f"<article>{article}{section.replace('work', 'posts')}</article>": lines,
        f"<article>{article}{table}</article>": [
            *lines,
            "Port",
            "Tide",
            "Quay",
            "High",
        ],
        f"<main>{article}<script src=/js/>var a=1;</script></main>": lines,
        "": [],
    }
    render_page = (
        f'<nav><a href="/">Home</a></nav>{{}}<footer><p>{lines[2]}</p></footer>'.format
    )
    rows = [
        (0, "\n".join(text), render_page(body)) for body, text in hand_written.items()
    ]
    pages = frame(spark, PAGES_SCHEMA, rows)
    for group_id, tricky in ((1, False), (2, True)):
        unseen = generate_synthetic_pages(spark, range(5_000, 5_500), tricky)
        pages = pages.union(unseen.selectExpr(f"{group_id}L", "text", "html"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    mismatches = rows_of(
        queries.html_extraction(spark, str(tmp_path)).filter("text <> url")
    )
    assert [row for row in mismatches if row[0] == 0] == []
    mismatch_counts = Counter(row[0] for row in mismatches)
    assert mismatch_counts[1] <= 0.1 * 500 and mismatch_counts[2] <= 0.2 * 500
