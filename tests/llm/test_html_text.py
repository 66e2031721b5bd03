"""Tests for rendering HTML to text. Much of the markup is intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import with_conflicting_columns
from worksledger.llm.html_text import extract_text, render
from worksledger.llm.queries import page_texts

LAYOUT_CASES = {
    "<h1>Head</h1>\n<p> one  <b>two</b>,\n three </p><div>a</div><div>b</div>": "Head\n\none two, three\n\na\nb",
    "<p>one<p>two<br>three<br><br>four</p>five</p>six": "one\n\ntwo\nthree\n\nfour\n\nfive\n\nsix",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li>f</ul>": "- a\n  9. b\n  10. c\n      d\n  3. e\n- f",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>a<p>b</blockquote>": "term\n  meaning\nnext\n\n  a\n\n  b",
    "x<pre>\n  if a:\r\n\n    <i>b</i> </pre>": "x\n\n  if a:\n\n    b ",
    "a &amp; b &lt;c&gt; &copy 1 < 2 &#x41;&#"
    + "9" * 5000
    + ";": "a & b <c> © 1 < 2 A\N{REPLACEMENT CHARACTER}",
    "<a title='a > b' href=\"x>\">link</a><!-- <p>no</p> --><?pi?><!DOCTYPE x>.<img alt='": "link.",
    "<div style='display:inline'>a</div>b<span style='DISPLAY: block'>c</span><td>d": "ab\nc\nd",
}
HIDDEN_MARKUP = [
    "<script>var t='</p>';</script>",
    "<style>p::after{content:'x'}</STYLE >",
    "<head><title>x</title><meta charset=utf-8></head>",
    "<template><p>x</p></template>",
    "<noscript><p>x</noscript>",
    "<span hidden><span>x</span>x</span>",
    "<span style='color:red; display : none !important'>x</span>",
    "<span style=visibility:hidden><b>x</b></span>",
    "<i style='opacity:0'>x</i><svg/><svg><title>x</title><text>x</text></svg>",
    "<i class='a gone'>x</i><i id=off>x</i><style>/* } */ .gone, #off {display:none}</style>",
    "<dialog>x</dialog>",
]
TABLE_CASES = {
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Pear<td>3<tr><td>漢字漢<td>12</table>": [
        "Stock",
        "Item   | Count",
        "Pear   | 3",
        "漢字漢 | 12",
    ],
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<tr hidden><td>x<tr><td>dd<td><td>e<br>f</table>": [
        "a  | b | c",
        "   | wide cell",
        "dd |   | e f",
    ],
    "<table><tr><td>a</td>stray<td>b</table>after": ["stray", "a | b", "", "after"],
    "<table><tr><td><h1>Menu</h1><td><table><td>a<td>b</table></table>": [
        "Menu",
        "",
        "a | b",
    ],
}


@pytest.mark.parametrize(
    ("html", "text"), LAYOUT_CASES.items(), ids=range(len(LAYOUT_CASES))
)
def test_renders_blocks_lists_and_implied_tags(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize("html", HIDDEN_MARKUP)
def test_excludes_hidden_content(html):
    assert render(f"before {html} after")[1] == "before after"


def test_does_not_treat_visible_content_as_hidden():
    html = """<style>@media print {.a {display:none}}</style><i class=a aria-hidden=true>one</i>
        <i style=visibility:hidden>x <b style=visibility:visible>two</b></i>
        <details><summary>three</summary>x</details><details open>four</details>"""
    assert render(html)[1] == "one two\nthree\nfour"


@pytest.mark.parametrize(("html", "lines"), TABLE_CASES.items())
def test_aligns_table_cells(html, lines):
    assert render(html)[1].split("\n") == lines


VISIBLE_TAGS = "p div b a li ul ol dd table tr td th tbody caption form pre h1 br select option body blockquote".split()


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
        ),
        max_size=40,
    )
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))[1]
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(
        f"w{n}" for n in range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<b>w </i>",
        "<td rowspan=9999>w ",
        "< w",
    ],
)
def test_preserves_text_in_large_and_deeply_nested_pages(piece):
    start_time = time.process_time()
    assert render("<table><td>" + piece * 20_000)[1].count("w") == 20_000
    assert time.process_time() - start_time < 20


def test_extracts_text_for_every_row_without_shuffle(spark):
    rows = [
        (1, "<title> A\n&amp; B </title>x"),
        (1, "<title> A\n&amp; B </title>x"),
        (None, "y"),
        (2, None),
        (3, ""),
    ]
    texts = extract_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, "page_id bigint, html string")
        )
    )
    expected = [
        (1, "A & B", "x"),
        (1, "A & B", "x"),
        (None, None, "y"),
        (2, None, ""),
        (3, None, ""),
    ]
    assert_same_rows(texts.collect(), expected)
    assert "Exchange" not in physical_plan(texts)


def test_sample_page_text_includes_heading_and_excludes_scripts_and_styles(
    spark, sample_dir
):
    for page in page_texts(spark, sample_dir).collect():
        assert (
            page.title in page.text
            and "track(" not in page.text
            and "margin" not in page.text
        )
