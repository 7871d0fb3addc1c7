"""Test extraction of visible text from synthetic HTML pages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm import text_boxes
from cardmart.llm.html_text import extract_text, render
from tests.llm.corpora import table

PAGES = {
    "blocks": (
        "<h1>A</h1><div>b  <i>c</i>\n d<div>e</div>f</div><p>g<br>h<br><br>i",
        "A\n\nb c d\ne\nf\n\ng\nh\n\ni",
    ),
    "implied paragraph ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "head without tags": (
        "<!DOCTYPE html><title>t<b></title><meta charset=x><script>'</p><p>'</script>a",
        "a",
    ),
    "entities": (
        "a&amp;b &lt;p&gt; &copy &#x41;&nbsp;&nbsp;c 1 < 2",
        "a&b <p> © A  c 1 < 2",
    ),
    "quoted brackets and comments": (
        '<a title="a > b">c</a><!-- <p>x -->d<!-- open',
        "cd",
    ),
    "hidden": (
        '<p hidden>x<p>a<span style="color:red; DISPLAY : none">x</span><template><p>x</template>b',
        "ab",
    ),
    "visible again": (
        '<div style="visibility:hidden">x<b style="visibility:visible">a</b>x</div>',
        "a",
    ),
    "style sheets": (
        "<style>.ad, #x {display:none} i.ad {display:inline} @media print { b {display:none} } /* u{display:none} */"
        '</style><span class="big ad">x</span><i class=ad>a</i><b>b</b><b id=x>x</b><u>c</u>',
        "abc",
    ),
    "hidden body": ("<body hidden>x", ""),
    "hidden root": (
        "<style>html.off {visibility:hidden}</style><html class=off>x<b style=visibility:visible>a",
        "a",
    ),
    "media": (
        "<style>@media screen { i {display:none} @media (max-width: 40em) { b {display:none} } u {display:none} }"
        "@media print, only screen and (min-width:900px) { s {display:none} } q {display:none}</style>"
        "<style media=print>b {display:none}</style><i>x</i><b>a</b><u>x</u><s>x</s><q>x</q>",
        "a",
    ),
    "important": (
        "<style>i {display:none ! important} #own {display:inline}</style><i id=own>x</i>"
        '<i style="display:inline">x</i><i style="display:inline !important; display:none">a</i>',
        "a",
    ),
    "inputs": (
        "<input value=a><input type=hidden value=x><input type=password value=x><input type=radio value=x>"
        "<input placeholder=b><input type=submit><input type=button value=c>",
        "a b Submit c",
    ),
    "folded": (
        "<details><summary>a</summary>x</details><select><option>x<option selected>b</select><dialog>x",
        "a\nb",
    ),
    "misnested": ("<a hidden><div>x</a></div>a<svg><title/><text>b</text></svg>", "ab"),
    "preformatted": ("a<pre>\n  b\n\n   <b>c</b></pre>d", "a\n\n  b\n\n   c\n\nd"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li hidden>x<li>c<br>d</ol><li>e</ul><ol reversed><li>f<li>g</ol>",
        "- a\n  9. b\n  10. c\n      d\n- e\n\n2. f\n1. g",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>Sales<tfoot><tr><td>Sum<td>12<tbody><tr><th>City<th>N<tr><td>東京都<td>5</table>a",
        "Sales\nCity   | N\n東京都 | 5\nSum    | 12\n\na",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>e<tr><td>b<br>bb<td>c<td>d</table>",
        "a | wide cell | e\n  | b  | c    | d\n  | bb",
    ),
    "stray and nested": (
        "<table>s<tr><td>a<td><table><td>b<td>c<tr><td>d</table></table>",
        "s\na | b | c\n  | d",
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    html, expected = PAGES[name]
    assert render(html) == expected


@pytest.mark.parametrize("wrapper", ["<div>", "<span>", "<section><em>", "<table><td>"])
def test_nesting_depth_does_not_affect_output(wrapper):
    names = ["hidden", "lists", "table", "spans", "style sheets"]
    page = "".join(f"<div>{PAGES[name][0]}</div><hr>" for name in names)
    expected = "\n\n".join(PAGES[name][1] for name in names)
    assert render(wrapper * 10 + page) == render(wrapper * 10_000 + page) == expected


def test_deep_lists_and_wide_tables_stay_aligned():
    assert render("<ol><li>a" * 3_000).split("\n") == [
        f"{'   ' * depth}1. a" for depth in range(3_000)
    ]
    rows = [["x" * 500, *"a" * 200], ["b", *["cc"] * 200]]
    lines = render(
        "<table>" + "".join(f"<tr><td>{'<td>'.join(row)}" for row in rows)
    ).split("\n")
    assert lines == [
        " | ".join([row[0].ljust(500), *(cell.ljust(2) for cell in row[1:])]).rstrip()
        for row in rows
    ]


def test_padding_over_limit_collapses_to_single_spaces(monkeypatch):
    monkeypatch.setattr(text_boxes, "MAX_PADDING", 1_000)
    assert (
        render(f"<table><td>{'x' * 600}<td>a<tr><td>b<td>c")
        == f"{'x' * 600} | a\nb | c"
    )
    assert render(f"<p>{'x' * 600}<ul><li>a<br>b") == f"{'x' * 600}\n\n- a\n  b"


def random_block(rng, depth):
    """Return random well-formed HTML and its expected lines, laid out by naive string joining and padding."""
    kind = (
        rng.choice(["text", "ul", "ol", "table", "blockquote", "paragraphs"])
        if depth
        else "text"
    )
    if kind == "text":
        lines = ["w" * rng.choice([1, 5, 90]) for _ in range(rng.randint(1, 2))]
        return "<b hidden>x</b><br>".join(f" <i>{line}</i>\n" for line in lines), lines
    children = [
        random_block(rng, depth - 1) for _ in range(4 if kind == "table" else 2)
    ]
    if kind == "blockquote":
        return f"<blockquote>{children[0][0]}</blockquote>", [
            line and f"  {line}" for line in children[0][1]
        ]
    if kind == "paragraphs":
        return "".join(f"<figure>{html}</figure>" for html, _ in children), [
            *children[0][1],
            "",
            *children[1][1],
        ]
    lines = []
    if kind == "table":
        width = max(len(line) for _, cell in children[::2] for line in cell)
        for (_, left), (_, right) in (children[:2], children[2:]):
            left = left + [""] * (len(right) - len(left))
            lines += [
                f"{left_line:{width}} | {right_line}".rstrip()
                for left_line, right_line in zip(left, right)
            ] + left[len(right) :]
        return (
            "<table><td>{}<td>{}<tr><td>{}<td>{}</table>".format(
                *(html for html, _ in children)
            ),
            lines,
        )
    for number, (_, item) in enumerate(children, 1):
        marker = f"{number}. " if kind == "ol" else "- "
        lines += [
            line and (" " * len(marker) if i else marker) + line
            for i, line in enumerate(item)
        ]
    return f"<{kind}><li>{children[0][0]}<li>{children[1][0]}</{kind}>", lines


def test_random_pages_match_naive_layout():
    rng = random.Random(41)
    for _ in range(400):
        html, lines = random_block(rng, 4)
        assert render(html) == "\n".join(lines)


TAGS = "p div b a ul ol li table tr td th tbody thead caption pre h1 h2 br dl dd blockquote button body".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=30
    )
)
def test_malformed_html_never_drops_or_duplicates_text(tags):
    text = render(
        "".join(f"<{slash}{tag}>[{i}]" for i, (slash, tag) in enumerate(tags))
    )
    assert [text.count(f"[{i}]") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "opener",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999 rowspan=0>", "<<"],
)
def test_very_deep_and_very_wide_pages_preserve_all_text(opener):
    assert render("<table>" + f"{opener} word " * 5_000).count("word") == 5_000


def test_oversized_numeric_character_reference_becomes_replacement_character():
    assert render(f"a&#{'9' * 5_000};b") == "a\ufffdb"


def test_extract_text_handles_null_and_duplicate_pages(spark):
    pages_df = table(
        spark,
        [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "b")],
        "page_id",
        "html",
    )
    assert sorted(row.text for row in extract_text(pages_df).collect()) == [
        "",
        "",
        "a",
        "a",
        "b",
    ]
