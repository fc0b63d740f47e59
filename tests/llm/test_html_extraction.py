"""Test HTML extraction on synthetic pages, some with deliberately malformed markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    make_sentence,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan
from tripmart.llm.html_extraction import (
    extract_main_text,
    extract_article,
    gaussian_smooth,
    upper_cluster_mask,
)
from tripmart.llm.queries import page_articles

TITLE = "A made-up title"
BLOCKS = [
    make_sentence(1, 70),
    "Yes.",
    make_sentence(2, 40),
    make_sentence(3, 90),
    "The end.",
]
ARTICLE = "\n".join([TITLE, *BLOCKS])
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{block}</p>" for block in BLOCKS),
    "unclosed": "".join(f"<p><b>{block}<br>" for block in BLOCKS),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS),
    "breaks": "<br><br>".join(BLOCKS),
    "opening": "".join(f"<p>{block}</p>" for block in BLOCKS[:3]),
    "ending": "".join(f"<p>{block}</p>" for block in BLOCKS[3:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{make_sentence(n, 3)}</a>' for n in range(9))
    + "</ul>",
    "note": f"<p>{make_sentence(4, 25)}</p>",
    "remarks": "".join(
        f"<div><b>Reader {n}</b><p>{make_sentence(n, 120)}</p></div>"
        for n in range(5, 11)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{note}</header><nav>{links}</nav><main><article>
        <header>{title}</header>{opening}<aside>{note}</aside>{ending}<footer>{note}</footer>
        </article><section id="comments"><article>{remarks}</article></section></main>
        <form>{note}<textarea>{note}</textarea></form><footer>{note}</footer>""",
    "named": """<div id="cookieNotice">{note}</div><div class="site-header">{links}</div>
        <div class="page has-sidebar"><div class="post">{title}{opening}<div class="ad">{note}</div>
        {ending}</div><div class="comment-list">{remarks}</div><div id="sidebar">{remarks}</div>
        </div><div role="contentinfo">{note}</div>""",
    "unnamed": """<div>{note}</div><div>{links}</div><div><div>{title}{body}</div>
        <div>{links}{note}</div></div><div>{remarks}</div><div>{links}{note}</div>""",
    "title apart": """<div class="a">{links}</div><div class="b">{title}<div class="c">{divs}</div>
        </div><div class="d">{links}{note}</div>""",
    "in parts": """{links}<div>{title}<div class="t">{opening}</div><div>{links}</div>
        <div class="t">{ending}</div></div><div>{links}{note}</div>""",
    "sections": "<main>{title}<section>{opening}</section><section>{ending}</section></main>{note}",
    "table": "<table><tr><td>{links}<td>{title}{breaks}<td>{links}<tr><td>{note}</table>",
    "comments inside": "<div>{links}</div><div>{title}{body}<div>{remarks}</div></div>",
    "own header": """<div class="layout sidebar-left"><header>{links}</header><div class="post">
        <header>{title}</header>{body}</div><aside>{note}</aside></div><footer>{note}</footer>""",
    "in a form": "<form><div>{links}</div><div>{title}{body}</div></form>",
    "unclosed": "<nav>{links}</nav></span></div><article>{title}{unclosed}</article><footer>{note}",
    "bare": "{links}{title}{body}{links}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Tab</title><style>p{margin:0}</style><script>x="</p>"</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body class='nav-open'>{LAYOUTS[layout].format(**PARTS)}"
    assert extract_article(page) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>  Fish &amp;\n\t chips&#x21; &lt;b&gt; caf&eacute; </p>",
            "Fish & chips! <b> café",
        ),
        (
            "<p>un<b>break</b>able <a href=x>link</a><!-- no -->.</p>",
            "unbreakable link.",
        ),
        (
            "<p>One<br>two</p><p hidden>no</p><p style='display: none'>no</p>",
            "One\ntwo",
        ),
        (
            "<p>Read <button>Share</button><span class=ad>Buy</span>on<svg><text>x</svg>",
            "Read on",
        ),
        ("Just text, 1 < 2 &amp", "Just text, 1 < 2 &"),
        pytest.param("<p>Cut off" + '<a href="' * 50_000, "Cut off", id="cut off"),
        ("<nav><a href=/>Home</a></nav><footer>Nothing else is here.</footer>", ""),
    ],
)
def test_handles_inline_markup_entities_and_whitespace(page, text):
    assert extract_article(page) == text


@pytest.mark.parametrize(
    "later", ["", "<!-- x --><![endif]><script>//<![CDATA[ ]]></script>"]
)
@pytest.mark.parametrize(
    "mark",
    ["<!-->", "<!--->", "<!-- x --!>", "<![endif]-->", "<![ endif]>", "<![foo]>"]
    + ["<![>", "<![CDATA[ x >", "<img alt='x>"],
)
def test_malformed_markup_before_or_inside_article_preserves_text(mark, later):
    for layout in (
        "<nav>{links}</nav>{mark}<article>{title}{body}</article>{later}",
        "<nav>{links}</nav><article>{title}{opening}{mark}{ending}</article>{later}",
    ):
        assert (
            extract_article(layout.format(mark=mark, later=later, **PARTS)) == ARTICLE
        )


@pytest.mark.parametrize(
    "mark", ["<!-- x ->", "<![CDATA[ x >", "<![if x>", '<img alt=">" ']
)
def test_parses_entire_page_despite_repeated_malformed_markup(mark):
    assert extract_article(f"<p>Read {mark * 50_000}on").replace('" ', "") == "Read on"


@pytest.mark.parametrize(
    "mark", ["<!-- <p>no</p> -->", "<![CDATA[ 2 > 1 ]]>", '<i title="2 > 1">']
)
def test_handles_angle_brackets_in_valid_markup_even_after_malformed_markup(mark):
    assert extract_article(f"<p>Read {mark}<![foo]><img alt='x>{mark}on") == "Read on"


def test_smoothing_assigns_short_line_between_long_lines_to_upper_cluster():
    ratios = np.array([1, 0, 1, 1, 0, 0, 20, 1, 20, 20, 0, 0, 1, 1.0])
    assert np.flatnonzero(upper_cluster_mask(gaussian_smooth(ratios))).tolist() == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert gaussian_smooth(np.array([5.0])).shape == (1,)


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^<>]*>", str(LAYOUTS)) + [*"<>&x ", "<![", "<p>y"]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_edge_case_rows_without_truncation_or_shuffle(spark):
    long_page = "<div>" * 5_000 + PARTS["body"] * 2_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>\U0001f30d x"),
        (3, "<p>\U0001f30d x"),
        (None, long_page),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id BIGINT, html STRING"), "text", "n_chars"
    )
    result = extract_main_text(pages)
    full_text = "\n".join(BLOCKS * 2_000)
    assert_same_rows(
        result.select("page_id", "text", "n_chars"),
        [
            (1, "", 0),
            (2, "", 0),
            *[(3, "\U0001f30d x", 3)] * 2,
            (None, full_text, len(full_text)),
        ],
    )
    assert_extra_columns_preserved(result)
    assert "Exchange" not in get_query_plan(result)


def test_extracts_exactly_the_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_articles(spark, sample_dir), expected)
