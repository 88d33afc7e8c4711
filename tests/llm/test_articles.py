"""Tests for article extraction. All pages are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm import articles
from tallyhouse.llm.articles import extract_articles, extract_site_articles
from tallyhouse.llm.markup import read_page
from tallyhouse.llm.wrappers import infer_wrapper
from tests.llm.corpora import generate_text
from tests.support import to_multiset, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string, text string, host string"

LAYOUTS = {
    "semantic": """<header><h1>The Daily Test</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<footer>{legal}</footer></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside><footer>{legal}</footer>""",
    "named": """<div class="page sidebar-layout"><div id="topMenu">{menu}</div>
        <div class="cookie-bar">{notice}</div>
        <div class="post post-{number}"><h1>{title}</h1>
        <div class="entry">{first}<div class="ad-slot">{teaser}</div>
        {rest}</div></div><div class="comments">{comments}</div><div class="sidebar">{teaser}</div></div>""",
    "meaningless": """<div class="a1">{menu}</div>{maybe_notice}
        <div class="b7"><div class="c3"><h1>{title}</h1>
        {first}<div class="k9">Advertisement</div>{rest}<div class="q2">{menu}</div></div>
        <div class="d4"><h3>More</h3><p>{teaser}</p></div></div><div class="e5">{comments}</div>
        <div class="f6"><p>{legal}</p></div>""",
    "bare": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div><p>{legal}</p></div>""",
    "table": """<form><table><tr><td colspan=2>The Daily Test<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{legal}</table><button>Send</button></form>""",
    "minor_title": """<h1>The Daily Test</h1><div class="m">{menu}</div><div class="x"><h2>{title}</h2>
        <div class="y">{body}</div></div><div class="z">{comments}</div><div class="w">{legal}</div>""",
    "split": """<div class="m">{menu}</div><div class="x"><h1>{title}</h1><div class="lead">{first}</div>
        <div class="n">{notice}</div><div class="more">{rest}</div><div class="z">{comments}</div></div>
        <div class="w">{legal}</div>""",
    "untitled": """<div class="f3ad9">{menu}</div><div class="x has-comments tag-{number}">{body}</div>
        <div class="z"><div class="y"><p>{remark}</p></div></div>""",
    "boxes": """<div class="m">{menu}</div><div class="x"><h1>{title}</h1>{boxes}</div>
        <div class="w">{legal}</div>""",
}


def make_page(layout, page_number):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = Random(page_number)
    title = generate_text(rng, 5)
    paragraphs = [
        generate_text(rng, rng.randrange(15, 60)) for _ in range(rng.randint(2, 6))
    ]
    html_paragraphs = [
        f"<p>{text.replace(' ', ' <a href=/x>', 1).replace(' w', '</a> w', 1)}</p>"
        for text in paragraphs
    ]
    notice = "We keep small files on your device, and by reading on you agree to all that this may entail."
    comments = [
        f"<div class='r'><div class='u'>reader{n}</div><p>{generate_text(rng, rng.randrange(5, 90))}</p></div>"
        for n in range(rng.randrange(5))
    ]
    links = "".join(
        f"<li><a href='/{n}'>Section {n}</a>" for n in range(rng.randint(3, 6))
    )
    html = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        body="".join(html_paragraphs),
        first=html_paragraphs[0],
        rest="".join(html_paragraphs[1:]),
        boxes="".join(f"<div class='t'>{text}</div>" for text in paragraphs),
        menu=f"<ul>{links}</ul>",
        teaser=generate_text(rng, 14),
        remark=generate_text(rng, 500 if page_number % 5 == 4 else 10),
        comments="".join(comments),
        notice=notice,
        maybe_notice=f"<div class='n8'>{notice}</div>" * (page_number % 2),
        legal="Copyright The Daily Test. No part of this site may be copied without asking us first. "
        * 6,
    )
    article = "\n".join(paragraphs if layout == "untitled" else [title, *paragraphs])
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{html}",
        article,
    )


# These layouts need at least two pages to distinguish template text from content.
LAYOUTS_NEEDING_COMPARISON = ("meaningless", "minor_title")


@pytest.mark.parametrize(
    ("layout", "pages"),
    [
        (name, pages)
        for name in LAYOUTS
        for pages in (1, 2, 30)
        if pages > 1 or name not in LAYOUTS_NEEDING_COMPARISON
    ],
)
def test_extracts_article_from_every_layout(layout, pages):
    html_pages, expected = zip(
        *[make_page(layout, page_number) for page_number in range(pages)]
    )
    assert extract_site_articles(html_pages) == list(expected)


def test_infer_wrapper_generalizes_mismatches_to_slots_and_optional_or_repeated_groups():
    item_template = "<div class=q>{}</div><div class=a>Yes</div>"
    html_pages = [
        "<div class=top>Shop</div>" + item_template.format("One"),
        "<div class=top>Shop</div><div class=sale>Sale</div>"
        + item_template.format("Two")
        + item_template.format("Three"),
    ]
    expected = "<html><div top>Shop</div>(<div sale>Sale</div>)?(<div q>#SLOT</div><div a>Yes</div>)+</html>"
    assert str(infer_wrapper(map(read_page, html_pages))) == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;&lt;p&gt; <b>bo</b>ld\n\t x", "a & b é<p> bold x"),
        ("<P>one<br>two<p title='>'>1 < 2</div></p>", "one\ntwo\n1 < 2"),
        (
            "<script>'</p><p>no'</script><!-- <p>no --><style>p{}</style>"
            "<p>yes<span hidden>no</span><script>no",
            "yes",
        ),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table><form>no</form></article>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>start" + "<a " * 50_000, "start"),
        ("<p>word</p><div>box</div>" * 20_000, "\n".join(["word", "box"] * 20_000)),
    ],
    ids=[
        "references",
        "broken",
        "unread",
        "blocks",
        "no_article",
        "deep",
        "unclosed",
        "long",
    ],
)
def test_parses_html_like_a_browser(html, text):
    assert extract_site_articles([html]) == [text]


@pytest.mark.parametrize(
    ("digits", "character"),
    [("9" * 5000, "\ufffd"), ("0" * 5000 + "65", "A"), ("0" * 5000, "\ufffd")],
    ids=["too_high", "padded", "zero"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    assert extract_site_articles([f"<p>a &#{digits}; b"]) == [f"a {character} b"]


@pytest.mark.parametrize(
    "unread",
    [
        "<!-->",
        "<!--->",
        "<!-- no --!>",
        "<script>no</script type>",
        "<svg/>",
        "<svg><svg></svg><text>no</text></svg>",
        "<button><div>no</div><p>no<br>no</button>",
        "<video><p>no</p></video>",
        "<noscript><img src=x><div>no</div></noscript>",
        "<template><ul><li>no<li>no</ul></template>",
        "<ins class=advert>no</ins>",
        "<span class='ad-label'><span>no</span> no</span>",
    ],
)
def test_skips_non_content_markup_without_affecting_surrounding_text(unread):
    assert extract_site_articles(
        [f"<article><p>a {unread} b</p>{unread}<p>c</p></article>"]
    ) == ["a b\nc"]


@pytest.mark.parametrize(
    "html",
    [
        "<p>a</p><x-popup hidden><p>no</p></x-popup><p>b</p>",
        "<p>a<span hidden>no<p>b",
        "<p>a<button>no</p><p>b",
        "<ul><li>a<span hidden>no<li>b</ul>",
        "<p>a</br>b",
        "<div>" * 500
        + "<nav>no</nav><p>a</p><div hidden>no</div><p>b</p><footer>no</footer>",
    ],
    ids=[
        "blocks_inside",
        "next_paragraph",
        "end_tag",
        "next_item",
        "line_break",
        "deep",
    ],
)
def test_hidden_and_block_elements_close_at_explicit_or_implied_end_tags(html):
    assert extract_site_articles([f"<article>{html}</article>"]) == ["a\nb"]


def test_heading_is_not_classified_as_boilerplate_by_its_anchor_id():
    html = """<article><h1>Title</h1><p>a</p><h2 id="related-work">Related work</h2><p>b</p>
        <h3 class="related-title">Read on</h3><h2 id="comments">Comments</h2></article>"""
    assert extract_site_articles([html]) == ["Title\na\nRelated work\nb"]


def test_article_on_duplicate_pages_is_not_treated_as_template():
    html, text = make_page("bare", 1)
    assert (
        extract_site_articles([f"<div class=x>visit {n}</div>{html}" for n in range(5)])
        == [text] * 5
    )


def test_extract_articles_handles_skewed_host_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(articles, "COHORT_BYTES", 64 * 1024)
    cases = [
        (n, f"https://hot.test/{n}", *make_page("meaningless", n)) for n in range(200)
    ]
    cases += [
        (n, f"http://{layout}.test/{n}?a=b", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(5)
    ]
    cases += [(None, None, "<p>é😀", "é😀"), (1, "no url", None, ""), (2, "", "", "")]
    cases += [(3, "//copies.test", *make_page("semantic", 3))] * 150
    articles_df = extract_articles(
        create_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert to_multiset(articles_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_articles(create_df(spark, PAGES_SCHEMA)).collect() == []
