"""Tests for article extraction on held-out layouts, and for the underlying HTML parser and tree decoder."""

import html
import itertools
import re
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obscube.llm import queries
from obscube.llm.dom import parse_pages
from obscube.llm.main_text import (
    decode_tree,
    default_extractor,
    extract_main_text,
    extract_articles,
    train_extractor,
)
from obscube.llm.node_features import node_features
from obscube.llm.page_layouts import generate_synthetic_pages
from tests.builders import make_df, collect_column, collect_tuples
from tests.llm.corpus import generate_prose, with_conflicting_columns

# Synthetic test pages. Format placeholders mark the article content; everything else is boilerplate.
MENU_HTML = "".join(
    f"<li><a href='/{name}'>{name}</a></li>"
    for name in ["Home", "News", "Sport", "About us"]
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_prose(50 + n, 90)}</p></div>" for n in range(6)
)
ASIDE_TEXT = generate_prose(60, 45)
LAYOUTS = {
    "semantic": f"""
        <header><h1>The Site</h1><nav><ul>{MENU_HTML}</ul></nav></header>
        <main><article><header><h1>{{title}}</h1></header><p>{{a}}</p><aside><p>{ASIDE_TEXT}</p></aside><h2>{{sub}}</h2>
        <ul><li>{{b}}<li>{{c}}</ul><footer>Filed under things</footer></article>
        <section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section></main><footer><p>{ASIDE_TEXT}</p></footer>""",
    "named boxes": f"""
        <div id="cookie-banner"><p>{ASIDE_TEXT}</p><button>Accept</button></div><div class="topMenu"><ul>{MENU_HTML}</ul></div>
        <div class="layout has-sidebar"><div class="entry-content"><h1>{{title}}</h1><p>{{a}}</p>
        <div class="ad-slot">{ASIDE_TEXT}</div><h3>{{sub}}</h3><blockquote>{{b}}</blockquote><p>{{c}}</p>
        <form><p>{ASIDE_TEXT}</p><label>Mail</label><input></form></div>
        <div class="sidebar"><p>{ASIDE_TEXT}</p></div></div><div class="comment-list">{COMMENTS_HTML}</div>""",
    "nameless boxes": f"""
        <div><ul>{MENU_HTML}</ul></div><div><div><h1>{{title}}</h1><div>{{a}}</div><div>{{sub}}</div><div>{{b}}</div>
        <div>{{c}}</div></div><div><h3>More</h3><ul>{MENU_HTML}</ul></div></div><div>All our own work</div>""",
    "table": f"""
        <table><tr><td><ul>{MENU_HTML}</ul><td><h2>{{title}}</h2>{{a}}<br><br>{{sub}}<p>{{b}}<p>{{c}}
        <tr><td colspan=2><a href="/">Imprint</a> | <a href="/">Contact</a></table>""",
    "comments inside": f"""
        <article><h1>{{title}}</h1><section><p>{{a}}</p></section><section><h2>{{sub}}</h2><p>{{b}}</p><p>{{c}}</p>
        </section><div class="comments">{COMMENTS_HTML}</div></article>""",
    "advert inside a paragraph": f"""
        <nav><ul>{MENU_HTML}</ul></nav><article><h1>{{title}}</h1><p>{{a}} <span class="ad">{ASIDE_TEXT}</span> {{sub}}</p>
        <p><span class="sponsored">Buy now</span>{{b}}</p><script src=http://x/>go()</script><p>{{c}}</p></article>""",
    "furniture named like its heading": f"""
        <article><h1>{{title}}</h1><p>{{a}}</p><h2 id="social-media">{{sub}}</h2><p>{{b}}</p><p>{{c}}</p>
        <section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section></article>
        <section id="related-stories"><h2>Related stories</h2><ul>{MENU_HTML}</ul></section>
        <section id="discussion"><h2>Discussion</h2>{COMMENTS_HTML}</section>""",
    "nothing else": "<h1>{title}</h1><p>{a}<p>{sub}<p>{b}<p>{c}",
}
MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<td>",
    "<b>",
    "</b>",
    "<a href=x>",
    "</a>",
    "<!--",
    "-->",
    "<![",
]
MARKUP += [
    "<script>",
    "</script>",
    "<svg>",
    "</svg>",
    "<p hidden>",
    "<",
    "&#",
    "word ",
    " ",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return default_extractor(spark)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&#233;&#x1F600; &copy</p>", ["a &lt; bé😀 ©"]),
        ("<p> un<b>bro</b>ken\n\t line<br>next&nbsp;</p>", ["unbroken line next"]),
        ("<div>before<p>in</p>after</div>", ["before", "in", "after"]),
        ("<p><b>open<br><p>closed</b> on", ["open", "closed on"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c --><p>seen",
            ["seen"],
        ),
        (
            "<p hidden>no<p>yes<span style='display: none'>no</span><select><option>no</select>",
            ["yes"],
        ),
        ("<p title='a > b'>1 < 2<![if x]></p>", ["1 < 2"]),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
        (
            "<svg/><script src='a'/><P HIDDEN>no</P><!--><p>yes<a href='cut short",
            ["yes"],
        ),
        ("<p>start" + "<a" * 500_000, ["start"]),
        ("<script src=http://x/>no</script><script src=a />yes", ["yes"]),
        (
            "<p>un<span class=ad>buy <b>it</b></span>broken<p>next",
            ["unbroken", "buy it", "next"],
        ),
    ],
    ids="references spacing runs unclosed unseen hidden marks huge-reference cut-short endless-tag slash inset".split(),
)
def test_parser_extracts_visible_text_blocks(markup, blocks):
    assert list(filter(None, parse_pages([markup]).texts)) == blocks


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP), max_size=40).map("".join))
def test_malformed_html_parses_to_valid_tree_with_batch_independent_features(markup):
    nodes = parse_pages([markup])
    node_ids = np.arange(1, len(nodes.texts))
    assert (nodes.parents[1:] < node_ids).all() and (
        nodes.ends[1:] <= nodes.ends[nodes.parents[1:]]
    ).all()
    assert [bool(text) for text in nodes.texts[1:]] == list(
        nodes.ends[1:] == node_ids + 1
    )
    batch_features = node_features(parse_pages([LAYOUTS["semantic"], "", markup]))
    np.testing.assert_array_equal(
        node_features(nodes), batch_features[-len(nodes.texts) :]
    )


def test_decoding_returns_consistent_masks_and_preserves_consistent_input():
    nodes = parse_pages(["<div><p>a<p>b</div><div><div><p>c<p>d</div>e</div>"])
    num_nodes = len(nodes.texts)
    rng = np.random.default_rng(0)
    is_leaf = np.array([bool(text) for text in nodes.texts])
    consistent_masks = []
    for leaf_labels in itertools.product([False, True], repeat=is_leaf.sum()):
        is_selected = np.zeros(num_nodes, bool)
        is_selected[is_leaf] = leaf_labels
        consistent_masks.append(
            [is_selected[node : nodes.ends[node]].any() for node in range(num_nodes)]
        )
    assert all(
        list(decode_tree(nodes, margins)) in consistent_masks
        for margins in rng.normal(size=(200, num_nodes))
    )
    assert all(
        list(decode_tree(nodes, np.where(mask, 1.0, -1.0))) == mask
        for mask in consistent_masks
    )


def test_decoding_matches_brute_force_path_search():
    nodes = parse_pages([LAYOUTS["semantic"]])
    children = [
        np.flatnonzero(nodes.parents[1:] == node) + 1
        for node in range(len(nodes.texts))
    ]

    def list_leaf_paths(node):
        return [
            [node, *subpath]
            for child in children[node]
            for subpath in list_leaf_paths(child)
        ] or [[node]]

    def compute_gain(node, margins):
        return max(
            reduce(lambda acc, margin: margin + min(acc, 0), margins[path][::-1])
            for path in list_leaf_paths(node)
        )

    def select_nodes(node, margins):
        gains = {child: compute_gain(child, margins) for child in children[node]}
        selected_children = [
            child
            for child, gain in gains.items()
            if gain > 0 or gain == max(gains.values())
        ]
        return [
            node,
            *(
                descendant
                for child in selected_children
                for descendant in select_nodes(child, margins)
            ),
        ]

    for margins in np.random.default_rng(1).normal(0.5, 1, size=(100, len(children))):
        assert list(np.flatnonzero(decode_tree(nodes, margins))) == (
            select_nodes(0, margins) if compute_gain(0, margins) > 0 else []
        )


@pytest.mark.parametrize(
    ("box", "first", "second", "kept"),
    [(-1, 9, 9, ""), (3, -1, -2, "a"), (1, -3, -2, "")],
    ids=[
        "a rejected box hides its text",
        "a sure box keeps its best text",
        "sure texts overrule their box",
    ],
)
def test_decoding_resolves_parent_child_conflicts(box, first, second, kept):
    nodes = parse_pages(["<div><p>a<p>b</div><p>c"])
    is_selected = decode_tree(nodes, np.array([9.0, box, first, second, 9.0]))
    assert "".join(itertools.compress(nodes.texts, is_selected)) == kept + "c"


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("words", [24, 240])
def test_extracts_exact_article_from_handwritten_layouts(extractor, layout, words):
    article = {
        "title": generate_prose(1, 6),
        "a": generate_prose(2, words),
        "sub": generate_prose(3, 3),
        "b": generate_prose(4, 12),
        "c": generate_prose(5, words),
    }
    assert extract_articles([LAYOUTS[layout].format(**article)], extractor) == [
        " ".join(article.values())
    ]


@pytest.mark.parametrize(
    "section",
    [
        "<section id='{name}'><h2>{title}</h2><p>{text}</p></section>",
        "<section id='{name}'><h2>On {title}</h2><dl><dt>A term<dd><p>{text}</dl></section>",
        "<section id='{name}'><p>{text}</p></section>",
        "<div class='section' id='{name}'><h2>2.1 {title}</h2><p>{text}</p></div>",
        "<h2 id='{name}'>{title}</h2><p>{text}</p>",
        "<h2><span id='{name}'>{title}</span></h2><p>{text}</p>",
    ],
    ids=[
        "sections",
        "other headings",
        "no headings",
        "boxes",
        "headings",
        "spans in headings",
    ],
)
@pytest.mark.parametrize("frame_tag", ["article", "div role='main'"])
def test_preserves_content_sections_with_boilerplate_like_ids(
    extractor, section, frame_tag
):
    section_ids = "history discussion related-work side-effects search-algorithms social-media file-menu cookie-recipes"
    sections = [
        section.format(
            name=section_id,
            title=section_id.replace("-", " ").capitalize(),
            text=generate_prose(n, 12 + 12 * (n % 4)),
        )
        for n, section_id in enumerate(section_ids.split())
    ]
    manual = f"<h1>A manual</h1><p>{generate_prose(99, 48)}</p>{''.join(sections)}"
    page = f"<nav><ul>{MENU_HTML}</ul></nav><{frame_tag}>{manual}</{frame_tag.split()[0]}><footer>{ASIDE_TEXT}</footer>"
    assert extract_articles([page], extractor) == [
        " ".join(re.sub("<[^>]*>", " ", manual).split())
    ]


def test_word_precision_and_recall_are_high_on_held_out_pages(extractor):
    pages, blocks = zip(*generate_synthetic_pages(400, seed=1))
    actual_words = [
        set(text.split()) for text in extract_articles(list(pages), extractor)
    ]
    expected_words = [set(" ".join(page_blocks).split()) for page_blocks in blocks]
    true_positives = sum(len(a & b) for a, b in zip(actual_words, expected_words))
    assert true_positives > 0.97 * sum(
        map(len, actual_words)
    ) and true_positives > 0.97 * sum(map(len, expected_words))


def test_extracts_article_element_text_from_sample_pages(spark, corpus_dir):
    pages = collect_column(
        queries.read_table(spark, corpus_dir, "pages"), "html", "page_id"
    )
    articles = (
        re.sub("<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1])
        for page in pages
    )
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    actual = collect_tuples(queries.page_texts(spark, corpus_dir).drop("url"))
    assert actual == [
        (page_id, text, len(text)) for page_id, text in enumerate(expected)
    ]


def test_extractor_learns_from_custom_labels(spark):
    texts = [(generate_prose(n, n), generate_prose(100 + n, 9)) for n in range(10, 50)]
    pages = [
        (f"<article><p>{article}</article><footer>{footer}</footer>", [footer])
        for article, footer in texts
    ]
    training_df = make_df(
        spark, "html string, main_blocks array<string>", [*pages[1:], (None, None)]
    )
    assert (
        extract_articles([pages[0][0]], train_extractor(training_df, trees=10))
        == pages[0][1]
    )
    with pytest.raises(ValueError, match="no pages"):
        train_extractor(training_df.limit(0))


def test_returns_text_for_every_edge_case_page(spark, extractor):
    paragraphs = [generate_prose(n, 30) for n in range(5000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    deep_page = "<div>" * 3000 + f"<p>{generate_prose(1)}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", "<"),
        (3, "u", long_page),
        (4, "u", deep_page),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    texts = [
        text for *_, text in collect_tuples(extract_main_text(pages_df, extractor))
    ]
    assert texts[:3] == ["", "", ""] and texts[4:] == [
        " ".join(paragraphs),
        generate_prose(1),
    ]
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []
