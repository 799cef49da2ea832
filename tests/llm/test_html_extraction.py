"""Tests for HTML main text extraction. The pages defined in this file are synthetic."""

import random
import re
from itertools import compress
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import pytest

from caregauge.llm.block_features import BlockFeatures
from caregauge.llm.decision_tree import Tree
from caregauge.llm.html_blocks import split_page
from caregauge.llm.html_extraction import (
    extract_main_text,
    build_feature_matrix,
    fit_block_classifier,
)
from caregauge.llm.labelled_pages import generate_labelled_pages
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import prose, random_words, with_conflicting_columns
from tests.support import get_data_dir

FIRST, SECOND, OTHER = (prose(random.Random(seed), 4) for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Start</a><li><a href="/shop">Our shop</a></ul>'


@pytest.fixture(scope="module")
def classifier() -> Tree:
    return fit_block_classifier(generate_labelled_pages())


def extract_text_locally(classifier: Tree, html: str) -> str:
    page = split_page(html)
    return " ".join(
        block.text
        for block in compress(
            page.blocks, classifier.predict(build_feature_matrix([page]))
        )
    )


def without_names(html: str) -> str:
    """Strip class, id and role attributes and replace semantic tags with plain divs."""
    stripped = re.sub(r""" (class|id|role)=("[^"]*"|\w+)""", "", html)
    return re.sub(
        r"<(/?)(article|aside|footer|form|header|main|nav|section)\b",
        r"<\1div",
        stripped,
    )


def extract_text_with_spark(
    spark, pages: list[str | None], classifier: Tree | None = None
) -> list[str]:
    df = with_conflicting_columns(
        create_inline_table(spark, [(page,) for page in pages], "html string"),
        "text n_blocks",
    )
    return [row.text for row in extract_main_text(df.coalesce(2), classifier).collect()]


def test_blocks_are_flat_decoded_and_trimmed():
    html = """<title>Tab</title><style>p{}</style><script>var t="</p>";</script><!-- note --><![odd]>
    <p> caf&eacute;\n &amp;amp; t<b>e</b>a<br>&#x1F600;<p>two<div hidden>unseen</div>three <a href=x>and more"""
    blocks = split_page(html + '</a><img alt="cut off').blocks
    assert [block.text for block in blocks] == [
        "café &amp; tea 😀",
        "two",
        "three and more",
    ]
    assert [round(block.link_density, 2) for block in blocks] == [0, 0, 0.67]


def test_generalizes_to_unseen_layouts(spark):
    article_body = f"<p>{FIRST}</p><p>{SECOND}</p>"
    cases = {
        f"""<body class="has-sidebar"><nav>{MENU_HTML}</nav><div class=ad>{OTHER}</div><article><h1>Hi</h1><p><b>Oh.<br>
        <p>{FIRST}</p><div class="inline-advert">{OTHER}</div><p>Bye.</article>
        <footer>{OTHER}""": f"Hi Oh. {FIRST} Bye.",
        f"""<form id=page><main><article><header><h1>Title</h1><p>By A. Writer</header>{article_body}</article>
        <div id="readerComments"><article><p>{OTHER}</p></article></div></main></form>""": f"Title {FIRST} {SECOND}",
        f"""<div>{MENU_HTML}</div><div id="content">{article_body}<form><p>{OTHER}<button>Go</button></form></div>
        <div>{OTHER}</div><div role="contentinfo">{OTHER}</div>""": f"{FIRST} {SECOND}",
        f"<div>Site name</div>{MENU_HTML}{article_body}{MENU_HTML}<div>Since 1999</div>": f"{FIRST} {SECOND}",
        f"<p>{FIRST}</p>": FIRST,
        f"<article><h1><a href=a>Hi</a></h1><p>See <a href=b>this page</a>.</p>{MENU_HTML}</article>": "Hi See this page.",
        f'<div class="page sidebar-left"><article><h1>Hi</h1>{article_body}</article></div>': f"Hi {FIRST} {SECOND}",
    }
    assert extract_text_with_spark(spark, list(cases)) == list(cases.values())


ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
MISLEADING_PAGES = {
    f'<article class="post comments-open"><h1>Hi</h1><p>{FIRST}</p></article>': f"Hi {FIRST}",
    f'{MENU_HTML}<div class="content-sidebar-wrap"><div class="entry-content">{ARTICLE_HTML}</div></div>': f"{FIRST} {SECOND}",
    f'<div class="layout sidebar-right"><article><h2>Hi</h2>{ARTICLE_HTML}</article></div>': f"Hi {FIRST} {SECOND}",
    f'<form>{MENU_HTML}<div class="content">{ARTICLE_HTML}</div><div>Since 1999</div></form>': f"{FIRST} {SECOND}",
    f'<article><h1>Hi</h1><p>{FIRST}</p><section id="binary-search"><h2>Halves</h2><p>{SECOND}</p></section>': (
        f"Hi {FIRST} Halves {SECOND}"
    ),
    '<article><h1>Hi</h1><p>The <span class="search-highlight ad">council</span> met on Monday.</p></article>': (
        "Hi The council met on Monday."
    ),
    f'<article><h1>Hi</h1>{ARTICLE_HTML}</article><section id="discussion"><article><p>{OTHER}</p></article></section>': (
        f"Hi {FIRST} {SECOND}"
    ),
    f'<article><h1>Hi</h1>{ARTICLE_HTML}<div class="kommentare"><p>{OTHER}</p></div></article>': f"Hi {FIRST} {SECOND}",
    f'<div class="sidebar-left"><article>{"<div>" * 50}<h1>Hi</h1>{"</div>" * 50}{ARTICLE_HTML}': f"Hi {FIRST} {SECOND}",
}


@pytest.mark.parametrize("rewrite", [str, without_names])
def test_tolerates_misleading_or_missing_semantic_markup(classifier, rewrite):
    assert [
        extract_text_locally(classifier, rewrite(page)) for page in MISLEADING_PAGES
    ] == list(MISLEADING_PAGES.values())


SPLIT_PAGES = {
    f"{MENU_HTML}<article><p>Oh.</p>{ARTICLE_HTML}</article><footer>{OTHER}</footer>": f"Oh. {FIRST} {SECOND}",
    f"<article><h1>Hi</h1><section>{ARTICLE_HTML}</section><section><p>Bye.</p></section></article>{MENU_HTML}": (
        f"Hi {FIRST} {SECOND} Bye."
    ),
    f'<div><h1>Hi</h1><div class="text">{ARTICLE_HTML}</div><div class="ad">{OTHER}</div><div class="text">{ARTICLE_HTML}': (
        f"Hi {FIRST} {SECOND} {FIRST} {SECOND}"
    ),
    f"{MENU_HTML}<div><h1>Hi</h1><p>{FIRST}</p><div><pre>x = 1</pre></div><div>{ARTICLE_HTML}</div><p>Bye.</p></div>": (
        f"Hi {FIRST} x = 1 {FIRST} {SECOND} Bye."
    ),
    f'<nav>{MENU_HTML}</nav><div class="ad">{OTHER}</div><article></article><footer>{FIRST}</footer>': "",
}


def test_handles_split_untitled_and_empty_articles(classifier):
    assert [extract_text_locally(classifier, page) for page in SPLIT_PAGES] == list(
        SPLIT_PAGES.values()
    )


def test_sample_pages_yield_same_text_without_semantic_markup(classifier):
    for page in pq.read_table(f"{get_data_dir('sf0.01')}/pages.parquet")[
        "html"
    ].to_pylist():
        assert (
            extract_text_locally(classifier, without_names(page))
            == extract_text_locally(classifier, page)
            != ""
        )


def test_held_out_accuracy_depends_on_word_counts_and_link_densities(classifier):
    held_out = [
        (split_page(html), text.split("\n"))
        for html, text in generate_labelled_pages(240, seed=1)
    ]
    labels = [
        block.text in content for page, content in held_out for block in page.blocks
    ]
    features = build_feature_matrix([page for page, _ in held_out])

    def compute_error_rate(*ablated_features: str) -> float:
        return np.mean(
            classifier.predict(
                features * ~np.isin(BlockFeatures._fields, ablated_features)
            )
            != labels
        )

    assert compute_error_rate() < 0.05 and compute_error_rate("hint") < 0.06
    assert (
        compute_error_rate(
            *BlockFeatures._fields[: BlockFeatures._fields.index("is_headline")]
        )
        > 0.2
    )
    assert (
        compute_error_rate(
            *BlockFeatures._fields[: BlockFeatures._fields.index("in_body")]
        )
        > 2 * compute_error_rate()
    )
    assert (
        compute_error_rate("previous_link_density", "next_link_density")
        > compute_error_rate()
    )


def test_blocks_match_reference_dom_traversal():
    rng = random.Random(3)

    def generate_markup(depth: int, tags: list[str]) -> str:
        if not depth or rng.random() < 0.3:
            return f" {' '.join(random_words(rng, rng.randint(0, 3)))} "
        tag = rng.choice(tags)
        inner_html = "".join(
            generate_markup(
                depth - 1, [child for child in tags if child != "a" or tag != "a"]
            )
            for _ in range(3)
        )
        return f'<{tag} href="/">{inner_html}</{tag}>'

    def collect_blocks(
        node: ElementTree.Element, in_link: bool, blocks: list[list]
    ) -> None:
        in_link, is_block = in_link or node.tag == "a", node.tag in ("div", "section")
        blocks += [[]] * is_block
        blocks[-1] += [(word, in_link) for word in (node.text or "").split()]
        for child in node:
            if child.tag != "script":
                collect_blocks(child, in_link, blocks)
            blocks[-1] += [(word, in_link) for word in (child.tail or "").split()]
        blocks += [[]] * is_block

    for _ in range(200):
        html, blocks = (
            f"<div>{generate_markup(4, ['div', 'section', 'a', 'span', 'my-tag'])}<script>x</script></div>",
            [],
        )
        collect_blocks(ElementTree.fromstring(html), False, blocks)
        expected = [
            (" ".join(words), len(words), np.mean(link_flags))
            for words, link_flags in (zip(*b) for b in blocks if b)
        ]
        assert [block[:3] for block in split_page(html).blocks] == expected


def test_handles_edge_case_pages(spark):
    nested_page = "<article>" + "<div><b>" * 20_000 + FIRST
    long_page = "<article>" + f"<p>{FIRST}" * 8_000
    pages = [
        None,
        "",
        "<",
        "</p></div>",
        f"<nav>{MENU_HTML}</nav>",
        nested_page,
        nested_page,
        long_page,
    ]
    assert extract_text_with_spark(spark, pages) == [
        "",
        "",
        "",
        "",
        "",
        FIRST,
        FIRST,
        " ".join([FIRST] * 8_000),
    ]
    assert extract_text_with_spark(spark, []) == []


def test_training_labels_determine_extracted_content(spark):
    page = f"<nav>{MENU_HTML}</nav><p>{FIRST}</p><p>{SECOND}</p>"
    menu_classifier = fit_block_classifier([(page, "Start\nOur shop")], min_leaf=1)
    assert extract_text_with_spark(spark, [page], menu_classifier) == ["Start Our shop"]


def test_tree_learns_a_rule_on_two_features():
    features = np.random.default_rng(0).integers(0, 6, (600, 3))
    labels = (features[:, 0] > 2) & (features[:, 2] <= 3)
    assert (
        Tree.fit(features[:300], labels[:300]).predict(features[300:]) == labels[300:]
    ).all()
