"""Extract the main text of web pages, using a decision tree to classify text blocks as content or boilerplate."""

from collections.abc import Iterable
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caregauge.llm.batches import with_kernel_columns, to_python_strings, sanitize_text
from caregauge.llm.block_features import BlockFeatures, block_features
from caregauge.llm.decision_tree import Tree
from caregauge.llm.html_blocks import Page, split_page
from caregauge.llm.labelled_pages import generate_labelled_pages


def fit_block_classifier(
    examples: Iterable[tuple[str, str]], min_leaf: int = 8
) -> Tree:
    """Fit the classifier on a small set of ``(html, main_text)`` pairs, with one content block per line of text."""
    pages, labels = [], []
    for html, main_text in examples:
        pages.append(split_page(html))
        content_lines = set(main_text.split("\n"))
        labels += [block.text in content_lines for block in pages[-1].blocks]
    return Tree.fit(
        build_feature_matrix(pages), np.array(labels, bool), min_leaf=min_leaf
    )


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, separator: str = " "
) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` in document order, and the counts ``n_blocks`` and ``n_kept``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are removed.
    Null, empty and boilerplate-only pages produce an empty string, and malformed HTML produces its visible content.
    Pages are processed independently, without truncation or a shuffle.
    """
    classifier = classifier or fit_block_classifier(generate_labelled_pages())

    def extract_batch(batch: pa.Array) -> list[list]:
        parsed_pages = list(map(split_page, to_python_strings(batch)))
        n_blocks = [len(page.blocks) for page in parsed_pages]
        content_masks = np.split(
            classifier.predict(build_feature_matrix(parsed_pages)),
            np.cumsum(n_blocks)[:-1],
        )
        content_texts = [
            [block.text for block in compress(page.blocks, mask)]
            for page, mask in zip(parsed_pages, content_masks)
        ]
        return [
            list(map(separator.join, content_texts)),
            n_blocks,
            list(map(len, content_texts)),
        ]

    return with_kernel_columns(
        pages,
        sanitize_text("html"),
        partial(map, extract_batch),
        "text string, n_blocks bigint, n_kept bigint",
    )


def build_feature_matrix(pages: list[Page]) -> np.ndarray:
    """Build a matrix with one row per block in ``pages`` and one column per :class:`BlockFeatures` field."""
    return np.array(
        list(chain.from_iterable(map(block_features, pages))), float
    ).reshape(-1, len(BlockFeatures._fields))
