"""Extract the article from web pages with gradient-boosted trees over DOM nodes.

For each block, the model predicts the log odds that it contains article text, given that its parent does. A
comment section is therefore classified once as a whole, and its many well-written paragraphs cannot override
that decision. Tree decoding then enforces consistency: a block is selected only with all of its ancestors,
and a container only with some of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from obscube.llm.arrays import iter_chunks
from obscube.llm.boosting import Forest, fit_forest
from obscube.llm.dom import Nodes, parse_pages
from obscube.llm.node_features import (
    count_marked_ancestors,
    node_features,
    subtree_sums,
)
from obscube.llm.page_layouts import generate_synthetic_pages
from obscube.llm.sampling import bounded_sample
from obscube.llm.texts import text_or_empty

DEFAULT_TRAINING_PAGES = 2000


def train_extractor(
    train_df: DataFrame, max_nodes: int = 60_000, trees: int = 60, depth: int = 5
) -> Forest:
    """Train an extractor on pages with ``html`` and ``main_blocks`` (the text of each article block).

    Pages are parsed on the executors. At most ``max_nodes`` feature rows, sampled by hash, are collected.
    """
    pages = train_df.select(
        text_or_empty("html").alias("html"),
        coalesce("main_blocks", array()).alias("blocks"),
    )
    sample = bounded_sample(
        pages.mapInArrow(
            _extract_labelled_nodes, "features array<float>, label boolean"
        ),
        max_nodes,
    )
    if not len(sample):
        raise ValueError("there are no pages to learn from")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return fit_forest(
        features, sample["label"].to_numpy(), trees, depth, rate=0.25, feature_share=0.4
    )


@lru_cache(maxsize=1)
def default_extractor(spark: SparkSession) -> Forest:
    """Train a fallback model on synthetic pages with common layouts. Takes a few seconds, once per session."""
    html, blocks = zip(*generate_synthetic_pages(DEFAULT_TRAINING_PAGES), strict=True)
    return train_extractor(
        spark.createDataFrame(pa.table({"html": html, "main_blocks": blocks}))
    )


def extract_main_text(pages: DataFrame, extractor: Forest | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for every row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and the selected blocks
    are joined by spaces in document order. Null or empty HTML, or a page without an article, gives an empty string.
    """
    forest = default_extractor(pages.sparkSession) if extractor is None else extractor

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(extract_articles(chunk.to_pylist(), forest), pa.string())
                for chunk in iter_chunks(html)
            ]
        )

    return pages.select(
        "page_id", "url", main_text(text_or_empty("html")).alias("text")
    )


def extract_articles(pages: list[str], forest: Forest) -> list[str]:
    """Extract the article text from each page in a small batch."""
    nodes = parse_pages(pages)
    is_selected = decode_tree(nodes, forest.margins(node_features(nodes))).tolist()
    return [
        " ".join(filter(None, compress(nodes.texts[page], is_selected[page])))
        for page in _page_slices(nodes)
    ]


def decode_tree(nodes: Nodes, margins: np.ndarray) -> np.ndarray:
    """Return a mask in which every selected node has a selected parent and, unless it is a leaf, a selected child.

    The bottom-up pass sets each node's gain to its margin, plus its best child's gain if that is negative. The
    top-down pass selects a node if its parent is selected and it either has a positive gain or is the best child.
    """
    depths = count_marked_ancestors(nodes, ~nodes.of_kind("page"))
    levels = np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )
    gains = margins.copy()
    is_best_child = np.zeros(len(margins), bool)
    for level in reversed(levels[1:]):
        level = level[np.lexsort((-gains[level], nodes.parents[level]))]
        best_children = level[np.diff(nodes.parents[level], prepend=-1) != 0]
        is_best_child[best_children] = True
        gains[nodes.parents[best_children]] += np.minimum(gains[best_children], 0)
    return count_marked_ancestors(nodes, (gains <= 0) & ~is_best_child) == 0


def _page_slices(nodes: Nodes) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(nodes.of_kind("page")), len(nodes.texts)]
        )
    ]


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in (chunk for batch in batches for chunk in iter_chunks(batch, "html")):
        nodes = parse_pages(pages["html"].to_pylist())
        targets = zip(
            _page_slices(nodes), map(set, pages["blocks"].to_pylist()), strict=True
        )
        is_main = np.array(
            [
                bool(text) and text in blocks
                for page, blocks in targets
                for text in nodes.texts[page]
            ]
        )
        contains_main = subtree_sums(nodes, is_main) > 0
        train_mask = contains_main[nodes.parents] | nodes.of_kind("page")
        features = node_features(nodes)[train_mask]
        feature_lists = pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )
        yield pa.record_batch(
            {"features": feature_lists, "label": contains_main[train_mask]}
        )
