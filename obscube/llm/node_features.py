"""Language-independent features of web page blocks, based on DOM structure and text length."""

from __future__ import annotations

import numpy as np

from obscube.llm.arrays import lengths_to_offsets
from obscube.llm.dom import (
    ANCHOR_HINTS,
    CONTENT_HINTS,
    BOILERPLATE_HINTS,
    HINTS,
    KINDS,
    Nodes,
)


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[nodes.ends] - prefix_sums[:-1]


def count_marked_ancestors(nodes: Nodes, marked: np.ndarray) -> np.ndarray:
    """Count each node's marked ancestors, including the node itself."""
    return np.cumsum(
        marked - np.bincount(nodes.ends[marked], minlength=len(marked) + 1)[:-1]
    )


def node_features(nodes: Nodes) -> np.ndarray:
    """Return one feature row per node: kind, depth, subtree density, sibling statistics, position and markup hints."""
    is_page = nodes.of_kind("page")
    parents = nodes.parents
    pages = np.flatnonzero(is_page)[np.cumsum(is_page) - 1]
    own_chars = np.fromiter(map(len, nodes.texts), np.int64)
    own_plain_chars = np.maximum(own_chars - nodes.link_chars, 0)
    chars, plain_chars, leaves = (
        subtree_sums(nodes, values)
        for values in (own_chars, own_plain_chars, own_chars > 0)
    )
    sentences = subtree_sums(
        nodes, np.array([text.endswith((".", "!", "?", "。")) for text in nodes.texts])
    )
    page_share = _safe_ratio(plain_chars, plain_chars[pages])
    link_density = 1 - _safe_ratio(plain_chars, chars)

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)[:-1]
        return prefix_sums - prefix_sums[pages]

    def contains(marked: np.ndarray) -> np.ndarray:
        return subtree_sums(nodes, marked) > 0

    is_title = nodes.of_kind("title")
    is_content = nodes.hinting(*CONTENT_HINTS)
    is_boilerplate = nodes.hinting(*BOILERPLATE_HINTS)
    is_landmark = nodes.hinting("article", "main")
    wraps_page = contains(nodes.hinting("main")) | contains(is_title) & (
        contains(is_content) | (page_share > 0.4)
    )
    weights = 0.02 ** np.minimum(
        count_marked_ancestors(nodes, is_boilerplate & ~wraps_page), 4
    )
    weights *= np.where(count_marked_ancestors(nodes, is_content), 3, 1) * np.where(
        count_marked_ancestors(nodes, is_landmark), 3, 1
    )
    weights *= np.where(contains(is_title)[parents], 2, 1)
    body_nodes = _argmax_per_page(
        np.bincount(parents, own_plain_chars * weights, len(parents)), pages
    )
    is_body = body_nodes == np.arange(len(body_nodes))
    contains_body = contains(is_body)
    depth = count_marked_ancestors(nodes, ~is_page)
    leaves_before = sum_preceding(own_chars > 0)
    siblings = np.bincount(parents, ~is_page, len(parents))[parents]
    sibling_group = parents * len(KINDS) + nodes.kinds

    structure = [*map(nodes.of_kind, KINDS), own_chars > 0, depth]
    density = [
        chars,
        leaves,
        _safe_ratio(chars, leaves),
        _safe_ratio(sentences, leaves),
        link_density,
        page_share,
    ]
    density += [
        _safe_ratio(subtree_sums(nodes, nodes.aside_chars), chars),
        link_density[parents],
        page_share[parents],
    ]
    density += [
        _safe_ratio(subtree_sums(nodes, own_chars * nodes.of_kind("paragraph")), chars)
    ]
    sibling_stats = [
        siblings,
        _safe_ratio(np.bincount(sibling_group)[sibling_group], siblings),
        _safe_ratio(chars, chars[parents]),
    ]
    sibling_stats += [_safe_ratio(chars * siblings, chars[parents])]
    sibling_stats += [
        _safe_ratio(leaves_before - leaves_before[parents], leaves[parents])
    ]
    position = [
        _safe_ratio(sum_preceding(own_plain_chars), plain_chars[pages]),
        contains(is_title),
        sum_preceding(is_title),
        contains(is_title)[pages],
    ]
    position += [
        contains_body,
        count_marked_ancestors(nodes, is_body),
        leaves_before - leaves_before[body_nodes],
        page_share[body_nodes],
    ]
    position += [
        depth[body_nodes] + 1 - count_marked_ancestors(nodes, contains_body),
        depth[body_nodes],
    ]
    position += [
        count_marked_ancestors(
            nodes, ~contains_body & (link_density > 0.5) & (leaves > 1)
        )
    ]
    for mask in (contains(is_title), is_content, nodes.hinting("article")):
        common_ancestors = count_marked_ancestors(nodes, mask & contains_body)
        position += [
            common_ancestors[body_nodes] - common_ancestors,
            common_ancestors[body_nodes] > 0,
        ]
    hints = [
        *map(nodes.hinting, ANCHOR_HINTS),
        count_marked_ancestors(
            nodes, nodes.hinting("spells_heading") & contains(is_title)
        ),
    ]
    is_ambiguous_outside_article = nodes.hinting("ambiguous_id") & (
        count_marked_ancestors(nodes, nodes.hinting("article")) == 0
    )
    hints += [
        is_ambiguous_outside_article
        & contains(nodes.hinting("article") & contains(is_title))[pages]
    ]
    hints += [
        is_content,
        is_boilerplate,
        count_marked_ancestors(nodes, is_boilerplate & ~contains_body),
    ]
    hints += [
        count_marked_ancestors(nodes, is_boilerplate & ~wraps_page),
        contains(is_landmark),
        contains(is_landmark)[pages],
    ]
    hints += [
        count_marked_ancestors(
            nodes, nodes.hinting(hint) & ~(contains_body & (hint in BOILERPLATE_HINTS))
        )
        for hint in HINTS
    ]
    return np.array(
        [*structure, *density, *sibling_stats, *position, *hints], np.float32
    ).T.copy()


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _argmax_per_page(scores: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """For each node, return the index of the highest-scoring node on its page, taking the first on ties.

    When nodes are scored by the non-link text of their direct leaves, this is the most likely article body.
    """
    return np.lexsort((-scores, pages))[pages]
