"""MaxScore with term-pair bounds: exact top-k retrieval within one segment, skipping most postings.

A query's posting lists are ordered from the most to the least frequent term. Leading lists that together cannot reach
the score threshold are non-essential: they generate no candidates and are only probed for candidates from the other
lists (Turtle and Flood, 1995). The usual upper bound for several lists is the sum of their maximum impacts. Two terms
seldom peak in the same document, and rare terms seldom co-occur, so the maximum combined impact over their
intersection gives a tighter upper bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from obscube.llm.arrays import top_k_indices


class ImpactList(NamedTuple):
    """A term's posting list: ascending document slots, their impacts (score contributions) and the maximum impact."""

    slots: np.ndarray
    impacts: np.ndarray
    highest: int

    def probe(self, slots: np.ndarray) -> np.ndarray:
        """Look up the impacts at ``slots`` by binary search, returning 0 where the term is absent."""
        indices = self.slots.searchsorted(slots)
        return self.impacts.take(indices, mode="clip") * (
            self.slots.take(indices, mode="clip") == slots
        )


class PairList(NamedTuple):
    """The slots of documents containing both terms of a pair, and the pair's maximum combined impact."""

    slots: np.ndarray
    highest: int


EMPTY_PAIR_LIST = PairList(np.zeros(0, np.int32), 0)

# A query's available pair lists, keyed by the indices of their two posting lists, lower index first.
Pairs = Mapping[tuple[int, int], PairList]


def intersect(first: ImpactList, second: ImpactList) -> PairList:
    """Intersect two posting lists into a pair list. Fastest when ``second`` is the rarer term."""
    indices = first.slots.searchsorted(second.slots)
    mask = first.slots.take(indices, mode="clip") == second.slots
    return PairList(
        second.slots[mask],
        int((first.impacts[indices[mask]] + second.impacts[mask]).max(initial=0)),
    )


def prefix_bounds(posting_lists: Sequence[ImpactList], pairs: Pairs) -> list[int]:
    """Return an upper bound on a document's score for each prefix of ``posting_lists``, from empty to full.

    A document may contain either term of a pair or both, so the pair contributes at most the largest of three maxima.
    Dynamic programming selects the non-overlapping pairs that most reduce the sum of the per-term maxima.
    """
    pairs_by_end: list[list[tuple[int, int]]] = [[] for _ in posting_lists]
    for (first, second), pair in pairs.items():
        maxima = posting_lists[first].highest, posting_lists[second].highest
        pairs_by_end[second].append((first, sum(maxima) - max(*maxima, pair.highest)))
    total, reductions, bounds = 0, [0], [0]
    for postings, candidates in zip(posting_lists, pairs_by_end, strict=True):
        total += postings.highest
        reductions.append(
            max(
                [
                    reductions[-1],
                    *(reductions[first] + reduction for first, reduction in candidates),
                ]
            )
        )
        bounds.append(total - reductions[-1])
    return bounds


def initial_threshold(posting_lists: Sequence[ImpactList], pairs: Pairs, k: int) -> int:
    """Return the ``k``-th highest score among documents containing the rarest pairs, or 1 if there are too few."""
    slots = EMPTY_PAIR_LIST.slots
    for pair_key in sorted(pairs, reverse=True):
        if (
            len(pairs[pair_key].slots)
            and len(slots := np.union1d(slots, pairs[pair_key].slots)) >= k
        ):
            scores = sum(postings.probe(slots) for postings in posting_lists)
            return max(int(np.partition(scores, -k)[-k]), 1)
    return 1


def top_k_documents(
    posting_lists: Sequence[ImpactList],
    pairs: Pairs,
    k: int,
    threshold: int,
    segment_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and scores of a segment's top ``k`` documents that reach ``threshold`` (must be positive)."""
    bounds = prefix_bounds(posting_lists, pairs)
    num_non_essential = sum(bound < threshold for bound in bounds) - 1
    partial_scores = np.zeros(segment_size, np.int64)
    for postings in posting_lists[num_non_essential:]:
        partial_scores[postings.slots] += postings.impacts
    slots = np.flatnonzero(
        partial_scores >= threshold - bounds[num_non_essential]
    ).astype(np.int32)
    scores = partial_scores[slots]
    for i in reversed(range(num_non_essential)):
        if not len(slots):
            break
        scores = scores + posting_lists[i].probe(slots)
        can_reach_threshold = scores >= threshold - bounds[i]
        slots = slots[can_reach_threshold]
        scores = scores[can_reach_threshold]
    top_indices = top_k_indices(scores, k)
    return slots[top_indices], scores[top_indices]
