"""Ranked lexical search: exact BM25 top-k retrieval using MaxScore with term-pair upper bounds.

Queries are partitioned into blocks, and index segments into shards. Each task receives one block of queries and,
from one shard, only the posting lists for their terms. It searches the segments sequentially, using the scores found
so far to prune later segments. Both task inputs are bounded regardless of the number of queries and documents.

Scores are integers, so they do not depend on summation order. Given N documents with L terms in total, a term with
document frequency df has weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. If it occurs tf times in a document of
n terms, its impact is ``w * (1e9 tf div (1000 tf + saturation * m))``, where ``m = 100 - b + (b n N) div L`` and b is
``length_percent``. A document's score is the sum of the impacts of the query's distinct terms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from obscube.cluster import materialized, get_parallelism
from obscube.llm.arrays import lengths_to_offsets
from obscube.llm.grouping import top_n_per_group
from obscube.llm.maxscore import (
    EMPTY_PAIR_LIST,
    ImpactList,
    PairList,
    top_k_documents,
    intersect,
    initial_threshold,
)
from obscube.llm.search_index import DOC_LIST_TERM, SearchIndex, extract_terms
from obscube.llm.texts import text_or_empty
from obscube.operators.joins import cogroup_join, lookup_join

TERMS_PER_BLOCK = 50_000
SEGMENTS_PER_SHARD = 6


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters scaled to integers: ``saturation`` is 10 * k1 and ``length_percent`` is 100 * b."""

    saturation: int = 20
    length_percent: int = 50

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "the saturation must not be negative, and length_percent must lie from 0 to 100"
            )


@dataclass(frozen=True)
class PairedIndex:
    """A search index with precomputed intersection ``lists`` for selected term ``pairs``, under fixed BM25 parameters.

    A pair is encoded as a single ``term``: the more frequent term, a space, then the rarer term. It has a posting list,
    with ``slots`` and their ``highest`` combined impact, in each segment where the two terms co-occur. ``reach`` is the
    window size used to pair query terms.
    """

    index: SearchIndex
    scoring: BM25Params
    reach: int
    pairs: DataFrame
    lists: DataFrame


def build_paired_index(
    index: SearchIndex,
    query_log: DataFrame,
    scoring: BM25Params = BM25Params(),
    pair_window: int = 2,
) -> PairedIndex:
    """Precompute posting list intersections for the term pairs in an ``item_id, text`` query log.

    Each query's terms are sorted by weight, and each term is paired with the next ``pair_window`` terms. Pairs are
    only an optimization: search results are the same for any log, including an empty one.
    """

    def build_pair_postings(postings: pa.Table, queries: pa.Table) -> pa.Table:
        query_pairs = [
            (pair, *pair.split(" "))
            for pair in pc.unique(pc.list_flatten(queries["pairs"])).to_pylist()
        ]
        rows = [
            {
                "block": queries["block"][0].as_py(),
                "segment": segment.number,
                "term": pair,
                **intersection._asdict(),
            }
            for segment in _iter_segments(postings, queries, stats)
            for pair, first, second in query_pairs
            if first in segment.terms and second in segment.terms
            if len(
                (
                    intersection := intersect(
                        segment.terms[first], segment.terms[second]
                    )
                ).slots
            )
        ]
        return pa.Table.from_pylist(rows, _PAIR_POSTINGS_SCHEMA)

    stats = _ScoringStats(index.documents, index.terms, scoring)
    queries = _build_weighted_queries(index, query_log, pair_window)
    block_pairs = queries.select("block", explode("pairs").alias("term"))
    pairs = materialized(block_pairs.groupBy("term").agg(F.min("block").alias("block")))
    schema = "block int, segment long, term string, slots array<int>, highest long"
    pair_postings = _apply_by_block_and_shard(
        index, index.postings, queries, build_pair_postings, schema
    )
    deduplicated = _join_query_terms(pair_postings, pairs, "block").drop("block")
    return PairedIndex(
        index, scoring, pair_window, pairs.select("term"), materialized(deduplicated)
    )


def search(paired_index: PairedIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each ``item_id, text`` query as ``item_id, rank, doc_id, score``.

    Only positive scores are returned. Ties are broken by ascending document id, nulls last. Each row is a separate
    query, even if its id is null or duplicated. A query with no indexed terms, such as null or empty text, has no hits.
    """
    if k < 1:
        raise ValueError(f"a search returns at least one document, not {k}")
    index = paired_index.index
    stats = _ScoringStats(index.documents, index.terms, paired_index.scoring)
    weighted_queries = _build_weighted_queries(index, queries, paired_index.reach)
    query_pairs = weighted_queries.select("query", explode("pairs").alias("term"))
    joined_pairs = lookup_join(
        query_pairs,
        paired_index.pairs.selectExpr("term", "term as pair"),
        ["term"],
        spread_by="query",
    )
    indexed_pairs = joined_pairs.groupBy("query").agg(
        collect_list("pair").alias("pairs")
    )
    planned_queries = (
        weighted_queries.drop("pairs")
        .join(indexed_pairs, "query", "left")
        .withColumn("pairs", coalesce("pairs", array()))
    )

    postings = index.postings.unionByName(paired_index.lists, allowMissingColumns=True)
    doc_id_type = index.postings.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"query long, item_id {dict(weighted_queries.dtypes)['item_id']}, segment long, doc_id {doc_id_type}, score long"
    hits = _apply_by_block_and_shard(
        index,
        postings,
        materialized(planned_queries),
        lambda shard, block: _search_shard(shard, block, stats, k),
        schema,
    )
    top_hits = top_n_per_group(
        hits, "query", [desc("score"), asc_nulls_last("doc_id")], k, spread_by="segment"
    )
    return top_hits.select("item_id", "rank", "doc_id", "score")


_PAIR_POSTINGS_SCHEMA = pa.schema(
    {
        "block": "int32",
        "segment": "int64",
        "term": "string",
        "slots": pa.list_(pa.int32()),
        "highest": "int64",
    }
)


class _ScoringStats(NamedTuple):
    """Corpus statistics and BM25 parameters needed to convert term frequencies to impacts."""

    documents: int
    terms: int
    scoring: BM25Params

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return ``saturation * m`` for each document length, using Python integers to avoid overflow."""
        length_percent = self.scoring.length_percent
        relative_lengths = (
            doc_lengths.astype(object)
            * (length_percent * self.documents)
            // max(self.terms, 1)
        )
        return self.scoring.saturation * (
            100 - length_percent + relative_lengths.astype(np.int64)
        )


class _Segment(NamedTuple):
    """The posting lists from one segment that a block of queries needs."""

    number: int
    doc_ids: pa.Array
    terms: dict[str, ImpactList]
    pairs: dict[str, PairList]


def _build_weighted_queries(
    index: SearchIndex, queries: DataFrame, pair_window: int
) -> DataFrame:
    """Return ``query, block, item_id``, the positive-weight ``terms`` by ascending ``weights``, and their ``pairs``."""
    terms = array_distinct(extract_terms(text_or_empty())).alias("terms")
    queries_with_ids = materialized(
        queries.select(monotonically_increasing_id().alias("query"), "item_id", terms)
    )
    query_terms = queries_with_ids.select(
        "query", "item_id", explode("terms").alias("term")
    )
    num_blocks = max(math.ceil(query_terms.count() / TERMS_PER_BLOCK), 1)

    postings_by_term = _join_query_terms(
        index.postings, query_terms.select("term").distinct()
    ).groupBy("term")
    weight_expr = f"floor(1000 * ln({2 * index.documents + 2}d / (2 * sum(size(counts)) + 1))) as weight"
    weighted_terms = lookup_join(
        query_terms,
        materialized(postings_by_term.agg(expr(weight_expr))),
        ["term"],
        "query",
    ).where("weight > 0")
    sorted_terms = weighted_terms.groupBy("query", "item_id").agg(
        expr("sort_array(collect_list(struct(weight, term))) as own")
    )
    pairs_expr = f"transform(slice(own, at + 2, {int(pair_window)}), second -> first.term || ' ' || second.term)"
    return materialized(
        sorted_terms.selectExpr(
            "query",
            f"pmod(hash(query), {num_blocks}) as block",
            "item_id",
            "own.term as terms",
            "own.weight as weights",
            f"flatten(transform(own, (first, at) -> {pairs_expr})) as pairs",
        )
    )


def _join_query_terms(
    postings: DataFrame, query_terms: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join postings to the query terms. If the terms are not broadcast, spread hot keys by segment to avoid skew."""
    joined = lookup_join(
        postings,
        query_terms.withColumn("wanted", lit(True)),
        ["term", *extra_keys],
        spread_by="segment",
    )
    return joined.where("wanted").drop("wanted")


def _apply_by_block_and_shard(
    index: SearchIndex,
    postings: DataFrame,
    queries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the required postings and the queries by block and shard, and apply ``func`` to each group."""
    parallelism = get_parallelism(postings.sparkSession)
    num_shards = max(
        math.ceil(index.segments / SEGMENTS_PER_SHARD),
        min(index.segments, parallelism),
        1,
    )
    required_terms = queries.select(
        "block", explode(concat("terms", "pairs", lit([DOC_LIST_TERM]))).alias("term")
    ).distinct()
    sharded_postings = _join_query_terms(postings, required_terms).withColumn(
        "shard", pmod(F.hash("segment"), lit(num_shards))
    )
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return cogroup_join(
        sharded_postings, replicated_queries, ["block", "shard"], func, schema
    )


def _iter_segments(
    postings: pa.Table, queries: pa.Table, stats: _ScoringStats
) -> Iterator[_Segment]:
    """Unpack a shard one segment at a time."""
    weight_by_term = dict(
        zip(
            *(
                pc.list_flatten(queries[name]).to_pylist()
                for name in ("terms", "weights")
            ),
            strict=True,
        )
    )
    doc_lists = postings.filter(pc.field("term") == DOC_LIST_TERM)
    for segment_id, doc_ids, doc_lengths in zip(
        doc_lists["segment"].to_pylist(), doc_lists["doc_ids"], doc_lists["counts"]
    ):
        segment_rows = postings.filter(
            (pc.field("segment") == segment_id) & (pc.field("term") != DOC_LIST_TERM)
        )
        term_rows = segment_rows.filter(pc.field("counts").is_valid())
        pair_rows = segment_rows.filter(pc.field("counts").is_null())

        terms, slots, offsets = _flatten_postings(term_rows)
        term_freqs = pc.list_flatten(term_rows["counts"]).to_numpy().astype(np.int64)
        length_norms = stats.damping(doc_lengths.values.to_numpy())
        weights = np.repeat(
            np.array([weight_by_term[term] for term in terms], np.int64),
            np.diff(offsets),
        )
        impacts = weights * (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[slots])
        )
        spans = zip(
            terms,
            pairwise(offsets),
            np.maximum.reduceat(impacts, offsets[:-1]).tolist(),
            strict=True,
        )
        term_lists = {
            term: ImpactList(slots[start:end], impacts[start:end], max_impact)
            for term, (start, end), max_impact in spans
        }

        terms, slots, offsets = _flatten_postings(pair_rows)
        spans = zip(
            terms,
            pairwise(offsets),
            pair_rows["highest"].to_pylist() if terms else [],
            strict=True,
        )
        pair_lists = {
            term: PairList(slots[start:end], max_impact)
            for term, (start, end), max_impact in spans
        }
        yield _Segment(segment_id, doc_ids.values, term_lists, pair_lists)


def _flatten_postings(postings: pa.Table) -> tuple[list[str], np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(pc.list_value_length(postings["slots"]).to_numpy())
    return (
        postings["term"].to_pylist(),
        pc.list_flatten(postings["slots"]).to_numpy(),
        offsets,
    )


def _search_shard(
    postings: pa.Table, queries: pa.Table, stats: _ScoringStats, k: int
) -> pa.Table:
    """Return the top ``k`` hits in the shard for each query, including ties with the k-th score."""
    terms = queries["terms"].to_pylist()
    pairs = [
        [(pair, *pair.split(" ")) for pair in query_pairs]
        for query_pairs in queries["pairs"].to_pylist()
    ]
    # Running top-k scores per query in ascending order, initialized to the minimum qualifying score.
    top_scores = np.ones((len(queries), k), np.int64)
    hit_chunks = [np.zeros((3, 0), np.int64)]
    doc_ids = [pa.array([], postings["doc_ids"].type.value_type)]
    for segment in _iter_segments(postings, queries, stats):
        for query_idx, query_scores in enumerate(top_scores):
            positions = {
                term: i
                for i, term in enumerate(
                    term for term in terms[query_idx] if term in segment.terms
                )
            }
            term_lists = [segment.terms[term] for term in positions]
            pair_lists = {
                (positions[first], positions[second]): segment.pairs.get(
                    pair, EMPTY_PAIR_LIST
                )
                for pair, first, second in pairs[query_idx]
                if first in positions and second in positions
            }
            threshold = (
                int(query_scores[0])
                if query_scores[0] > 1
                else initial_threshold(term_lists, pair_lists, k)
            )
            slots, scores = top_k_documents(
                term_lists, pair_lists, k, threshold, len(segment.doc_ids)
            )
            query_scores[:] = np.sort(np.append(query_scores, scores))[-k:]
            hit_chunks.append(
                np.stack(np.broadcast_arrays(query_idx, segment.number, scores))
            )
            doc_ids.append(segment.doc_ids.take(slots))
    query_indices, segment_ids, scores = np.concatenate(hit_chunks, axis=1)
    id_columns = {
        name: queries[name].take(query_indices) for name in ("query", "item_id")
    }
    hits = pa.table(
        id_columns
        | {"segment": segment_ids, "doc_id": pa.concat_arrays(doc_ids), "score": scores}
    )
    return hits.filter(scores >= top_scores[query_indices, 0])
