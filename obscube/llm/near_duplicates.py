"""Exact and near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Two texts share an edge if their signatures match in at least one band and their exact similarity meets the
threshold. A cluster is a connected component of this graph. Bucket sizes are not capped, so no edges are
dropped, but the pairs within a bucket are never materialized:

1. Collapse identical texts into one node.
2. Verify each bucket member against the pivot, the bucket's most central member. This resolves a group
   of near-duplicates of any size with about one comparison per member.
3. In buckets that still span several clusters, keep a text as a candidate only if another cluster shares one of
   its rarest shingles and both have enough remaining weight. This prunes texts that only share a passage or template.
4. Verify the remaining candidates in tiles of bounded size. Tiles receive shared shingle hashes instead of texts,
   compare them using matrix products, and return only the edges that merge clusters.

Texts are shuffled only if they share a bucket with a different text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sha2,
    sqrt,
    struct,
    substring,
    unhex,
)

from obscube.cluster import broadcast_if_small, materialized, get_parallelism
from obscube.llm.arrays import ROW_OVERHEAD_BYTES, iter_chunks, lengths_to_offsets
from obscube.llm.components import connected_components
from obscube.llm.grouping import with_group_aggregates
from obscube.llm.probminhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    similarity_bounds,
    weighted_shingles,
)
from obscube.llm.texts import pack_row, tie_breaker, text_or_empty
from obscube.operators.joins import lookup_join, salted_join

MIN_BLOCK_TEXTS = 32
SHINGLE_BYTES = 16


@dataclass(frozen=True)
class NearDuplicateSpec:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** slots_per_band) ** bands``: by default
    6 in 100,000 at 0.8, and 3 in 10 million at 0.85. ``block_bytes`` is about half the maximum tile size
    and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    slots_per_band: int = 6
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if (
            min(self.shingle_words, self.bands, self.slots_per_band, self.block_bytes)
            < 1
        ):
            raise ValueError(
                "shingle_words, bands, slots_per_band and block_bytes must be positive"
            )

    @classmethod
    def for_changed_words(
        cls, share: float, shingle_words: int = 5, slots: int = 192
    ) -> NearDuplicateSpec:
        """Build a spec that matches texts with up to ``share`` of their words replaced, missing under 1 in 500.

        Each replaced word changes up to ``shingle_words`` shingles, so the default threshold tolerates about 2%.
        """
        unchanged_fraction = 1 - shingle_words * share
        threshold = unchanged_fraction / (2 - unchanged_fraction)
        valid_band_sizes = (
            r
            for r in range(1, slots + 1)
            if (1 - threshold**r) ** (slots // r) < 1 / 500
        )
        slots_per_band = max(valid_band_sizes, default=1)
        return cls(shingle_words, threshold, slots // slots_per_band, slots_per_band)

    @property
    def least_similarity(self) -> float:
        """The threshold minus a floating-point tolerance, so pairs exactly at the threshold still match."""
        return self.threshold - 1e-9


def cluster_near_duplicates(
    docs: DataFrame, spec: NearDuplicateSpec = NearDuplicateSpec()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for every row. ``class_id`` is the minimum id in the row's cluster.

    Clustering uses only the text and ignores case and whitespace differences. Null, empty and blank texts
    form one cluster. ``class_size`` counts all rows, including duplicates. If every id in a cluster is null,
    its ``class_id`` is null.
    """
    sketches = _compute_sketches(docs, spec)
    clusters = _build_clusters(docs, sketches, spec).selectExpr(
        "digest", "keeper.doc_id as class_id", "class_size"
    )
    return salted_join(
        sketches.select("doc_id", "digest"), clusters, ["digest"], spread_by="doc_id"
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, spec: NearDuplicateSpec = NearDuplicateSpec()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the row with the lowest id, nulls last.

    Ties on the id are broken by hashes of the text and the other columns, so the result is deterministic.
    """
    canonical = (
        _build_clusters(docs, _compute_sketches(docs, spec), spec)
        .where("digest = keeper.digest")
        .select("keeper.*")
    )
    keys = broadcast_if_small(canonical.select(_row_key(col("digest"))))
    rows = docs.select(
        pack_row(docs), _row_key(_text_digest()), tie_breaker(docs).alias("tie")
    )
    deduplicated = (
        rows.join(keys, "row_key", "left_semi")
        .groupBy("row_key")
        .agg(min_by("row", "tie").alias("row"))
    )
    return deduplicated.select("row.*")


def _text_digest() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _row_key(digest: Column) -> Column:
    """Build a join key from the text digest and id. The digest alone would be a hot key for heavily duplicated text."""
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    ).alias("row_key")


def _compute_sketches(docs: DataFrame, spec: NearDuplicateSpec) -> DataFrame:
    """Return ``doc_id, digest, buckets`` for every row."""

    @arrow_udf("array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingle_chunks = (
            weighted_shingles(chunk, spec.shingle_words) for chunk in iter_chunks(texts)
        )
        keys = np.concatenate(
            [
                band_keys(shingles, spec.bands, spec.slots_per_band)
                for shingles in shingle_chunks
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * spec.bands, keys.ravel()
        )

    return materialized(
        docs.select(
            "doc_id", _text_digest(), compute_buckets(text_or_empty()).alias("buckets")
        )
    )


def _build_clusters(
    docs: DataFrame, sketches: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Return ``digest, keeper, class_size`` per distinct text. ``keeper`` holds the canonical row's id and digest."""
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialized(
        distinct_sketches.withColumn("node", monotonically_increasing_id())
    )
    labelled = _with_cluster_label(
        nodes.drop("buckets"), _find_duplicate_components(docs, nodes, spec)
    )
    aggs = {
        "keeper": F.min(struct(isnull("doc_id"), "doc_id", "digest")),
        "class_size": F.sum("copies"),
    }
    return materialized(
        with_group_aggregates(labelled, "label", aggs, spread_by="node").select(
            "digest", *aggs
        )
    )


def _with_cluster_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's cluster ``label``. A node without edges forms a singleton cluster."""
    return (
        rows.join(components, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Return ``node, root`` for the distinct texts that have a near-duplicate."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    members = materialized(
        with_group_aggregates(
            members, "bucket", {"size": count("*")}, "node", count("*") > 1
        )
    )
    centrality = materialized(
        members.groupBy("node").agg(F.sum("size").alias("centrality"))
    )
    texts = _fetch_node_texts(
        docs, nodes.join(broadcast_if_small(centrality), "node", "left_semi")
    )

    pivot = max_by("node", struct("centrality", "node"))
    members = with_group_aggregates(
        members.join(centrality, "node"), "bucket", {"pivot": pivot}, spread_by="node"
    )
    non_pivots = materialized(
        members.where("node != pivot").select("bucket", "node", "pivot")
    )
    components = connected_components(_verify_pivot_edges(non_pivots, texts, spec))

    unresolved = materialized(
        _filter_multi_cluster_groups(
            _with_cluster_label(non_pivots.drop("pivot"), components), "bucket"
        )
    )
    shared = _find_shared_shingles(
        unresolved.select("node", "label").distinct().join(texts, "node"), spec
    )
    candidates = _find_merge_candidates(unresolved, shared, spec)
    if candidates.isEmpty():
        return components
    edges = _links_in_tiles(
        _tiles(candidates, _build_candidate_profiles(candidates, shared, nodes), spec),
        spec,
    )
    return connected_components(edges.union(components))


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, text``, reading each node's text from one of its source rows."""
    keys = broadcast_if_small(
        materialized(nodes.select("node", _row_key(col("digest"))))
    )
    rows = docs.select(_row_key(_text_digest()), text_or_empty().alias("text")).join(
        keys, "row_key"
    )
    return materialized(rows.dropDuplicates(["row_key"]).select("node", "text"))


def _verify_pivot_edges(
    non_pivots: DataFrame, texts: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Verify each node against the pivots of its buckets. A pivot's text is shuffled once per salt value."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, "text")
        ):
            encoded = chunk["pivot_text"].dictionary_encode()
            shingles = weighted_shingles(
                pa.concat_arrays([chunk["text"], encoded.dictionary]),
                spec.shingle_words,
            )
            index_pairs = enumerate(encoded.indices.to_numpy() + len(chunk))
            is_similar = [
                probability_jaccard(shingles, *pair) >= spec.least_similarity
                for pair in index_pairs
            ]
            yield pa.record_batch({"a": chunk["node"], "b": chunk["pivot"]}).filter(
                pa.array(is_similar)
            )

    pairs = non_pivots.select("node", "pivot").distinct().join(texts, "node")
    pairs = salted_join(
        pairs, texts.toDF("pivot", "pivot_text"), ["pivot"], spread_by="node"
    )
    return pairs.mapInArrow(verify_pairs, "a long, b long")


def _filter_multi_cluster_groups(
    rows: DataFrame, key: str, **aggs: Column
) -> DataFrame:
    """Keep rows whose ``key`` group spans multiple clusters, and add the given group aggregates."""
    return with_group_aggregates(
        rows, key, aggs, "node", F.min("label") != F.max("label")
    )


def _find_shared_shingles(texts: DataFrame, spec: NearDuplicateSpec) -> DataFrame:
    """Return ``node, label, shingle, weight, rest`` for shingles that occur in more than one cluster.

    ``rest`` is the suffix sum of a text's shared shingle weights, ordered from rarest to most frequent.
    Similarity cannot exceed the total shared weight, so texts whose total is below the threshold are dropped.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, "text")
        ):
            shingles = weighted_shingles(chunk["text"], spec.shingle_words)
            rows = chunk.select(["node", "label"]).take(shingles.owners())
            rows = rows.append_column(
                "shingle", pa.array(shingles.hashes.view(np.int64))
            )
            yield rows.append_column("weight", pa.array(shingles.weights))

    postings = texts.mapInArrow(
        build_postings, "node long, label long, shingle long, weight double"
    )
    window = Window.partitionBy("node")
    weight_sum = F.sum("weight")
    sums = {
        "rest": weight_sum.over(window.orderBy(desc("holders"), "shingle")),
        "total": weight_sum.over(window),
    }
    shared = _filter_multi_cluster_groups(
        postings, "shingle", holders=count("*")
    ).withColumns(sums)
    return materialized(
        shared.where(col("total") >= spec.least_similarity).drop("holders", "total")
    )


def _find_merge_candidates(
    members: DataFrame, shared: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Return ``bucket, node, label, rival`` for members that could still match another cluster in their bucket.

    If two texts have suffix weights p and q at their rarest shared shingle, their similarity is at most
    ``1 / (1/p + 1/q - 1)``. Only a text's rarest shingles need checking (prefix filtering; Xiao et al., 2008).
    """
    prefixes = _filter_multi_cluster_groups(
        shared.where(col("rest") >= spec.least_similarity),
        "shingle",
        best=F.max("rest"),
    )
    eligible = (
        prefixes.where(expr("1 / (1 / rest + 1 / best - 1)") >= spec.least_similarity)
        .select("node")
        .distinct()
    )
    members = materialized(members.join(eligible, "node", "left_semi"))
    return materialized(
        _filter_multi_cluster_groups(members, "bucket", rival=F.min("label"))
    )


def _build_candidate_profiles(
    candidates: DataFrame, shared: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each candidate's tile inputs: its ``label``, ``buckets``, and shared ``hashes`` and ``weights``."""
    sorted_shingles = expr("sort_array(collect_list(struct(shingle, weight))) as own")
    grouped = (
        shared.join(candidates, "node", "left_semi")
        .groupBy("node", "label")
        .agg(sorted_shingles)
    )
    size_expr = f"size(own) * {SHINGLE_BYTES}L + {ROW_OVERHEAD_BYTES} as bytes"
    profiles = grouped.selectExpr(
        "node", "label", "own.shingle as hashes", "own.weight as weights", size_expr
    )
    return materialized(profiles.join(nodes.select("node", "buckets"), "node"))


def _tiles(
    candidates: DataFrame, profiles: DataFrame, spec: NearDuplicateSpec
) -> DataFrame:
    """Assign candidates to tiles so that every cross-cluster pair that shares a bucket also shares a tile.

    Clusters connected by shared buckets form an ``area``, and texts are shuffled per area rather than per bucket.
    Each area is split into blocks, and a tile is a pair of blocks. The largest cluster has dedicated blocks,
    which are not paired with each other. Each tile gets about one task's share of the area's comparisons, so the
    replication factor depends on the task count rather than the text count, until blocks reach ``block_bytes``.
    """
    num_tasks = get_parallelism(candidates.sparkSession)
    areas = connected_components(
        candidates.selectExpr("label as a", "rival as b").distinct()
    )
    nodes = lookup_join(
        profiles.select("node", "label", "bytes"),
        areas.toDF("label", "area"),
        ["label"],
        "node",
    )
    size_aggs = {"class_texts": count("*"), "class_bytes": F.sum("bytes")}
    nodes = materialized(
        with_group_aggregates(nodes, "label", size_aggs, spread_by="node")
    )

    largest = F.max(struct("class_texts", "class_bytes", "label"))
    largest_count = largest["class_texts"]
    other_count = count("*") - largest["class_texts"]
    block_size = greatest(
        sqrt(other_count * (largest_count + other_count / 2) / num_tasks),
        lit(MIN_BLOCK_TEXTS),
    )
    other_blocks = ceil(
        greatest(
            other_count / block_size,
            (F.sum("bytes") - largest["class_bytes"]) / spec.block_bytes,
        )
    )
    balanced_blocks = least(
        largest_count / MIN_BLOCK_TEXTS,
        largest_count / other_count * other_blocks,
        num_tasks / other_blocks,
    )
    largest_cluster_blocks = ceil(
        greatest(balanced_blocks, largest["class_bytes"] / spec.block_bytes)
    )
    layout = {
        "largest": largest["label"],
        "own_blocks": largest_cluster_blocks,
        "other_blocks": other_blocks,
    }
    assigned = with_group_aggregates(
        nodes, "area", layout, spread_by="node"
    ).selectExpr(
        "node",
        "area",
        "if(label = largest, other_blocks + pmod(hash(node), own_blocks), pmod(hash(node), other_blocks)) as block",
        "if(label = largest, other_blocks, other_blocks + own_blocks) as partners",
    )
    replicated = assigned.join(profiles, "node").withColumn(
        "partner", explode(expr("sequence(0, partners - 1)"))
    )
    return replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _links_in_tiles(tiles: DataFrame, spec: NearDuplicateSpec) -> DataFrame:
    """Verify each tile's low block against its high block. A tile returns fewer edges than it has clusters."""

    def find_merge_edges(tile: pa.Table) -> pa.Table:
        hashes, weights, buckets = (
            pc.list_flatten(tile[name]).to_numpy()
            for name in ("hashes", "weights", "buckets")
        )
        shingles = Shingles(
            hashes,
            weights,
            lengths_to_offsets(pc.list_value_length(tile["hashes"]).to_numpy()),
        )
        buckets = buckets.reshape(-1, spec.bands)
        blocks = tile["block"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        query_indices = np.flatnonzero(blocks == tile["low"][0].as_py())
        is_pending = blocks == tile["high"][0].as_py()
        edges = []
        for i, bounds in zip(
            query_indices, similarity_bounds(shingles, query_indices), strict=True
        ):
            is_pending[i] = False
            candidates = np.flatnonzero(
                is_pending & (labels != labels[i]) & (bounds >= spec.least_similarity)
            )
            for j in candidates[(buckets[candidates] == buckets[i]).any(axis=1)]:
                is_cross_cluster = labels[j] != labels[i]
                if (
                    is_cross_cluster
                    and probability_jaccard(shingles, i, j) >= spec.least_similarity
                ):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": src, "b": dst})

    return tiles.groupBy("area", "low", "high").applyInArrow(
        find_merge_edges, "a long, b long"
    )
