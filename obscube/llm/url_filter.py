"""Allow or block URLs by host and path, against rule lists of any length.

Rules are stored as arrays sorted by their 64-bit xxhash. Each node fetches the files once and its workers
memory-map them, so they share one copy and read only the pages that a lookup touches. Spark generates and
hashes the few candidate rules that could match a URL; a vectorized binary search looks them up, and each hit
is compared with the stored string to rule out hash collisions. The URLs are never shuffled.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    flatten,
    from_json,
    left,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from obscube.cluster import materialized, new_scratch_path
from obscube.llm.texts import text_or_empty

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 64 << 20


@dataclass(frozen=True)
class RuleIndex:
    """Metadata for a sharded URL rule index.

    Attributes:
        shards: Shard file names. Each file contains the rules with the same value of ``key % modulus``.
        path_lengths: Distinct rule path lengths, grouped by the number of host labels, starting at one.
    """

    shards: tuple[str, ...]
    modulus: int
    path_lengths: tuple[list[int], ...]


def build_rule_index(rules: DataFrame, shard_bytes: int = SHARD_BYTES) -> RuleIndex:
    """Write ``host, path, verdict`` rules to shared storage and distribute the files to current and future executors.

    A null path is treated as empty and matches every path. Rules without a host or verdict are ignored. If
    duplicate rules conflict, block takes precedence. Tasks sort and write shards of about ``shard_bytes``.
    """
    spark = rules.sparkSession
    normalized = rules.select(
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    normalized = materialized(normalized.where("host != '' and verdict is not null"))
    is_invalid = (
        col("host").contains("/")
        | col("path").rlike("^[^/]")
        | ~col("verdict").isin(ALLOW, BLOCK)
    )
    if invalid_rule := normalized.where(is_invalid).first():
        raise ValueError(
            f"a rule has a host, a path that starts with a slash, and allow or block; this is {invalid_rule}"
        )
    lengths_by_labels = dict(
        normalized.groupBy(_label_count(col("host")))
        .agg(collect_set(F.length("path")))
        .collect()
    )
    path_lengths = tuple(
        lengths_by_labels.get(i + 1, [])
        for i in range(max(lengths_by_labels, default=0))
    )

    entries = normalized.groupBy(concat("host", "path").alias("rule")).agg(
        bool_or(col("verdict") == BLOCK)
    )
    entries = materialized(
        entries.toDF("rule", "blocks").withColumn("key", _hash_rule(col("rule")))
    )
    num_shards = math.ceil(
        (entries.agg(F.sum(octet_length("rule") + 13)).first()[0] or 1) / shard_bytes
    )
    by_shard = entries.withColumn("shard", pmod("key", lit(num_shards))).groupBy(
        "shard"
    )
    # The text writer copies raw bytes to any file system. Readers stop before the trailing newline that it adds.
    serialized_shards = by_shard.applyInArrow(
        _serialize_shard, "content binary"
    ).selectExpr("string(content)")
    output_dir = new_scratch_path(spark, "url-rules")
    serialized_shards.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none"
    )
    shard_files = spark.read.format("binaryFile").load(output_dir).where("length > 0")
    shard_names = tuple(
        name for (name,) in shard_files.select("_metadata.file_name").collect()
    )
    for name in shard_names:
        spark.sparkContext.addFile(f"{output_dir}/{name}")
    return RuleIndex(shard_names, num_shards, path_lengths)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Classify each row's URL and return ``page_id, host, path, rule, verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query string or fragment.
    Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties going to block rules and then to
    the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is allow or block, not {default!r}")

    @arrow_udf("struct<rule string, blocks boolean>")
    def find_longest_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = [
            pa.ipc.open_stream(pa.memory_map(SparkFiles.get(file))).read_all()
            for file in index.shards
        ]
        for candidates in batches:
            yield _match_longest_rules(candidates, shards, index.modulus)

    host, path = (
        regexp_extract(text_or_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )
    with_matches = parsed_urls.withColumn(
        "found", find_longest_rule(_candidate_rules(col("host"), col("path"), index))
    )
    verdict = (
        when(col("found.blocks"), BLOCK)
        .when(~col("found.blocks"), ALLOW)
        .otherwise(default)
    )
    return with_matches.select(
        "page_id", "host", "path", "found.rule", verdict.alias("verdict")
    )


def find_rows(shard: pa.Table, keys: np.ndarray, rules: pa.Array) -> np.ndarray:
    """Return each rule's row index in a sorted shard, or -1 if absent. Hash collisions are resolved by linear scan."""
    shard_keys = shard["key"].to_numpy()
    matched_rows = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    rows = np.searchsorted(shard_keys, keys)
    while len(pending) and len(shard_keys):
        key_matches = (rows < len(shard_keys)) & (
            shard_keys.take(rows, mode="clip") == keys[pending]
        )
        pending = pending[key_matches]
        rows = rows[key_matches]
        rule_matches = pc.equal(
            shard["rule"].take(rows), rules.take(pending)
        ).to_numpy()
        matched_rows[pending[rule_matches]] = rows[rule_matches]
        pending = pending[~rule_matches]
        rows = rows[~rule_matches] + 1
    return matched_rows


def _serialize_shard(entries: pa.Table) -> pa.Table:
    shard = entries.drop_columns("shard").sort_by("key").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, shard.schema) as writer:
        writer.write_table(shard)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _label_count(host: Column) -> Column:
    return size(split(host, r"\."))


def _hash_rule(rule: Column) -> Column:
    return xxhash64(rule)


def _candidate_rules(host: Column, path: Column, index: RuleIndex) -> Column:
    """Generate ``key, rule`` for each candidate rule that could match the URL, from shortest host to longest.

    The candidate count is bounded by the URL's host label count times its path length, regardless of the rule set.
    """
    rule_shapes = [
        [[num_labels, length] for length in lengths]
        for num_labels, lengths in enumerate(index.path_lengths, 1)
    ]
    shapes_by_labels = F.slice(
        from_json(lit(json.dumps(rule_shapes)), "array<array<array<int>>>"),
        1,
        _label_count(host),
    )

    def build_candidate(shape: Column) -> Column:
        return concat(
            call_function("substring_index", host, lit("."), -shape[0]),
            left(path, shape[1]),
        )

    rules = transform(
        F.filter(flatten(shapes_by_labels), lambda shape: shape[1] <= F.length(path)),
        build_candidate,
    )
    return transform(
        rules, lambda rule: struct(_hash_rule(rule).alias("key"), rule.alias("rule"))
    )


def _match_longest_rules(
    candidates: pa.Array, shards: list[pa.Table], num_shards: int
) -> pa.Array:
    flat_candidates = candidates.flatten()
    url_indices = pc.list_parent_indices(candidates).to_numpy()
    keys = flat_candidates.field("key").to_numpy()
    rules = flat_candidates.field("rule")
    is_match = np.zeros(len(keys), bool)
    is_block = np.zeros(len(keys), bool)
    for shard in shards:
        shard_candidates = np.flatnonzero(
            keys % num_shards == shard["key"][0].as_py() % num_shards
        )
        rows = find_rows(shard, keys[shard_candidates], rules.take(shard_candidates))
        is_match[shard_candidates] = rows >= 0
        is_block[shard_candidates[rows >= 0]] = (
            shard["blocks"].take(rows[rows >= 0]).to_numpy()
        )

    matches = np.flatnonzero(is_match)
    matches = matches[
        np.lexsort(
            (
                is_block[matches],
                pc.utf8_length(rules).to_numpy()[matches],
                url_indices[matches],
            )
        )
    ]
    best_matches = matches[np.diff(url_indices[matches], append=-1) != 0]
    rule_indices = np.full(len(candidates), -1)
    rule_indices[url_indices[best_matches]] = best_matches
    rule_indices = pa.array(rule_indices, mask=rule_indices < 0)
    return pa.StructArray.from_arrays(
        [rules.take(rule_indices), pa.array(is_block).take(rule_indices)],
        ["rule", "blocks"],
    )
