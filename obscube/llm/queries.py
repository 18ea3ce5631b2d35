"""Predefined jobs over a corpus: a directory of Parquet tables such as ``documents``, ``pages`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from obscube.cluster import materialized
from obscube.llm.byte_bpe import TokenCodec
from obscube.llm.licenses import scan_licenses
from obscube.llm.main_text import extract_main_text
from obscube.llm.mixing import assign_cyclic_weights, plan_mix
from obscube.llm.near_duplicates import cluster_near_duplicates
from obscube.llm.packing import PackingSpec, chunk_documents, assign_chunks_to_sequences
from obscube.llm.quality_classifier import fit_rule_ensemble, compute_text_statistics
from obscube.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    passes_policy,
    compute_rule_ablations,
    evaluate_quality_rules,
)
from obscube.llm.search import build_paired_index, search
from obscube.llm.search_index import build_index
from obscube.llm.secret_scan import BASE_RULES, scan_secrets
from obscube.llm.tokenization import PieceCodec, encode_documents
from obscube.llm.url_filter import ALLOW, BLOCK, build_rule_index, classify_urls

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
HOLDOUT_MODULUS = 5
GOOD_QUALITY_SCORE = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_MODEL_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TRAINING_PACKING_SPEC = PackingSpec(max_tokens=1024)
HITS_PER_ITEM = 50
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_piece_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceCodec:
    """Load the corpus's SentencePiece model from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return PieceCodec.load(
        spark, _resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )


def load_byte_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenCodec:
    """Load the corpus's byte-level BPE model from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return TokenCodec.load(
        spark, _resolve_tokenizer_path(BYTE_MODEL_FILE, tokenizer_dir), EOS_TOKEN_ID
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, for use in deduplication."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 5, 2 and 1.

    The mix targets 1.5 times the corpus size, with at most two epochs per source.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fixed 20% of ids for evaluation."""
    is_holdout = coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )
    stats_df = materialized(
        compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    model = fit_rule_ensemble(
        stats_df, read_table(spark, data_dir, "labels").where(~is_holdout)
    )
    scored_df = stats_df.select(
        "doc_id", is_holdout.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= GOOD_QUALITY_SCORE).cast("int")
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_codec(spark)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets found in each document: counts and a digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL's longest match in ``URL_RULES``. Unmatched URLs are allowed."""
    index = build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    return classify_urls(read_table(spark, data_dir, "pages"), index)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics, failure bitmask, and results under the base and current policies."""
    return materialized(
        evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes_policy(BASE_POLICY)).alias("base_failed"),
        passes_policy(CURRENT_POLICY).alias("kept"),
        "failed_rules",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each quality rule removes, using materialized results to avoid re-evaluating texts."""
    return compute_rule_ablations(
        materialized(evaluate_quality_rules(read_table(spark, data_dir, "documents")))
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents per benchmark item, as candidates for contamination checks."""
    index = build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    return search(build_paired_index(index, items), items, HITS_PER_ITEM)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 1024-token sequences, replacing token ids with a checksum."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"),
        load_byte_codec(spark),
        TRAINING_PACKING_SPEC,
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        TRAINING_PACKING_SPEC,
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{directory}/{filename}"
