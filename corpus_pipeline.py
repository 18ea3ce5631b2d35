"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
the last preserve the schema of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import materialize_and_cleanup
from obscube.llm.mixing import assign_cyclic_weights, mix_sources
from obscube.llm.near_duplicates import drop_near_duplicates
from obscube.llm.quality_rules import filter_by_policy
from obscube.llm.queries import SOURCE_WEIGHT_CYCLE, load_piece_codec, read_table
from obscube.llm.secret_scan import redact_secrets
from obscube.llm.tokenization import encode_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text.

    Every row, including duplicates, is evaluated on its full text. Other columns pass through unchanged.
    Empty input produces empty output.
    """
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each cluster.

    Texts are never truncated, and null and empty texts form one cluster. Null ids sort last. Other columns pass
    through unchanged. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the full text with a placeholder, without dropping rows.

    Null and empty texts are left as is. Other columns except ``n_chars`` pass through unchanged.
    Empty input produces empty output.
    """
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including the null source, reaches its target weight.

    Each document is sampled at most twice and keeps its id. Texts without words are excluded, long texts are never
    truncated, and duplicate rows count separately. Other columns pass through unchanged.
    Empty input produces empty output.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the full text of every row, including duplicates, as verified SentencePiece token ids.

    Null and empty texts produce no tokens. Other columns are dropped. Empty input produces empty output.
    """
    return encode_documents(docs, load_piece_codec(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the checkpoint directory.

    Once a stage has written its output, its intermediate tables and the previous stage's output are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
