"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from obscube.cluster import materialized
from obscube.llm import queries
from obscube.llm.secret_scan import PLACEHOLDER
from obscube.llm.tokenization import decode_documents
from tests.builders import make_df, collect_column, collect_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose, replace_words


def run_all_stages(spark, df):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(df := materialized(stage(spark, df, "")))
    return outputs


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    # The password is a dummy test value.
    texts = [generate_prose(n) for n in range(20)] + [
        f"{generate_prose(20)} password=made-up-value"
    ]
    texts += [
        generate_prose(0),
        replace_words(generate_prose(1), [60]),
        "too short",
        None,
        generate_prose(21).upper(),
    ]
    rows = [
        (n, text, "en", "ab"[n % 2], len(text or "")) for n, text in enumerate(texts)
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    decoded = collect_tuples(
        decode_documents(
            corpus_pipeline.run(spark, str(tmp_path)), queries.load_piece_codec(spark)
        )
    )
    expected_texts = [*texts[:20], f"{generate_prose(20)} password={PLACEHOLDER}"]
    assert all(text == expected_texts[doc_id] for doc_id, text in decoded)
    copy_counts = Counter(doc_id for doc_id, _ in decoded)
    assert [copy_counts[doc_id] for doc_id in range(0, 21, 2)] == [2] * 11
    assert sum(copy_counts[doc_id] for doc_id in range(1, 21, 2)) == pytest.approx(
        1.5 * 21 - 22, abs=0.51
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_docs):
    *outputs, tokens_df = run_all_stages(spark, odd_docs)
    assert all(output.dtypes == odd_docs.dtypes for output in outputs)
    assert collect_column(outputs[2], "doc_id") == [None, -(2**63), 6, 20, 20]
    assert collect_column(tokens_df, "doc_id") == collect_column(outputs[3], "doc_id")


def test_empty_input_produces_empty_output_at_every_stage(spark, odd_docs):
    assert [output.count() for output in run_all_stages(spark, odd_docs.limit(0))] == [
        0
    ] * 5
