"""A full-text inverted index, partitioned by document into segments of bounded size.

Each task indexes its own input partition, so building the index requires no shuffle. A term has one short posting
list per segment, so even a term that occurs in every document does not become a hot key.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all, translate

from obscube.cluster import materialized
from obscube.llm.arrays import (
    iter_chunks,
    bytes_to_arrow_array,
    lengths_to_offsets,
    utf8_bytes,
)
from obscube.llm.texts import text_or_empty

# Matches runs of ASCII letters, digits and any non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term that never occurs in text. Its row lists every document in a segment, with its length in terms as the count.
DOC_LIST_TERM = ""
SEGMENT_BYTES = 16 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_IS_TERM_BYTE = np.array([code not in _SEPARATORS for code in range(256)])


@dataclass(frozen=True)
class SearchIndex:
    """Stored ``postings`` and corpus statistics over the documents that have at least one term.

    Each postings row describes one ``term`` in one ``segment``: the ascending ``slots`` of the documents containing it
    and its frequency in each (``counts``). The document list row also maps slots to ``doc_ids``, which are sorted
    ascending, nulls last.
    """

    postings: DataFrame
    segments: int
    documents: int
    terms: int

    @classmethod
    def of(cls, postings: DataFrame) -> SearchIndex:
        """Create an index from previously stored postings."""
        doc_lengths = postings.where(col("term") == DOC_LIST_TERM).selectExpr(
            "posexplode(counts) as (slot, length)"
        )
        totals = doc_lengths.selectExpr(
            "count_if(slot = 0)", "count_if(length > 0)", "coalesce(sum(length), 0)"
        )
        return cls(postings, *totals.first())


def extract_terms(text: Column) -> Column:
    """Extract the terms of a text in order, lowercasing ASCII letters only."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(TERM_PATTERN),
        0,
    )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> SearchIndex:
    """Index ``doc_id, text`` rows into shared storage. Each segment covers about ``segment_bytes`` of whole documents.

    Each row is a separate document, even if its id is null or duplicated. Documents with no terms, such as those with
    null or empty text, are excluded from corpus statistics and search results.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, "text", segment_bytes)
        )
        for segment_id, rows in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            yield _build_postings(rows.sort_by("doc_id"), segment_id)

    rows = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"segment long, term string, slots array<int>, counts array<int>, doc_ids array<{rows.dtypes[0][1]}>"
    return SearchIndex.of(materialized(rows.mapInArrow(index_partition, schema)))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of terms and the term count per text. Byte-level equivalent of ``extract_terms``."""
    data, offsets = utf8_bytes(texts)
    is_term_byte = _IS_TERM_BYTE[data]
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = is_term_byte[1:] & is_term_byte[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(is_term_byte & ~continues_term[:-1])
    inclusive_ends = np.flatnonzero(is_term_byte & ~continues_term[1:])
    term_bytes = np.frombuffer(
        data.tobytes().translate(None, _SEPARATORS).lower(), np.uint8
    )
    return bytes_to_arrow_array(
        term_bytes, lengths_to_offsets(inclusive_ends + 1 - starts)
    ), np.diff(np.searchsorted(starts, offsets))


def _build_postings(rows: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    """Build the document list and posting lists for one segment."""
    terms, doc_lengths = split_terms(rows["text"])
    encoded_terms = terms.dictionary_encode()
    num_docs = len(rows)
    occurrences = encoded_terms.indices.to_numpy().astype(
        np.int64
    ) * num_docs + np.repeat(np.arange(num_docs), doc_lengths)
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    offsets = lengths_to_offsets(np.append(num_docs, np.bincount(postings // num_docs)))
    return pa.record_batch(
        {
            "segment": np.full(len(offsets) - 1, segment_id),
            "term": pa.concat_arrays(
                [
                    pa.array([DOC_LIST_TERM]),
                    pc.cast(encoded_terms.dictionary, pa.string()),
                ]
            ),
            "slots": pa.ListArray.from_arrays(
                offsets,
                np.append(np.arange(num_docs), postings % num_docs).astype(np.int32),
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.append(doc_lengths, term_freqs).astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                np.minimum(offsets, num_docs), rows["doc_id"]
            ),
        }
    )
