"""Operators that turn raw documents and web pages into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``; embeddings have
``vec_id``, ``embedding`` and ``label``. Unless documented otherwise, all operators handle edge cases as follows:

* Null text is treated as an empty string, and text is never truncated.
* Ids are passed through and may be null or non-unique. Duplicate rows are processed like any other row.
* Empty input produces an empty result with the usual schema.
* Reports ignore extra columns. Functions that return documents pass extra columns through unchanged,
  regardless of their names.

Nothing else in the library depends on this package.
"""
