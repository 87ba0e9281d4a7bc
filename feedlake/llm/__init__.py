"""Operators that turn a large text corpus into training data for language models.

Each operator takes a DataFrame of *documents* with the columns ``doc_id`` and ``text``, and
follows these conventions unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Every row is a document, even if its id is null or not unique. Repeated rows count as duplicates.
- Results are added as columns, replacing any input columns with the same names. All other
  columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
"""
