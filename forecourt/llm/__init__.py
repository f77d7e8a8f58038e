"""Operators that prepare web pages and documents as training data for language models.

Operators take a table of documents ``(doc_id bigint, text string, ...)`` or of pages
``(page_id bigint, url string, html string, ...)``. Unless documented otherwise:

- A *report* has one row per input row and only its own columns. A *filter* preserves the input
  columns, regardless of their names.
- Null text is treated as an empty string, and text of any length is processed without truncation.
- A document is identified by the composite key of id and text. Rows that match on both are
  duplicates and get the same result; null ids sort last.
- Ties are broken by the smallest id.
- Empty input produces an empty result.

Nothing else in the library imports this package.
"""
