"""Operators that prepare a text corpus for training language models.

The input is a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. The
following conventions apply to all operators; see each docstring for operator-specific behavior.

- A *word* is a sequence of characters other than space, tab and ASCII line breaks.
- Null text is treated as an empty string. Texts are processed whole, so a task's memory use is
  proportional to its longest text.
- Every row is a document. A null or duplicate ``doc_id`` is passed through like any other.
- Where order matters, documents are sorted by ``doc_id`` ascending, nulls last.
- Operators that report on documents read no other columns. Operators that filter or rewrite
  documents preserve all other columns, regardless of name, and update ``n_chars``.
- Empty input produces an empty result with the usual schema.
"""
