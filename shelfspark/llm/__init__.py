"""Operators that prepare text for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and
a ``text`` column, and handles edge cases as follows:

- It returns one row per input row, with its output columns added. These overwrite input columns
  of the same name. Empty input produces an empty result.
- Null text is treated as an empty string. Texts are never truncated.
- Rows with the same ID and text count as one document, and all receive the same result.
- Documents are ordered by ID, nulls first. Ties are broken by a hash of the text.
"""
