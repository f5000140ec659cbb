"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame and returns its rows with added columns.
These conventions apply to all operators; see each docstring for specifics:

- Null text is treated as empty. Texts are always processed whole, so a task's memory use is
  proportional to the longest one.
- A *document* is identified by `doc_id` and `text`. Rows that match on both count as one document
  and get the same result. Documents are ordered by id, nulls last.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
