"""Operators that prepare a text corpus for language-model training.

They take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Reports have one row per input row and contain only ``doc_id`` and their own columns, so other
  input columns can have any name. Filters return the input columns unchanged.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
- A null ``doc_id`` is a valid id and sorts last.
- Empty input produces an empty result with the usual schema.

Nothing else in Galeworks depends on this package.
"""
