"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these rules:

* Null text is treated as an empty string, and long text is never truncated.
* Every row is a separate document, even if its ``doc_id`` is null or duplicated.
* Operators read only their documented columns, so other column names cannot collide with internal ones.
  Functions that filter or rewrite documents pass those other columns through unchanged.
* Empty input produces an empty result with the usual schema.
"""
