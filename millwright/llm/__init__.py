"""Operators that turn web pages and documents into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column; other columns pass through
unchanged. Unless an operator documents otherwise, null text is treated as empty, empty input gives
an empty result, and an added column replaces any existing column of the same name.

Nothing else in the library depends on this subpackage.
"""
