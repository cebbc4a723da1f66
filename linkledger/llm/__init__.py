"""Operators that turn a raw text corpus into training data for language models.

This subpackage is optional: it depends on the library's shared helpers, but nothing else in the library imports it.

Operators take and return DataFrames. Most read *documents*: rows with ``doc_id`` and ``text`` columns. Unless
documented otherwise, null text is treated as empty, text is never truncated, empty input produces empty
output, and an output column overwrites any input column of the same name.
"""
