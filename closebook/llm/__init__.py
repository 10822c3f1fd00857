"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. Operators take DataFrames, and document operators
require ``doc_id`` and ``text`` columns. Other columns pass through unless an output column of the
same name overwrites them. An operator may evaluate its input more than once, so the input must be
deterministic, such as a persisted table.
"""
