"""Operators that prepare a text corpus for training language models.

*Documents* are rows with ``doc_id`` and ``text`` columns. All operators treat null text as empty and return an
empty result for empty input. Row-level operators add columns to their input, overwriting existing columns with
the same names. The other operators read only the columns they specify.
"""
