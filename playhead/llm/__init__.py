"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator reads ``doc_id`` and ``text``, treats null text as empty,
produces identical results for duplicate rows, passes other columns through, overwrites input columns
named like its output columns, and returns no rows for empty input. Texts are always loaded in full:
a task needs enough memory for one small block of texts, or for its longest text if that is larger.
"""
