"""Operators that turn a raw text corpus into training data for language models.

A document table has ``doc_id bigint`` and ``text string``. Other columns are never read; operators
that pass them through overwrite only those whose names match an output column. Null text is treated
as empty, and an empty input table produces an empty result. Each operator documents how it handles
null ids, duplicate rows and ties.
"""
