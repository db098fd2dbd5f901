"""Operators that turn a raw corpus into training data for a language model.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, processes texts in full and
preserves all other columns. Intermediate tables are written under ``spark.checkpoint.dir``. See
this package's README for the list of operators and :mod:`vectorload.llm.jobs` for their usage.
"""
