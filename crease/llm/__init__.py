"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) and a job of the usual shape
``job(spark, tables) -> DataFrame``.  Nothing else in ``crease`` depends on
this package.

Operators read only the columns that they name, so further columns of any
name do no harm.  ``doc_id`` is expected to be unique.
"""
