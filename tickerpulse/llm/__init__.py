"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames. Documents have the columns
``doc_id`` and ``text``; further columns pass through untouched inside the
struct column ``record`` where an operator says so, so no name can clash.
"""
