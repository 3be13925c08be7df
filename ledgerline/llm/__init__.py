"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames, reads whole texts and keeps one
row per input row unless its purpose is to split or drop rows.  Rows travel to
Python in Arrow batches; each worker keeps only bounded caches.
"""
