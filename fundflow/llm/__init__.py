"""Preparing text corpora for training language models: filters, deduplication, mixing and sharding.

Every operator takes DataFrames with the columns of ``documents`` (doc_id, text, lang, source,
n_chars), or the table its docstring names, and returns a DataFrame.  The ``*_report`` functions
apply an operator to the tables under a folder.
"""
