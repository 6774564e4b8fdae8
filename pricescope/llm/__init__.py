"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame; the
functions in ``pricescope.llm.jobs`` run them over a folder of tables.
"""
