"""Operators that prepare text, pages, vectors and chats for training language models.

Every operator takes and returns DataFrames. ``rankfold.llm.jobs`` applies each of them, with
production settings, to the named Parquet tables of a data folder.
"""
