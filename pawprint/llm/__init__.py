"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents or vectors. An operator takes
and returns DataFrames; the function named after its report takes ``(spark, source_dir)``
and applies it to the whole stored table.
"""
