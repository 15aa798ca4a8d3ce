"""Operators that prepare text, chats and vectors for training language models.

Each module holds one operator over DataFrames and a job ``(spark, tables_dir) -> DataFrame``
that applies it to a stored table.  Nothing else in the library imports this subpackage.
"""
