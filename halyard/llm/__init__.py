"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a thin
job ``(spark, root)`` that applies it to the stored ``documents`` or
``conversations`` table.
"""
