"""Operators that prepare text for training language models.

Each module holds one operator: DataFrame in, DataFrame out, plus a job of
``(spark, root)`` that applies it to the stored ``documents`` table. Nothing
else in the library imports this package.
"""
