"""Operators that prepare text, pages and vectors for training language models.

``queries`` holds one job per operator, each taking ``(spark, folder)``; the
operators themselves take and return DataFrames.
"""
