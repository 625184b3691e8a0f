"""Operators for preparing language-model training text with Spark.

Each module holds one operator with its own interface; ``jobs`` applies them to whole
tables of a folder and derives compact result columns.
"""
