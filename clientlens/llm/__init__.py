"""Text corpus preprocessing for language model training.

Operators take and return document DataFrames with at least ``doc_id`` and ``text`` columns. The
``jobs`` module applies each operator to the tables in a directory. Nothing else in the library
depends on this package.
"""
