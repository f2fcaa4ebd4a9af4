"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A *documents* table has a BIGINT ``doc_id`` and a STRING ``text``. Both may contain duplicates and nulls. Operators
that add columns preserve the input columns, overwriting any with the same name as an output column. Text offsets are
zero-based code point indices, and end offsets are exclusive.
"""
