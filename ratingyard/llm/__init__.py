"""Operators that prepare text corpora for training language models.

Operators that annotate rows preserve the input columns, overwriting any that share a name with an
output column. Other operators read only the columns they specify. Duplicate rows are preserved.
"""
