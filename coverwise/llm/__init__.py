"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface and the query that
applies it to the standard tables.  Operators read only the columns they are
told to use, so other columns of the input, whatever their names, are ignored.
"""
