"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Rows without an identifier are left out,
because no result could name them; a null text counts as an empty one unless an operator
says otherwise. Columns that an operator does not name are ignored, whatever they are
called.
"""
