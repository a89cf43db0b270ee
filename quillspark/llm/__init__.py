"""Operators for preparing language-model training data: each takes and returns DataFrames."""
