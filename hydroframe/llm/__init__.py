"""Preparation of text corpora for language-model training.

One module per operation; each takes and returns DataFrames and keeps every row
it is given unless dropping rows is its purpose.
"""
