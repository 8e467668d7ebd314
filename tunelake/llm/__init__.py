"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame whose
heavy work runs in Spark tasks. :mod:`tunelake.llm.queries` applies them to the
tables of a corpus folder.
"""
