"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames and, where it applies,
the job that runs the operator on a table folder.
"""
