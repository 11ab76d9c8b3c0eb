"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`.queries` applies them to the tables of
a source folder.
"""
