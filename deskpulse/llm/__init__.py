"""Preparation of text corpora for language-model training.

Each module holds one operator: ``DataFrame`` in, ``DataFrame`` out, with
models and dictionaries of bounded size shipped to the tasks. ``jobs`` applies
the operators to the tables of a data folder.
"""
