"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`sluice.llm.jobs` applies them to whole
tables. Nothing else in the library imports this package.
"""
