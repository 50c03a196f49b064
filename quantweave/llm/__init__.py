"""Operators for preparing language-model training data.

Each module holds one operator over document, page or embedding tables.  The
modules `words`, `blocks`, `components` and `tables` hold what several of them share.
"""
