"""Operators that prepare text corpora for training language models.

Each module holds one operator and works on any DataFrame with an id and a
text column; ``queries`` applies them to a folder of tables.  The rest of
the package doesn't depend on this subpackage.
"""
