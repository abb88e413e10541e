"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions
over documents (``doc_id``, ``text``, ``source``, ...) or vectors; ``jobs``
binds them to named tables. Nothing outside this subpackage imports it.
"""
