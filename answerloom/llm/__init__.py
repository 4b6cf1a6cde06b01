"""Operators that prepare a training corpus: filtering, deduplication, mixing, search and tokenization.

Nothing else in the library depends on this subpackage.
"""
