"""Operators for preparing text corpora: cleaning, deduplication, scoring and mixing.

Nothing else in the library imports this subpackage.
"""
