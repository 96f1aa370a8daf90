"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

The rest of certloom does not depend on this package. Operators read only the columns they need, so
extra input columns have no effect. Operators that match rows to each other by ID ignore rows
with a null ID.
"""
