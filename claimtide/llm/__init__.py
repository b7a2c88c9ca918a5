"""LLM training data preparation: filtering, deduplication, search, tokenization and sequence packing.

The operators take and return DataFrames; ``jobs`` applies them to the corpus tables. Nothing else
in the library depends on this package.
"""
