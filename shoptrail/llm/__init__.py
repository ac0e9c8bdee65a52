"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

The operators take DataFrames. ``queries`` applies each of them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
