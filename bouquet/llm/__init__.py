"""Operators that prepare text for language-model training: mixing, cleaning, deduplication, search and tokens.

Each module holds one operator over DataFrames with its own parameters;
``queries`` applies them to the standard tables and reports digests.
Nothing outside this package imports it.
"""
