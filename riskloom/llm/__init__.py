"""Text preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Operators that annotate rows preserve the other input columns
and overwrite any with the same name as an output column. A word is a sequence of characters other
than ASCII whitespace.
"""
