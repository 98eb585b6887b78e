"""Text preprocessing for language model training: deduplication, filtering, scoring, mixing and output.

Operators take a DataFrame with `doc_id` and `text` columns, both of which may contain nulls and duplicates.
Nothing else in the library imports this subpackage.
"""
