"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

The operators take documents as a DataFrame with a long `doc_id` and a string `text`. Columns added by an operator
overwrite input columns of the same name. All other columns pass through, regardless of their names.
"""
