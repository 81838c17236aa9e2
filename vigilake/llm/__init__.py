"""Text preprocessing for language model training: filtering, deduplication, mixing, token counting and packing.

Operators take a DataFrame with a `text` column and, where documents are compared, an integer `doc_id`. Unless
documented otherwise, other columns pass through, and result columns overwrite input columns of the same name.
"""
