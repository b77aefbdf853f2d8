"""Text preprocessing for language model training: filtering, deduplication, archiving, search and packing.

Text operators take a DataFrame with an integer `doc_id` column and a `text` column. They read other columns
only when configured to, so extra columns can have any name. Nothing else in the library depends on this package.
"""
