"""Prepare a text corpus for training: filtering, deduplication, scanning, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
null text is treated as an empty string, empty input produces empty output, other columns pass through, and output
columns overwrite input columns of the same name. Documents are always processed in full.
"""
