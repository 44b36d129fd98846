"""Readers and writers for the feed, raw files, Parquet tables, exports and the SQL warehouse."""
