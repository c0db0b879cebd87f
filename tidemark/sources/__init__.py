"""Readers: declared-schema tables, raw text formats, streams and catalogs."""
