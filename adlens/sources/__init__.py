"""Readers and writers: landed logs, dictionaries, keyed and dated tables."""
