"""Declared schemas, table readers and table writers."""
