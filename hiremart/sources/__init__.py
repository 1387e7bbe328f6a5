"""Declared schemas, table readers and file connectors."""
