"""Declared schemas, feed readers, table I/O and feed schema checks."""
