"""Readers, declared schemas, the landing manifest and the table store."""
