"""Schemas, readers, writers and versioned table storage."""
