"""Declared source schemas, readers and writers."""
