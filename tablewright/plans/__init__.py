"""Declarative table designs: row routing rules and mappings from source keys to columns."""
