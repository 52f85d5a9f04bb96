"""Declared schemas, typed table loading and the typed-table store."""
