"""Readers with declared schemas, CSV export and the model store."""
