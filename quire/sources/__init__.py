"""Readers: table folders with declared schemas, file listings, exported text."""
