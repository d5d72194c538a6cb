"""Readers of the raw sources and the warehouse table store."""
