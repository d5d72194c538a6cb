"""Relational operators that Spark lacks as one call, written as DataFrame compositions."""
