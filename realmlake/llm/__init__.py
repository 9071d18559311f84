"""Prepare LLM training data: extract, filter, deduplicate, redact, format and mix text.

Operators are DataFrame transformations, and ``jobs`` applies each one to its input table. They read only their
documented columns, so extra input columns never collide with internal ones. Operators that filter or edit documents
pass all other columns through. Nothing outside this package depends on it.
"""
