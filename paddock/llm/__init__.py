"""Operators for building a text corpus: archives, extraction, filters, de-duplication, mixing, encoding."""
