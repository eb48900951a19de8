"""Readers for typed extracts and raw text files."""
