"""Operators for preparing text corpora: extraction, filtering, deduplication, mixing and tokenisation."""
