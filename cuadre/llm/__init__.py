"""Operators for preparing text corpora: cleaning, deduplication, mixing, scoring and tokenisation."""
