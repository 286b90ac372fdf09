"""Preparation of text corpora for language models: filtering, deduplication, mixing, encoding and more."""
