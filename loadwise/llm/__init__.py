"""Preparing text corpora for language-model training: deduplication, archives, tokens, mixing and quality."""
