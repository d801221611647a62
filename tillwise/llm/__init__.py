"""Preparing text corpora for language-model training: quality, toxicity, duplicates, tokens, packing."""
