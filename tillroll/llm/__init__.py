"""Preparation of text corpora for language-model training: tokenizing, deduplication, filtering, mixing, search."""
