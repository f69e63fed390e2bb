"""Preparing text corpora for language-model training: filters, dedup, mixing, packing, storage."""
