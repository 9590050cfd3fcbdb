"""Preparing text corpora for training language models: scoring, deduplication, packing, archives."""
