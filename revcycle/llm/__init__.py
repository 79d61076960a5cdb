"""Preparing text corpora for training language models: filtering, near-copy removal, packing and indexing."""
