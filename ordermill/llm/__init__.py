"""Preparing text corpora for language-model training: filtering, deduplication, scrubbing, tokenising and packing."""
