"""Preparing text corpora for language-model training: filtering, de-duplication,
mixing, sharding, tokenising and scoring of a ``documents`` table."""
