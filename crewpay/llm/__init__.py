"""Preparation of large text and embedding corpora for model training."""
