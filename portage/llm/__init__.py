"""Preparation of text, page, chat and embedding corpora for model training."""
