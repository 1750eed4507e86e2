"""Operators that prepare text corpora, web pages and conversations for model training."""
