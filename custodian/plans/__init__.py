"""Whole jobs composed from operators: landing root in, result DataFrame out."""
