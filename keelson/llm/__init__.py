"""Operators that clean, score, mix and tokenize text corpora."""
