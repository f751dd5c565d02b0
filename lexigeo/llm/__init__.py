"""Operators that prepare crawled text and vectors for language-model training."""
