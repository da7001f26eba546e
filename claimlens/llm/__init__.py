"""Operators that prepare large text corpora and vector tables for language-model training."""
