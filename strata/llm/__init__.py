"""Operators for preparing language-model training data: filters, deduplication, encoding and scoring of documents."""
