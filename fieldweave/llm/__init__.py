"""Preparation of language-model training data: filtering, deduplication, redaction, packing."""
