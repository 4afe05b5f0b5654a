"""Structured Streaming jobs that keep the catalog current as captures and responses arrive."""
