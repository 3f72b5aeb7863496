"""Streaming versions of the Silver outcome split and of document chunking."""
