"""Schemas, category encodings and feature pipelines for passenger records."""
