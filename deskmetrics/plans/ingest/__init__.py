"""Ingest and normalize raw source tables for downstream jobs."""
