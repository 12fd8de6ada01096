"""Batch jobs, organized by subject area. Each area keeps the plain SQL definitions of its jobs in ``sql/``."""
