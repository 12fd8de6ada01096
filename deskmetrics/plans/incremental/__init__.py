"""Incrementally updated tables. Every step is idempotent and can be rerun after an interruption."""
