"""Publish the standard report tables in a single run."""
