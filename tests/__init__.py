"""Tests for the deskmetrics library."""
