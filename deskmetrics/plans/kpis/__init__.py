"""Core service desk KPIs: first-level resolution, escalation and single-contact resolution."""
