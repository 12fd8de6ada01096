"""Data sources and sinks: service desk tables, page files and stored results."""
