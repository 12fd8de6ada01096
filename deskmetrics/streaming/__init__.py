"""Tables updated incrementally by Structured Streaming as journal entries and extract pages arrive."""
