"""Ticket flow metrics: arrivals, queues, handoffs, merges and handling patterns."""
