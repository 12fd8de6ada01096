"""Ticket history derived from the journal: role assignments and participating users."""
