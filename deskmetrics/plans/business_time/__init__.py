"""Business-time durations based on the working hours and time zone of each ticket's service level."""
