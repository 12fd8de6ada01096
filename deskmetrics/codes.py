"""Service-desk codes for actions, states and role types."""

# Journal action codes.
CREATED_AT_DESK = 1
FORWARDED_TO_USER = 2
FORWARDED_TO_ROLE = 3
EDITED = 4
ACCEPTED = 7
CLOSED = 8
MAIL_SENT = 11
CREATED_BY_MAIL = 18
CREATED_IN_PORTAL = 19
FORWARDED_TO_ROLE_AND_USER = 30
ROLE_CHANGED = 74
RESOLVED = 84
MERGES = (9, 33, 34)
TYPE_CHANGES = (66, 67, 68, 69)
PAUSES = (82, 83)

# Intake channel for each ticket creation action.
CHANNELS = {
    CREATED_AT_DESK: "desk",
    CREATED_BY_MAIL: "mail",
    CREATED_IN_PORTAL: "portal",
}

FORWARDS = (FORWARDED_TO_USER, FORWARDED_TO_ROLE, FORWARDED_TO_ROLE_AND_USER)

# Actions that an agent performs manually.
MANUAL_ACTIONS = (
    EDITED,
    ACCEPTED,
    CLOSED,
    MAIL_SENT,
    RESOLVED,
    *MERGES,
    *TYPE_CHANGES,
    *PAUSES,
)

# Actions that make their author a participant in the ticket.
HANDLING_ACTIONS = (ACCEPTED, CLOSED, MAIL_SENT, RESOLVED)

# For each action, the 1-based index of the payload fragment that identifies the assigned role or user.
ROLE_FRAGMENT_BY_ACTION = {
    CREATED_AT_DESK: 1,
    FORWARDED_TO_ROLE: 1,
    CREATED_IN_PORTAL: 1,
    FORWARDED_TO_ROLE_AND_USER: 1,
    ROLE_CHANGED: 2,
}
USER_FRAGMENT_BY_ACTION = {FORWARDED_TO_USER: 1, FORWARDED_TO_ROLE_AND_USER: 2}

ROLE_ACTIONS = tuple(ROLE_FRAGMENT_BY_ACTION)
PARTICIPANT_ACTIONS = (*HANDLING_ACTIONS, *USER_FRAGMENT_BY_ACTION)

CLOSED_STATE = 204
FIRST_LEVEL_ROLE_TYPE = 10
