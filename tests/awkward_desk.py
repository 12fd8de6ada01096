"""Generate a small random desk dataset of edge cases: ties, boundary values, nulls, duplicates and hot keys.

All data is synthetic, including the malformed XML and JSON.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.helpers import at, guid, payload

ROLES = [guid(number, 0x3) for number in range(7)]
USERS = [guid(number, 0x4) for number in range(9)]
SLAS = [guid(number, 0x5) for number in range(4)]
PROFILES = [guid(number, 0x6) for number in range(8)]
ZONES = {
    "UTC": "UTC",
    "W. Europe Standard Time": "Europe/Berlin",
    "Eastern Standard Time": "America/New_York",
    "Nepal Standard Time": "Asia/Kathmandu",
    "Australia/Sydney": "Australia/Sydney",
}
ACTIONS = [
    1,
    19,
    18,
    2,
    3,
    3,
    3,
    30,
    74,
    4,
    7,
    7,
    7,
    8,
    8,
    11,
    84,
    9,
    33,
    66,
    82,
    83,
    99,
]

# Lookback, delivery and month boundaries, plus daylight saving time transitions.
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2009-12-30",
        "2021-09-24",
        "2021-10-01",
        "2023-10-29 00:30",
        "2023-11-05 05:30",
        "2024-01-01",
        "2024-03-10 02:30",
        "2024-03-31 00:30",
        "2024-06-24",
        "2024-07-01",
        "2024-09-01",
        "2024-09-24",
        "2024-10-01",
    )
]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 30, 30, 60, 240, 360, 480, 1_440, 10_080, -240)
]
JITTER_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1, 59_500_000)
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    tickets = [_generate_ticket(rng, number) for number in range(150)]
    runs = [_generate_run(rng, run_id) for run_id in range(24)]
    return {
        "tickets": tickets[:-3],
        "ticket_journal": _generate_journal(rng, tickets),
        "ticket_state": [
            (row["object_id"], rng.choice([204, 204, 204, 202, None]))
            for row in tickets[:135]
        ],
        "support_roles": list(zip(ROLES, [10, 20, 10, None, 10, 20])),
        "desk_config": [(ROLES[0], ROLES[1], ROLES[1])] * 2,
        **_generate_service_levels(rng),
        "extract_runs": runs[:-1],
        "extract_pages": [
            page for row in runs for page in _generate_pages(rng, row, tickets)
        ],
        "holidays": [
            (PROFILES[1], None),
            *(_generate_holiday(rng) for _ in range(150)),
        ],
    }


def _generate_holiday(rng: Random) -> tuple:
    return (
        rng.choice(PROFILES),
        _add_random_offset(rng, rng.choice(BASE_TIMESTAMPS)).date(),
    )


def _add_random_offset(rng: Random, timestamp: datetime) -> datetime:
    return (
        timestamp
        + rng.choice(TIME_OFFSETS)
        + rng.choice(TIME_OFFSETS)
        + rng.choice(JITTER_OFFSETS)
    )


def _generate_ticket(rng: Random, number: int) -> dict:
    created_at = (
        at("2023-12-25")
        if number == 0
        else _add_random_offset(rng, rng.choice(BASE_TIMESTAMPS))
    )
    type_columns = ["type_ticket", "type_incident", "type_service_request"]
    return {
        "ticket_id": guid(number * 37 % 151, 0x1),
        "object_id": guid(number, 0x2),
        "created_at": created_at,
        "closed_at": (
            at("2100-12-31")
            if number % 70 == 1
            else rng.choice([None, *[_add_random_offset(rng, created_at)] * 5])
        ),
        "recipient_role_id": rng.choice([*ROLES, None]),
        "sla_id": rng.choice([*SLAS, SLAS[0], SLAS[0], None]),
        "priority": rng.choice([1, 2, 3, 3, 4, None]),
        **dict.fromkeys(
            rng.sample(type_columns, rng.choice([1, 1, 1, 2, 0 if number else 1])),
            "marked",
        ),
    }


def _generate_journal(rng: Random, tickets: list[dict]) -> list[dict]:
    entries = []
    for entry_id in rng.sample(range(10_000), 2_000):
        ticket = tickets[0] if rng.random() < 1 / 3 else rng.choice(tickets[6:])
        created_at = _add_random_offset(
            rng,
            (
                rng.choice(BASE_TIMESTAMPS)
                if ticket is tickets[0]
                else ticket["created_at"]
            ),
        )
        action = rng.choice(ACTIONS)
        role = rng.choice(ROLES)
        user = rng.choice(USERS)
        other_ticket_id = rng.choice(tickets)["ticket_id"]
        ids_by_action = {
            2: [user],
            30: [role, user],
            74: [ROLES[0], role],
            9: [other_ticket_id],
            33: [ticket["ticket_id"]],
        }
        entries.append(
            {
                "entry_id": entry_id,
                "object_id": ticket["object_id"],
                "created_at": created_at,
                "creator_id": rng.choice(
                    [USERS[0], USERS[0], USERS[0], user, user, None]
                ),
                "action_code": action,
                "payload": _generate_payload(rng, ids_by_action.get(action, [role])),
                "exported_at": _add_random_offset(rng, created_at)
                + timedelta(days=rng.choice([0] * 9 + [200])),
            }
        )
    return entries + rng.choices(entries, k=100)


def _generate_payload(rng: Random, fragment_ids: list[str]) -> str | None:
    valid_xml = payload(
        *(rng.choice([text, text.upper(), f" {text}\n"]) for text in fragment_ids)
    )
    edge_cases = [
        None,
        "",
        "plain text",
        valid_xml[:-4],
        valid_xml + "<more/>",
        valid_xml.replace("parameters", "settings"),
        valid_xml.replace("fragmentId", "FRAGMENTID"),
        valid_xml.replace(
            "<FragmentIds>",
            f"<!-- <fragmentId>{ROLES[0]}</fragmentId> --><FragmentIds a='1'>",
        ),
        payload("unknown", *fragment_ids),
        payload(*fragment_ids[:-1]),
    ]
    return valid_xml if rng.random() < 0.85 else rng.choice(edge_cases)


def _generate_service_levels(rng: Random) -> dict[str, list]:
    minutes = [0, 0, 60, 240, 360, 480, 481, 720, 1_020, 1_320, 1_440, 1_440, None]
    shifts = [
        (
            f"object of {rng.choice(PROFILES[1:])}",
            rng.randint(1, 7),
            *rng.choices(minutes, k=2),
        )
        for _ in range(70)
    ]
    levels = [
        (f"object of {sla}", priority, rng.choice([*PROFILES, None]))
        for sla in SLAS
        for priority in (1, 2, 3, 4, None)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    return {
        "slas": [(sla, f"object of {sla}") for sla in SLAS[:-1]],
        "sla_levels": levels + levels[:2],
        "time_profiles": [
            (profile, f"object of {profile}", number % 6)
            for number, profile in enumerate(PROFILES)
        ],
        "time_zones": [(number, *names) for number, names in enumerate(ZONES.items())],
        "shifts": shifts + shifts[:3],
    }


def _generate_run(rng: Random, run_id: int) -> dict:
    start, end = rng.choice(
        [("2021-10-01", "2024-07-01"), ("2024-01-01", "2024-10-01")]
    )
    return {
        "run_id": run_id,
        "data_query_id": guid(run_id % 2, 0x7),
        "range_start": at(start),
        "range_end": at(end),
        "refreshed_at": at("2024-09-01") + timedelta(days=rng.randint(-4, 4)),
    }


def _generate_pages(rng: Random, run: dict, tickets: list[dict]) -> list[dict]:
    bad_bodies = [
        None,
        "",
        " \n",
        "[]",
        "<html/>",
        '{"Code": 401}',
        "null",
        '[{"Id": "a"',
        "[{}] x",
        "[{'Id': 1}]",
    ]
    is_long_run = run["run_id"] == 0
    pages = []
    for page_no in range(30 if is_long_run else rng.randint(0, 4)):
        body = json.dumps(
            [_generate_element(rng, tickets) for _ in range(rng.randint(1, 12))],
            indent=page_no % 2 or None,
        )
        if not is_long_run and rng.random() < 0.25:
            body = rng.choice(bad_bodies)
        page = {
            "run_id": run["run_id"],
            "page_no": page_no,
            "landed_at": _add_random_offset(rng, run["refreshed_at"]),
            "body": body,
        }
        pages += [page] * rng.choice([1] * 8 + [2, 1 if is_long_run else 0])
    return pages


def _generate_element(rng: Random, tickets: list[dict]) -> object:
    if rng.random() < 0.05:
        return rng.choice([None, 0, "withheld", '{"Id": "a string"}', [], {}, True])
    ticket = rng.choice([tickets[0], rng.choice(tickets), rng.choice(tickets)])

    def fuzz_timestamp(timestamp: datetime | None) -> object:
        if timestamp is None or rng.random() < 0.1:
            return rng.choice(
                [None, None, "", "2024-02-30T10:00:00Z", "2024-01-08", 2024]
            )
        text = timestamp.isoformat(timespec="microseconds")
        return rng.choice(
            [text, f"{text}9Z", f"{(timestamp + timedelta(hours=2)).isoformat()}+02:00"]
        )

    def sample_case_variant(values: list[str]) -> str | None:
        value = rng.choice(values)
        return rng.choice([value] * 6 + [value.upper()] * 3 + [None])

    flag_values = [True, True, False, "TRUE", "false", "yes", 1, None]
    record = {
        "Id": sample_case_variant([ticket["ticket_id"]]),
        "ID": "differs only in case",
        "Sys-ObjectId": ticket["object_id"],
        "TicketNumber": rng.choice([17, "T-é\n17", {"b": [1, None], "a": "x y"}]),
        "CreatedDate": fuzz_timestamp(ticket["created_at"]),
        "ClosedDate": fuzz_timestamp(ticket["closed_at"]),
        "LastChangeDate": fuzz_timestamp(rng.choice(BASE_TIMESTAMPS)),
        "SolutionPoint": fuzz_timestamp(_add_random_offset(rng, ticket["created_at"])),
        "SolutionTimeEscalated": rng.choice(flag_values),
        "ReactionTimeEscalated": rng.choice(flag_values),
        "State_Value": rng.choice([204, 204, "204", 202, "closed", 2**63, None]),
        "SLA_Value": sample_case_variant(SLAS),
        "RecipientRole_Value": sample_case_variant(ROLES[:2]),
        "Recipient_Value": sample_case_variant(USERS[:1]),
        "Initiator_Value": sample_case_variant(USERS[:2]),
        "Category_Value": sample_case_variant(PROFILES[:2]),
        "Ud_SolutionTimeEscalatedInRole_Value": sample_case_variant(ROLES),
        "InitiatorCompany": sample_case_variant(["Ärger & Co", " ärger & co ", " "]),
        "Site.Room `1`": [1, 2],
        "position": "a field named like a column",
    }
    return dict(rng.sample(list(record.items()), rng.choice([2, 19, 20, 20, 20, 20])))
