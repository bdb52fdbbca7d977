"""Synthetic edge-case rows: boundary values, duplicates, conflicts and dangling references."""

import random

from fleetlens.functions.clock import DAY, HOUR, WEEK
from tests.fleet import NOW, FleetBuilder

MAX_UINT64 = 2**64 - 1

# Strings chosen to exercise quoting, escaping, whitespace and Unicode handling.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "  padded  ",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "line\nbreak",
    "\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "ends in return\r",
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "#not a comment",
    "\ttab",
    'zero\0"byte',
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "予備 🔧",
    "\N{FULLWIDTH TILDE}",
)

ITEM_NAMES = (
    "CPU load",
    "coPROCESSOR",
    "Available disk space",
    "Datagram drops",
    "Free RAM",
    "Memory in use",
    "Clock offset",
    "DIS\N{KELVIN SIGN} queue",
    "cpu memory",
    "Uptime",
)

VALUES = (
    -1.0,
    0.0,
    1.005,
    7.00015,
    20.0,
    30.0,
    50.0,
    70.0,
    80.0,
    80.01,
    85.0,
    95.0,
    99.5,
    140.0,
)
INVALID_VALUES = (None, float("nan"), float("inf"), float("-inf"))
LOOKBACKS = (
    0,
    600,
    HOUR,
    4 * HOUR,
    6 * HOUR,
    12 * HOUR,
    60 * HOUR,
    DAY,
    WEEK,
    30 * DAY,
)

# 02:30 UTC on the day the daylight saving transition skips that local hour in the Americas.
SKIPPED_HOUR = NOW - 17 * HOUR - 1800


def add_edge_cases(fleet: FleetBuilder) -> None:
    """Add a small edge-case fleet whose IDs do not overlap with the generated tables."""
    rng = random.Random(5)
    timestamps = [
        NOW - lookback + offset for lookback in LOOKBACKS for offset in (-1, 0, 1)
    ]
    timestamps += [NOW + 300, SKIPPED_HOUR, -1]
    hostids = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 2**62]

    fleet.host(-3, "twin")
    fleet.host(0, "twin", name='quoted "name",\nbroken')
    fleet.host(1, "twin ", ip=" ", name="")
    fleet.host(2, "Twin", status=1)
    fleet.host(3, ip="")
    fleet.host(4, ip=None, status=1)
    fleet.interface(4, "10.0.0.4", main=0)
    fleet.host(5, ip=False)
    fleet.host(6, flags=4)
    fleet.host(2**62, "core-hub-01")
    fleet.interface(2**62, "::1", dns="hub", port="{$PORT}")
    fleet.interface(7, "10.0.0.7")

    fleet.add("host_tags", *((0, "remark", text) for text in (None, *EDGE_CASE_TEXTS)))
    fleet.add("host_tags", *((1, text, "x") for text in EDGE_CASE_TEXTS))
    fleet.add(
        "host_tags",
        *((hostid, "name", "other") for hostid in hostids * 2),
        (2, "rack", None)
    )
    fleet.add("host_groups", (-1, "twice", 0), (-2, "twice", 4), (-3, "empty", 0))
    fleet.add(
        "host_links",
        *((hostid, groupid, None) for hostid in hostids for groupid in (-1, -2, -9))
    )
    for templateid in range(20, 27):
        fleet.host(templateid, status=3, ip=False)
        fleet.add("host_links", (templateid, None, 20 + (templateid + 2) % 7))
    fleet.add(
        "host_links",
        (0, None, 20),
        (0, -1, 20),
        (1, None, 0),
        (23, None, 1),
        (2, None, 2),
    )
    fleet.add("host_links", (3, None, 99), (3, None, None))

    itemids = range(100, 100 + len(hostids) * len(ITEM_NAMES))
    for itemid in itemids:
        hostid, name = (
            hostids[itemid % len(hostids)],
            ITEM_NAMES[itemid // len(hostids) - 10],
        )
        units = rng.choice(["%", "%", "%", "%", "% ", None])
        fleet.item(itemid, hostid, name, units, status=int(itemid % 23 == 0))
    for itemid in [*itemids, 999]:
        for timestamp in rng.choices(timestamps, k=40):
            fleet.floats(itemid, [rng.choice(VALUES + INVALID_VALUES)], timestamp)
        for timestamp in rng.choices(timestamps, k=6):
            fleet.unsigned(itemid, [rng.choice([None, 0, 80, 81, 90])], timestamp)
    fleet.unsigned(998, [MAX_UINT64, 2**63, 2**53 + 1])
    fleet.item(300, 0)
    fleet.floats(300, [90.0] * 40 + [80.0] + [91.5] * 11 + [5.0] + [97.25] * 800)

    triggerids = range(500, 520)
    for triggerid in triggerids:
        trigger_itemids = rng.choices([*itemids, 999], k=triggerid % 4)
        fleet.trigger(
            triggerid,
            *trigger_itemids,
            *trigger_itemids,
            status=int(triggerid == 505),
            value=triggerid % 2
        )
    for eventid in range(1, 900):
        triggerid = rng.choice([501, 501, 599, *triggerids])
        timestamp = rng.choice([rng.choice(timestamps), NOW - rng.randrange(8) * 300])
        value = rng.choice([0, 0, 1, 1, 1, 2])
        severity = rng.randrange(6)
        for _ in range(rng.choice([1, 1, 3])):
            fleet.event(eventid, triggerid, timestamp, value, severity)
        if eventid % 30 == 0:
            fleet.problem(eventid, triggerid, timestamp, 5, None)
        elif eventid % 30 == 1:
            fleet.problem(
                eventid, rng.choice(triggerids), rng.choice(timestamps), name=""
            )
