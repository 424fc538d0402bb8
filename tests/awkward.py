"""Small synthetic feeds that cover the edge cases of each format.

They include nulls throughout, a hot key with at least a third of the rows, duplicates, ties, late events,
gaps at and around every time threshold, and events at the minimum and maximum event times.
"""

from __future__ import annotations

import random
import time
from collections.abc import Sequence

from tidewatch.functions.times import DAY, MAX_EPOCH_SECONDS

# Shortly before midnight UTC on the day before DST starts in the test session's time zone.
START_EPOCH_SECONDS = 1_741_476_000

EVENT_GAPS_SECONDS = (
    [0] * 30
    + [1] * 30
    + [2] * 12
    + [3, 4, 5, 58, 59, 60, 61, 299, 600, 899, 900, 901, 1799, 1800, 1801, 3600]
)
USERS = [7] * 6 + [0, -3, 10, 11, 12, 2**63 - 1, None]
ITEMS = [5_000_000_001] * 5 + [1, 2, 3, 4, -5, -(2**63), None]
IP_ADDRESSES = ["10.0.0.1"] * 8 + [
    "10.0.0.2",
    "10.0.0.3",
    "2001:db8::1",
    "",
    "unknown",
    None,
]
URLS = ["/"] * 9 + [
    "/a",
    "/a?x=1?y",
    "/A",
    "/b/",
    "",
    "?q",
    "/app.JS?v=1",
    "/a.jſ",
    "/～",
    "/😀",
    "/%d,'\"",
    None,
]

# Deliberately malformed lines and valid edge cases.
SHOP_LINES = [
    None,
    "",
    ",,,,",
    "user,item,category,behavior,time",
    "1,2,3,pv",
    "1,2,3,pv,",
    "1\t2\t3\tpv\t1741476000",
    " 1,2,3,pv,1741476000",
    "1,2 ,3,pv,1741476000",
    "1,２,3,pv,1741476000",
    "1,2,2147483648,pv,1741476000",
    "9223372036854775808,2,3,pv,1741476000",
    "1,2,3,pv,-1",
    "1,2,3,pv,1741476000.0",
    "1,2,3,pv,1741476000\u0085",
    "1,2,3,pv,4102444800",
    "1,2,3,pv,4102444799",
    "1,2,3,pv,-0",
    "+1,002,-3,pv,1741476000,",
    '1,2,-3,pv,01741476000,app,"x"',
    "1,2,3,,1741476000",
]
LOG_LINES = [
    "",
    "   ",
    "#ip ident user time zone method url",
    "10.0.0.1 - - 08/03/2025:23:20:00 +0000 GET",
    "10.0.0.1 - - 08/03/2025:23:20:00 +0000 GET  ",
    "10.0.0.1  - - 08/03/2025:23:20:00 +0000 GET /",
    "10.0.0.1 - - 08/Mar/2025:23:20:00 +0000 GET /",
    "10.0.0.1 - - 29/02/2025:23:20:00 +0000 GET /",
    "10.0.0.1 - - 08/03/2025:24:00:00 +0000 GET /",
    "10.0.0.1 - - 08/03/2025:23:59:60 +0000 GET /",
    "10.0.0.1 - - 08/03/2025:23:20 +0000 GET /",
    "10.0.0.1 - - 08/03/25:23:20:00 +0000 GET /",
    "10.0.0.1 - - 31/12/1969:23:59:59 +0000 GET /",
    "10.0.0.1 - - 01/01/2100:00:00:00 +0000 GET /",
    "10.0.0.1 - - 1/1/1970:0:0:0 +0000 GET /first",
    "10.0.0.1 - - 31/12/2099:23:59:59 +0000 GET /last",
    "10.0.0.1 - u7 9/3/2025:2:30:0 +0800 get /in-the-skipped-hour ",
    "10.0.0.1 - - 29/02/2024:00:00:00 +0000 GET  HTTP/1.1",
    " - - 08/03/2025:23:20:00   /\t",
]


def generate_edge_case_feeds(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every feed in arrival order."""
    rng = random.Random(seed)
    pick = rng.choice
    behaviors = ["pv"] * 8 + ["cart", "buy"] * 3 + ["fav", "PV", "pv ", "", None]
    clicks = [
        (pick(USERS), pick(ITEMS), pick([1, 1, 2, -3, None]), pick(behaviors), ts)
        for ts in _generate_timestamps(rng, 900)
    ]
    earliest, latest = (
        [(7, 1, 1, "pv", ts), (7, 1, 1, "cart", ts)] for ts in (0, MAX_EPOCH_SECONDS)
    )
    clicks = earliest + clicks + latest
    clickstream = [
        row
        for row in _add_sequence_numbers(rng, clicks)
        for _ in range(pick([1] * 15 + [2, 5]))
    ]

    outcomes = ["fail"] * 14 + ["success"] * 4 + ["locked", "FAIL", None]
    logins = [
        (pick(USERS), pick(IP_ADDRESSES), pick(outcomes), ts)
        for ts in _generate_timestamps(rng, 900)
    ]
    logins[40:40] = [
        (100 + n % 14, "10.9.9.9", "fail", START_EPOCH_SECONDS + 20 * n)
        for n in range(30)
    ]
    logins = (
        [(7, None, "fail", 0)] * 2 + logins + [(7, "", "fail", MAX_EPOCH_SECONDS)] * 2
    )

    order_event_types = ["create"] * 5 + ["pay"] * 4 + ["modify", "cancel", "Pay", None]
    orders = [
        (pick([9] * 12 + [None, *range(24)]), pick(order_event_types), ts)
        for ts in _generate_timestamps(rng, 700)
    ]
    for order_id, payment_delay in enumerate([0, 1, 899, 900, 901], start=100):
        orders[300:300] = [
            (order_id, "create", START_EPOCH_SECONDS + 60),
            (order_id, "pay", START_EPOCH_SECONDS + 60 + payment_delay),
        ]
    orders = [(50, "create", 0), (51, "pay", 0), *orders]
    orders += [
        (52, "create", MAX_EPOCH_SECONDS - 900),
        (53, "create", MAX_EPOCH_SECONDS - 899),
        (54, "create", MAX_EPOCH_SECONDS),
    ]

    requests = [
        (pick(IP_ADDRESSES), "-", ts, pick(["GET", "post", None]), pick(URLS))
        for ts in _generate_timestamps(rng, 600)
    ]
    requests[50:50] = [
        ("10.0.0.1", "-", START_EPOCH_SECONDS + n, "GET", f"/list/{n % 9}")
        for n in range(0, 70, 2)
    ] * 2
    requests = [
        ("10.0.0.1", "-", 0, "GET", "/"),
        *requests,
        ("10.0.0.1", "-", MAX_EPOCH_SECONDS, "GET", "/"),
    ]

    # The new shop messages overlap the time range of the stored events and extend beyond it.
    messages = [
        f"{u},{i},{c},{b},{ts + DAY // 4}"
        for u, i, c, b, ts in clicks[:500]
        if ts is not None
    ]
    messages = messages + SHOP_LINES[:16] + messages[:20] + SHOP_LINES[16:]
    request_lines = [
        f"{ip} - - {_format_log_time(ts)} +0000 GET {url}"
        for ip, _, ts, _, url in requests[:250]
        if ts is not None
    ]
    files = [
        ("a.log", request_lines[:100]),
        ("A.log", LOG_LINES[:14]),
        ("b.log", request_lines[100:] + LOG_LINES),
    ]
    return {
        "clickstream": clickstream,
        "logins": _add_sequence_numbers(rng, logins),
        "order_events": _add_sequence_numbers(rng, orders),
        "access_log": requests,
        "behavior_lines": _add_sequence_numbers(rng, [(line,) for line in messages]),
        "access_log_lines": [
            (name, line_number, line)
            for name, lines in files
            for line_number, line in enumerate(lines, 1)
        ],
        "account_reviews": [(7, 1), (10, 1), (11, 0), (12, None), (-3, 0), (999, 0)],
    }


def _generate_timestamps(rng: random.Random, count: int) -> list[int | None]:
    now, timestamps = START_EPOCH_SECONDS, []
    for _ in range(count):
        now += rng.choice(EVENT_GAPS_SECONDS)
        lateness = rng.choice([0] * 40 + [1, 1, 2, 2, 3, 60, 900, 3000, None])
        timestamps.append(None if lateness is None else now - lateness)
    return timestamps


def _add_sequence_numbers(rng: random.Random, rows: Sequence[tuple]) -> list[tuple]:
    return [
        (10 * index + rng.randrange(10) - 50, *row) for index, row in enumerate(rows)
    ]


def _format_log_time(epoch_seconds: int) -> str:
    return time.strftime("%d/%m/%Y:%H:%M:%S", time.gmtime(epoch_seconds))
