"""Edge-case data for a small shop: ties, boundary gaps, clock skew, unusual text and malformed messages.

All data is synthetic, including the deliberately corrupted payloads.
"""

import random
from datetime import timedelta

from tests.building import at, make_event, serialize_event, total, url

SITE_PAGES = [
    ("/start", 30, "home", True),
    ("/shelf/a", 9, "category", False),
    *(
        (f"/shelf/a/{name}", 2, "product", False)
        for name in ("1", "2", "3", "4", "5", "6", "é", "ｚ", "😀")
    ),
    ("/basket", 2_000_000_000, "cart", True),
    ("/pay", 2_000_000_000, "checkout", True),
    ("/pay/retired", 0, "checkout", True),
    ("/enter", 5, "login", False),
    ("/join", -3, "signup", False),
    ("/plain", 1, None, False),
]

ODD_URLS = [
    " ",
    "///",
    "?only=query",
    "HTTPS://Shop.Example/start/",
    "\thttp://shop.example/start?a=1#b\n",
    "https://ÄÖ.Example",
    "httpſ://Shop.Example/start",
    "https://shop.example/start\n/",
    "https://shop.example/start/\n?x",
    'https://shop.example/"quoted\\',
    "https://shop.example/shelf/a/é",
    "https://shop.example/" + "long" * 10_000,
]

USER_AGENTS = [
    None,
    "",
    "  ",
    "Fox/1.0 (Phone; OS 1) Engine/2",
    "Fox/1.0 (Desk Top) Engine/2",
    "/ (;",
    "no marks",
    "Two\nLines/1 (Open\nEnd",
    "(Tablet; a/b) ()",
    "ſpider/1",
]

PAGES = [url(path) for path, *_ in SITE_PAGES if path != "/pay/retired"]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"null",
    b"17",
    b'"text"',
    b"[]",
    b"{}",
    b"\x80\xc1\x00",
    b'[{"user_id": "u", "page_url": "/a", "timestamp": "2025-01-31T23:10:00"}]',
    b'{"user_id": "u", "page_url": "/a", "timestamp": "2025-01-31T23:10:00"',
    b'{"user_id": "u", "page_url": "/a", "timestamp": "2025-01-31T23:10:00", "event_id": "cut',
    b'{"USER_ID": "u", "page_url": "/a", "timestamp": "2025-01-31T23:10:00"}',
    b'{"user_id": "u", "context": {"page_url": "/a"}, "flags": [1], "ok": true, "zoom": 1.5, "": null}',
    b'{"user_id": "", "page_url": "/a", "timestamp": "2037-01-01T00:00:00"}',
    b'{"user_id": 42, "page\\u005furl": "/\\u00e9\\n", "timestamp": "2025-01-31 23:10:00.123456789Z"}',
    b'\n{\n  "user_id": " ",\n  "page_url": "/a",\n  "timestamp": "2025-02-01T04:40:00+05:30"\n}\n',
    b'{"user_id": "u", "page_url": "/a", "timestamp": 1738365000}',
    *(
        b'{"user_id": "u", "page_url": "/a", "timestamp": "%s"}' % timestamp
        for timestamp in (
            b"",
            b"2025",
            b"now",
            b"23:10:00",
            b"2025-02-30T10:00:00",
            b"2025-01-31T24:00:00",
            b"2025-01-31T23:10:60",
            b"2025-01-31T23:10:00\\n",
            b"2025-01-31T20:40:00.5-02:30",
        )
    ),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    events = [
        *_generate_browsing_events(rng),
        *_generate_edge_case_events(),
        *_generate_bot_events(),
    ]
    events += rng.sample(events, 40)
    rng.shuffle(events)
    users = sorted({user for _, user, *_ in events if user})
    messages = _messages(events, rng)
    return {
        "site_pages": SITE_PAGES,
        "click_events": events,
        "click_messages": messages,
        "page_count_log": _generate_count_log(rng),
        "partitioned_messages": _generate_deliveries(messages, rng),
        "bot_labels": [
            (user, user.startswith("bot")) for user in [*users[::2], "never seen"]
        ],
        "events": [
            (event_id,)
            for event_id in (*range(-40, 40), 7, 2_000_000_000, 2**63 - 1, -(2**63))
        ],
    }


def _generate_browsing_events(rng: random.Random):
    gap_seconds = (
        0,
        0,
        1e-6,
        3,
        10,
        10.000001,
        25,
        40,
        60,
        899.999999,
        900,
        1800,
        1800.000001,
    )
    for visitor in range(40):
        event_time = at("23:00:00") + timedelta(seconds=rng.randrange(1800))
        page = PAGES[0]
        for step in range(rng.randrange(1, 20)):
            page = rng.choice(
                [
                    page,
                    PAGES[0],
                    url("/basket"),
                    *rng.sample(PAGES, 4),
                    rng.choice(ODD_URLS),
                ]
            )
            ip_address = rng.choice(
                [None, "", "unknown", f"10.0.0.{visitor}", f"10.0.1.{visitor // 3}"]
            )
            event_id = rng.choice(
                [
                    None,
                    "",
                    f"{visitor}-{step}",
                    f"{visitor}-{step}",
                    f"{visitor}-{step // 2}",
                ]
            )
            yield make_event(
                f"visitor-{visitor}",
                page,
                event_time,
                event_id,
                ip_address,
                rng.choice(USER_AGENTS),
            )
            event_time += timedelta(seconds=rng.choice(gap_seconds))


def _generate_edge_case_events():
    home = url("/start")
    product = url("/shelf/a/1")
    cart = url("/basket")
    checkout = url("/pay")
    yield from (
        make_event(user, home, "23:10:00", "shared") for user in (None, "", " ")
    )
    yield from (make_event("u", page, "23:10:00", "shared") for page in (None, ""))
    yield make_event("u", home, None, "shared")
    yield make_event(None, None, None)
    for event_time in (
        "2000-01-01 00:00:00",
        "2024-11-03 04:00:00",
        "2024-11-03 05:00:00",
        "2037-06-01 12:00:00",
    ):
        yield make_event("wrong clock", home, event_time)
    for event_time in (
        "1969-12-31 18:30:00",
        "1969-12-31 18:31:10",
        "1969-12-31 23:59:00.5",
        "1970-01-01 00:00:00",
    ):
        yield make_event("reset clock", home, event_time)
    yield from (
        make_event("midnight", home, event_time)
        for event_time in ("23:59:59.999999", "2025-02-01 00:00:00")
    )
    yield from (
        make_event("one instant", page, "23:20:00")
        for page in (product, cart, checkout, *PAGES[8:11])
    )
    for user, checkout_time in (
        ("just in time", "23:35:00"),
        ("just too late", "23:35:00.000001"),
        ("before", "23:19:59"),
    ):
        yield from (
            make_event(user, product, "23:19:00"),
            make_event(user, cart, "23:20:00"),
            make_event(user, checkout, checkout_time),
        )
    for step in range(25):
        event_time = at("23:30:00") + timedelta(seconds=7 * step + step**2 / 10)
        yield make_event(
            "deep diver", url(f"/deep/{step}") if step else home, event_time
        )
        yield make_event("undecided", (cart, product)[step % 2], event_time)
        yield from (
            make_event(
                f"link-{step:02}", home, event_time, address=f"10.9.0.{step + offset}"
            )
            for offset in (0, 1)
        )


def _generate_bot_events():
    for step in range(200):
        yield make_event(
            "bot crawler",
            PAGES[step % 13],
            at("22:58:00") + timedelta(seconds=45 * step),
            agent="A SPIDER",
        )
    for step in range(31):
        yield make_event(
            "bot even",
            PAGES[0],
            at("23:41:00") + timedelta(seconds=2 * step),
            address="192.0.2.1",
        )
        yield make_event(
            "bot split",
            PAGES[1],
            at("23:41:45") + timedelta(seconds=step),
            address="192.0.2.2",
        )
        yield make_event(
            f"bot-{step % 12}",
            url("/enter"),
            "23:50:00",
            address="192.0.2.3",
            agent=USER_AGENTS[step % 4],
        )


def _messages(events: list[tuple], rng: random.Random) -> list[tuple]:
    log_start = at("23:00:30")
    log_end = at("2025-02-01 01:00:29")
    arrivals = [
        (log_start + timedelta(minutes=10), payload) for payload in MALFORMED_PAYLOADS
    ]
    for event in events:
        delay = timedelta(
            seconds=rng.choice((0, 0.25, 0.5, 1, 2, 120, 121, -120, -120.000001, 2700))
        )
        arrivals.append(
            (
                min(max((event[-1] or log_start) + delay, log_start), log_end),
                serialize_event(event),
            )
        )
    # No messages arrive in the fourth of the log's six 20-minute intervals. Offsets only roughly follow arrival order.
    idle_period = (at("2025-02-01 00:00:00"), at("2025-02-01 00:21:00"))
    arrivals = [
        (idle_period[1] if idle_period[0] < ts < idle_period[1] else ts, payload)
        for ts, payload in arrivals
    ]
    arrivals.sort(
        key=lambda arrival: arrival[0] + timedelta(seconds=rng.uniform(0, 300))
    )
    return [
        (index**5 - 100, ts, payload) for index, (ts, payload) in enumerate(arrivals)
    ]


def _generate_deliveries(messages: list[tuple], rng: random.Random) -> list[tuple]:
    """Assign out-of-order offsets near word and block boundaries, many duplicated with different payloads."""
    base_offsets = {0: (0, 2**16, 2**32), 1: (-(2**40), 64, 2**48), 7: (2**63 - 41,)}
    assignments = (
        (partition, rng.choice(base_offsets[partition]))
        for partition in rng.choices(list(base_offsets), k=10**4)
    )
    return [
        (3 * index, partition, base_offset + rng.randint(-40, 40), ts, payload)
        for index, ((_, ts, payload), (partition, base_offset)) in enumerate(
            zip(messages, assignments, strict=False)
        )
    ] + [(-1, 9, 5, at("23:00:00"), None)]


def _generate_count_log(rng: random.Random) -> list[tuple]:
    log = [total("2024-11-30 23:59:00", PAGES[0], count) for count in (1, 5, 5)]
    for minute in (
        *range(0, 70),
        *range(72, 100),
        *range(140, 175),
        176,
        *range(300, 320),
    ):
        window_start = at("22:45:00") + timedelta(minutes=minute)
        counts = {
            PAGES[0]: {
                20: 120,
                21: 119,
                55: 10,
                56: 0,
                57: 3,
                69: 0,
                72: 0,
                141: 900,
            }.get(minute, 40),
            url("/basket"): rng.choice((0, 12, 12, 12, 14, 14, 60)),
            **{
                page: rng.choice((1, 1, 2, 20))
                for page in rng.sample(PAGES[1:11] + PAGES[13:] + ODD_URLS, 3)
            },
        }
        for page, count in counts.items():
            if count:
                log += [
                    total(window_start, page, logged_count)
                    for logged_count in (count, *rng.choices(range(1, count + 1), k=2))
                ]
    rng.shuffle(log)
    return log
