"""Small test tables with many edge cases. All values, including corrupt ones, are synthetic.

Values are drawn from small pools, so nulls, ties, duplicates and gaps of exactly one minute, five
minutes, half an hour, a day or a week are common. The data is skewed: one session and user
account for a third of the rows.
"""

import json
import random
from datetime import timedelta
from urllib.parse import quote_plus

from footfall.schema import EVENT_TYPES
from tests.builders import time_at, event, jsonl, landed, notice, record

DAY_OFFSETS = (-8404, 0, 0, 0, 0, 1, 1, 7, 8, 18, 27, 28, 35)
SECOND_OFFSETS = (
    0,
    0,
    1,
    59,
    60,
    61,
    299,
    300,
    301,
    599.999999,
    600,
    900,
    1800,
    3600,
    5401,
    86399,
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2024-02-31T10:15:00",
    "0000-00-00T00:00:00",
    "2024",
    "10:00",
)
NUMBERS = (
    *range(0, 60, 3),
    12.5,
    -4,
    "1e1",
    " 7 ",
    "+3",
    "-0",
    None,
    "",
    "NaN",
    "12,99",
    "30s",
)
POSITIONS = (
    0,
    59,
    60,
    61,
    "59.9",
    1080,
    1081,
    1920,
    1921,
    -1,
    "-0.5",
    "1e12",
    "left",
    None,
)

USERS = (*["guest"] * 20, *(f"user{n}" for n in range(36)), "", "Ünal", "guest ", None)
SESSIONS = (*["hot"] * 40, *map(str, range(76)), "", "0076", None, None)
PRODUCTS = (*["p0"] * 6, *(f"p{n}" for n in range(1, 12)), "P1", "", None)
VALUE_POOLS = {
    "page_url": (
        *["/home"] * 4,
        "/a",
        "/b",
        "/cart",
        "/home?x=1",
        "/😀",
        "/\uffee",
        "",
        None,
    ),
    "page_type": (
        "home",
        *["product"] * 2,
        "cart",
        "checkout",
        " Checkout",
        "\tcart",
        "",
        None,
    ),
    "time_on_page_seconds": (*NUMBERS, *NUMBERS, 4000),
    "referrer": ("direct", "DIRECT ", "social", " Social", "ads", "", None),
    "device_type": ("mobile", "MOBILE", "desktop", "unknown", "tablet\xa0", "", None),
    "country": ("Velmark", " velmark", "Åskeland", "unknown", "", None),
    "element_id": ("buy", "menu", "", None),
    "element_type": ("button", " Button ", None),
    "x_position": POSITIONS,
    "y_position": POSITIONS,
    "query": ("tent", " TENT", "Élan", "палатка", "two  words", "", None),
    "results_count": (0, "0.9", 3, 50, -1, "many", None),
    "product_id": PRODUCTS,
    "product_name": ("Tent", "Stove", "stove", "", None),
    "category": ("camping", " Camping", "audio", None),
    "price": (5, "5.0", 12.5, 99, 0, -3, "$5", None),
    "action": ("add", "add", " ADD", "remove", "buy", "", None),
}

INVALID_LINES = (
    '{"event_type": "search", "user_id": ',
    json.dumps(event("click")) + " trailing",
    json.dumps(event("click")) + "]",
    json.dumps(event("click")) * 2,
    json.dumps(event("search"))[:-1] + ', "query": "again"}',
    json.dumps(event("search"))[:-1] + ",}",
    "[1]",
    "null",
    "{}",
    event("page_view", time_on_page_seconds=float("nan")),
    event("page_view", time_on_page_seconds="30"),
    event("page_view", time_on_page_seconds=-1),
    event("page_view", device_type=["tablet"]),
    event("page_view", page_type="x" * 300),
    event("product_view", price=None),
    event("product_view", price=-2.5),
    event("cart_event", action=True),
    event("search", event_type=7),
    {"event_type": "click", "user_id": None},
)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files = _generate_files(rng)
    return {
        "event_log": _generate_events(rng),
        "landing_files": files,
        "arrival_notices": _generate_notices(rng, files),
        "shoppers": [
            {"user_id": user, "country": rng.choice(VALUE_POOLS["country"])}
            for user in ("guest", "", "absent", *USERS[25:50])
        ],
        "product_catalog": [
            {
                "product_id": f"p{n}",
                "product_name": rng.choice(VALUE_POOLS["product_name"]),
                "category": rng.choice(VALUE_POOLS["category"]),
                "price": rng.choice((4.25, 80.0, None)),
            }
            for n in (*range(8), 99)
        ],
        "purchases": [_generate_purchase(rng, n) for n in range(200)],
        "event_feed": [_generate_receipt(rng, n) for n in range(600)],
    }


def _random_offset_seconds(rng: random.Random) -> float:
    return rng.choice(DAY_OFFSETS) * 86400 + rng.choice(SECOND_OFFSETS)


def _format_timestamp_randomly(rng: random.Random, seconds: float) -> str:
    utc_time = time_at(seconds)
    local_time = utc_time - timedelta(hours=5, minutes=30)
    return rng.choice(
        (utc_time.isoformat(), f"{utc_time}Z", f" {local_time.isoformat()}-05:30 ")
    )


def _generate_events(rng: random.Random) -> list[dict]:
    events = [{}, {}]
    for _ in range(1500):
        event_type = rng.choice(
            (*EVENT_TYPES, "page_view", "page_view", "product_view")
        )
        seconds = _random_offset_seconds(rng)
        session_id = rng.choice(SESSIONS)
        session_user = (
            random.Random(repr(session_id)).choice(USERS)
            if session_id != "hot"
            else "guest"
        )
        row = {
            field: rng.choice(VALUE_POOLS[field])
            for field in event(event_type)
            if field in VALUE_POOLS
        }
        row |= {
            "event_type": (
                event_type
                if rng.random() < 0.96
                else rng.choice((event_type.upper(), "", None))
            ),
            "user_id": session_user if rng.random() < 0.98 else rng.choice(USERS),
            "session_id": (
                session_id if rng.random() < 0.9 else f"brief{rng.randrange(100)}"
            ),
            "timestamp": _format_timestamp_randomly(rng, seconds),
            "referrer": rng.choice(VALUE_POOLS["referrer"]),
            "product_name": rng.choice(VALUE_POOLS["product_name"]),
        }
        if rng.random() < 0.05:
            row["timestamp"] = rng.choice(INVALID_TIMESTAMPS)
        events += [row] * rng.choice((1, 1, 1, 1, 2, 3))
        if rng.random() < 0.1:
            events.append(row | {"timestamp": _format_timestamp_randomly(rng, seconds)})
    for interval in (2, 3, 60 / 19, 4):
        crawler = {"user_id": f"every {interval}", "session_id": f"crawl {interval}"}
        events += [event("search", 570 + n * interval, **crawler) for n in range(25)]
    rng.shuffle(events)
    return events


def _generate_files(rng: random.Random) -> list[dict]:
    def valid_events(count: int) -> list[dict]:
        session_ids = (1, "1", 2, None)
        return [
            event(
                rng.choice(EVENT_TYPES),
                _random_offset_seconds(rng),
                session_id=rng.choice(session_ids),
            )
            for _ in range(count)
        ]

    partition_prefix = "raw/year=2024/January/05"
    duplicate_content = jsonl(
        *valid_events(40),
        event("page_view", time_on_page_seconds=9000, timestamp="n/a"),
    )
    contents = {
        f"{partition_prefix}/page_view/a b+c 50%é.json": duplicate_content,
        "raw/year=2023/December/20/cart_event/resent.json": duplicate_content,
        "raw/year=2024/January/11/page_view/outside.json": jsonl(*valid_events(9)),
        "raw/year=2024/February/31/click/no-such-date.json": jsonl(*valid_events(3)),
        "raw/year=2024/january/05/page_view/lower-case.json": jsonl(*valid_events(3)),
        f"{partition_prefix}/page_view/too/deep.json": jsonl(*valid_events(3)),
        f"{partition_prefix}/click/windows.json": jsonl(
            "", " \xa0", *valid_events(5)
        ).replace(b"\n", b"\t\r\n"),
        "uploads/boolean.json": jsonl(
            event("page_view", time_on_page_seconds=True, country=None)
        ),
        "uploads/nested.json": jsonl(
            event("search", query={"price": 1.5}, extra=[1, {"a": None}])
        ),
        "uploads/empty.json": b"",
        "uploads/blank.json": b" \n\n",
        "uploads/latin.json": jsonl(*valid_events(2)) + b"\xe9",
        "uploads/marked.json": "\ufeff".encode() + jsonl(*valid_events(2)),
        "uploads/pretty.json": json.dumps(valid_events(1)[0], indent=2).encode(),
        "uploads/array.json": json.dumps(
            [*valid_events(2), 3, "{}", None, *valid_events(1)], indent=1
        ).encode(),
        "uploads/commas.json": b'{"query": "a"}, {"query": "b"}',
        "uploads/two-arrays.json": b' [{"query": "a"}], [{"query": "b"}]',
        "quarantine/quarantine/old.json": jsonl(*valid_events(2), "{"),
        "Quarantine/new.json": jsonl(*valid_events(2)),
    }
    for n, invalid_line in enumerate(INVALID_LINES):
        lines = (
            *valid_events(n % 3),
            "",
            invalid_line,
            *valid_events(1),
            rng.choice(INVALID_LINES),
        )
        contents[f"{partition_prefix}/cart_event/bad-{n}.json"] = jsonl(*lines)
    return [
        landed(key, content, _random_offset_seconds(rng))
        for key, content in contents.items()
    ]


def _generate_notices(rng: random.Random, files: list[dict]) -> list[dict]:
    records = [
        None,
        {},
        {"s3": {}},
        record(None),
        record("x", bucket=None),
        record("100%+%zz%E9%"),
    ]
    records += [
        record(files[0]["object_key"]),
        record("uploads/empty.json", bucket="other"),
    ]
    for file in rng.choices(files, k=70):
        size = rng.choice((file["size"], file["size"], None, 1))
        records.append(record(quote_plus(file["object_key"]), size))
    rng.shuffle(records)
    notices = [
        notice(n, *records[n : n + 3], seconds=rng.randrange(4))
        for n in range(0, len(records), 2)
    ]
    return [*notices, notice(1001), notice(1002) | {"records": None}]


def _generate_purchase(rng: random.Random, index: int) -> dict:
    return {
        "transaction_id": f"t{index}",
        "user_id": rng.choice(USERS),
        "product_id": rng.choice((*PRODUCTS, "p99", "unlisted")),
        "timestamp": (
            time_at(_random_offset_seconds(rng)) if rng.random() < 0.95 else None
        ),
        "status": rng.choice(
            ("completed", "completed", " Completed", "refunded", None)
        ),
    }


def _generate_receipt(rng: random.Random, receipt_id: int) -> dict:
    seconds = _random_offset_seconds(rng)
    delay = rng.choice(SECOND_OFFSETS) * rng.choice((1, 1, 2, -1))
    has_valid_timestamp = rng.random() < 0.9
    return {
        "receipt_id": receipt_id,
        "received_at": time_at(seconds + delay) if rng.random() < 0.98 else None,
        "session_id": rng.choice(SESSIONS),
        "timestamp": (
            _format_timestamp_randomly(rng, seconds)
            if has_valid_timestamp
            else rng.choice(INVALID_TIMESTAMPS)
        ),
    }
