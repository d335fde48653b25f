"""Small edge-case versions of the nine tables, with ties, boundary values, nulls and user skew.

All values, including the malformed URLs and messages, are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    MONDAY_MS,
    make_arrow_table,
    make_record,
)
from trailmart import schemas

USERS = [f"user-{i:02x}" for i in range(30)]
HOSTS = [f"{letter}site.example" for letter in "abcdefghijklmnopqrstuvwx"]
EDGE_CASE_URLS = [
    None,
    "",
    "-",
    "about:blank",
    '"http://asite.example/',
    "http://WWW.Asite.example/",
    "http://www.www.bsite.example/",
    "http://under_score.example/",
    "http://пример.example/a b",
    "http://guest@csite.example:8080/",
    "http://[2001:db8::7]/",
    "http://dsite.example/100%",
    "//esite.example/relative",
]
CATEGORIES = [
    "Car parts",
    "CAR-PARTS",
    "Skin-care",
    "Удочки",
    "Misc. & gifts ",
    "",
    None,
]
ITEMS = [
    "Desk lamp",
    "desk-LAMP",
    "Cable 2.5 m",
    "Mug `retro`",
    'Screen 27" wide',
    "Kid's tent, (blue)",
    "50% ${wool}",
    "Crème brûlée",
    "uid",
    "",
    None,
]
PRICES = ["10", "10", "0.1", " 7.25 ", "-3", "0", "12,5", "n/a", "", None]
MALFORMED_MESSAGES = [
    None,
    "",
    "  ",
    "null",
    "ping",
    "{}",
    "[]",
    '{"uid":"user-01"',
    '{"uid":"a"} x',
]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    choice = random.Random(seed).choice

    def random_uid():
        return choice(
            ["crawler", choice(USERS), choice([*USERS, "USER-01", "-", "", None, None])]
        )

    def random_url():
        host = choice(HOSTS[: choice([3, 8, 24])])
        plain_url = f"https://www.{host}/p"
        encoded_url = f"http%3A%2F%2F{host}%2F"
        return choice(
            [
                plain_url,
                plain_url,
                f"http://{host}",
                encoded_url,
                choice(EDGE_CASE_URLS),
            ]
        )

    def random_timestamp(days=(-3, 0, 6, 7, 13, 14, 20, 21)):
        jitter_ms = choice([0, 0, 1, -1, MINUTE_MS, MINUTE_MS - 1])
        return (
            MONDAY_MS
            + choice(days) * DAY_MS
            + choice(range(4)) * 30 * MINUTE_MS
            + jitter_ms
        )

    def random_event(event_types, ts_ms):
        ts_ms = choice([ts_ms] * 20 + [None, ts_ms // 1000])
        return (
            random_uid(),
            choice(event_types),
            choice(CATEGORIES),
            choice(ITEMS),
            choice(PRICES),
            ts_ms,
        )

    def random_log_time():
        ts_ms = random_timestamp()
        return choice(
            [f"{ts_ms / 1000:.3f}"] * 12
            + [str(ts_ms // 1000), "5.5", "1.", "1.2345", "-", None]
        )

    def random_visits():
        n_visits = choice([1, 12])
        visits = [
            choice(
                [(random_timestamp(), random_url())] * 9 + [None, (None, random_url())]
            )
            for _ in range(n_visits)
        ]
        return choice([visits] * 8 + [None, []])

    def random_archive_row():
        *fields, ts_ms = random_event(["view", "buy"], random_timestamp())
        day = ts_ms and int(
            datetime.fromtimestamp(ts_ms // 1000, UTC).strftime("%Y%m%d")
        )
        return *fields, ts_ms, choice([day] * 15 + [None])

    def random_message(offset):
        arrival_ms = MONDAY_MS + 21 * DAY_MS + offset // 40 * HOUR_MS * 3
        ts_ms = choice(
            [
                arrival_ms
                - choice(
                    [0, 1, MINUTE_MS, HOUR_MS, 2 * HOUR_MS, -HOUR_MS, -HOUR_MS - 1]
                ),
                random_timestamp([21]),
            ]
        )
        field_names = (
            "uid",
            "event_type",
            "category",
            "item_id",
            "item_price",
            "timestamp",
        )
        fields = dict(zip(field_names, random_event(all_event_types, ts_ms)))
        fields |= choice(
            [{}] * 9
            + [{"item_price": 10}, {"timestamp": str(ts_ms)}, {"x": {"uid": "z"}}]
        )
        payload = json.dumps(
            fields, ensure_ascii=choice([True, False]), sort_keys=choice([True, False])
        )
        duplicate_payload = choice(previous_payloads or [payload])
        previous_payloads.append(payload)
        payload = choice(
            [payload] * 8 + [duplicate_payload, choice(MALFORMED_MESSAGES)]
        )
        return make_record(offset, payload, offset % 3, arrival_ms)

    all_event_types = ["view", "view", "view", "buy", "buy", "BUY", "buy ", None]
    previous_payloads = []
    similar_user_logs = [
        (f"twin-{name}", random_log_time(), f"http://twin{i}.example/")
        for name, start in {"a": 0, "b": 0, "c": 2, "d": 4, "e": 7}.items()
        for i in range(start, start + 10)
    ]
    logs = (
        [(random_uid(), random_log_time(), random_url()) for _ in range(900)]
        + similar_user_logs
        + [(None, None, None)]
    )
    histories = [(random_uid(), random_visits()) for _ in range(120)]
    archive = [random_archive_row() for _ in range(700)]
    ages = [-1, 17, 24, 25, 34, 35, 44, 45, 54, 55, None]
    return {
        "web_logs": logs + logs[:50],
        "web_histories": histories + histories[:5],
        "audience_lists": [
            ("autousers", [*USERS[:6], USERS[0], None, "stranger"]),
            ("autousers", USERS[4:9]),
            ("gamers", ["crawler", "", *USERS[7:12]]),
            ("hermits", ["nobody"]),
            ("empty", []),
            ("empty", None),
        ],
        "client_profiles": [
            (uid, choice(["M", "M", "F", "F", "m", "", None]), ages[i % len(ages)])
            for i, uid in enumerate([*USERS[3:], "crawler", "absent", ""])
        ],
        "domain_cats": [
            (choice([*HOSTS[:12], "", "WWW.msite.example ", None]), choice(CATEGORIES))
            for _ in range(40)
        ]
        + list(zip(HOSTS[14:20], CATEGORIES)),
        "shop_visits": [
            (f"doc-{i}", *random_event(all_event_types, random_timestamp()))
            for i in range(60)
        ],
        "shop_archive": archive + archive[:30],
        "shop_topic": [random_message(offset) for offset in range(600)],
        "film_ratings": [
            (
                choice([1, 2, 3, None]),
                choice([9, 9, *range(40), None]),
                choice([*range(7), None]),
                ts,
            )
            for ts in [1_720_000_000, 1_730_419_200, None] * 60
        ]
        + [(None, None, None, None)],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet; those missing from ``tables`` are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
