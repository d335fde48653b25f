"""Fuzz tests that compare message and URL parsing with Python's standard library parsers.

All test data, valid or malformed, is synthetic.
"""

import json
import random
import re
from collections import Counter
from urllib.parse import unquote_plus

from pyspark.sql.functions import col

from tests.support import assert_rows, make_df, collect_sorted_rows, topic
from trailmart.functions.urls import decoded_domain, decoded_host
from trailmart.operators.discovery import discover_schema, fields_of
from trailmart.operators.events import parse_records
from trailmart.schemas import EVENT_FIELDS

VALID_EPOCH_MS_RANGE = range(-62_135_596_800_000, 253_402_300_800_000)

JSON_STRINGS = [
    '"buy"',
    '""',
    '"a}"',
    '"\\u0062uy"',
    '"ж\\n"',
    '"\\"uid\\": 1.50"',
    '": 2.0"',
    '"\\\\"',
]
JSON_NUMBERS = [
    "0",
    "-7",
    "-0",
    "12.50",
    "1e3",
    "1.0E-2",
    "1735000000000",
    "9" * 16,
    "9" * 25,
]
JSON_OTHER_VALUES = ["true", "[1, 2.50]", '{"uid": 1.50, "timestamp": "x"}', "{}"]


class JsonInteger(str):
    """The text of a JSON integer."""


def maybe_corrupt(rng: random.Random, text: str, insertions: list[str]) -> str:
    """Randomly keep the text, truncate it, delete one character or insert a string."""
    position = rng.randrange(len(text) + 1)
    inserted = text[:position] + rng.choice(insertions) + text[position:]
    return rng.choice(
        [
            text,
            text,
            text[:position],
            text[:position] + text[position + 1 :],
            inserted,
            inserted,
        ]
    )


def random_message(rng: random.Random) -> str:
    def random_field(name):
        other_values = (
            JSON_OTHER_VALUES if name in ("timestamp", "extra", "rejected") else []
        )
        value = rng.choice([*JSON_STRINGS, *JSON_NUMBERS, "null", *other_values])
        return f'"{name}"' + rng.choice([":", " : "]) + value

    names = rng.choices([*EVENT_FIELDS, "UID", "extra", "rejected"], k=rng.randrange(5))
    return maybe_corrupt(
        rng, "{" + ",".join(map(random_field, names)) + "}", list('{}[]",:\\ \t\n.e0')
    )


def parse_event_in_python(text: str) -> tuple:
    try:
        event = json.loads(text, parse_int=JsonInteger, parse_float=str)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return False, *[None] * len(EVENT_FIELDS)
    *text_fields, ms = map(event.get, EVENT_FIELDS)
    return (
        True,
        *text_fields,
        (
            int(ms)
            if isinstance(ms, JsonInteger) and int(ms) in VALID_EPOCH_MS_RANGE
            else None
        ),
    )


def random_url(rng: random.Random) -> str:
    parts = [
        ["", "", " ", "url:", "URL:"],
        ["http://", "HTTPS://", "ftp%3A%2F%2F", "file://", "news://"],
        ["", "", "me@", "me:pw%40"],
        ["", "www.", "WWW.", "www.www."],
        ["a.example", "[::1]", "[a]", "пример_1", "%D0%B6", "%E2%82", ""],
        ["", ":", ":80"],
        ["", "/a@b", "?q=%25", "#:"],
    ]
    return maybe_corrupt(
        rng, "".join(map(rng.choice, parts)), [*"%+@:/[] .", "%0A", "%FF", "%25"]
    )


def parse_host_in_python(url: str) -> str:
    url_match = re.match(
        r"(?ai)\s*(?:url:)?(?:https?|ftp|file)://([^/?#]*)", unquote_plus(url)
    )
    if (
        re.search("%(?![0-9a-fA-F]{2})", url)
        or not url_match
        or url_match[1].count("@") > 1
    ):
        return ""
    host = re.sub(r":[0-9]*\Z", "", url_match[1].rpartition("@")[2])
    return host if ":" not in host or re.fullmatch(r"\[[^]]*\]", host) else ""


def test_message_parsing_matches_python(spark):
    rng = random.Random(0)
    events = parse_records(topic(spark, {random_message(rng) for _ in range(20_000)}))
    parsed_rows = collect_sorted_rows(
        events.select("value", "is_object", *EVENT_FIELDS)
    )
    assert [
        row for row in parsed_rows if row[1:] != parse_event_in_python(row[0])
    ] == []


def test_event_type_prefilter_keeps_all_matching_events(spark):
    rng = random.Random(1)
    records = topic(spark, {random_message(rng) for _ in range(20_000)})
    buy_events = collect_sorted_rows(
        parse_records(records).filter("event_type = 'buy'")
    )
    assert (
        buy_events and collect_sorted_rows(parse_records(records, "buy")) == buy_events
    )


def test_host_extraction_matches_python(spark):
    rng, url = random.Random(2), col("url")
    urls = make_df(spark, "url string", {(random_url(rng),) for _ in range(20_000)})
    parsed_rows = collect_sorted_rows(
        urls.select(url, decoded_host(url), decoded_domain(url))
    )
    assert [row for row in parsed_rows if row[1] != parse_host_in_python(row[0])] == []
    assert [row for row in parsed_rows if row[2] != row[1].removeprefix("www.")] == []


def test_discovered_schema_matches_raw_message_fields(spark):
    rng = random.Random(3)
    values = [random_message(rng) for _ in range(20_000)]
    counts = Counter(field for value in values for field in fields_of(value))
    n_objects = counts.pop((None, "object"))
    discovered = discover_schema(topic(spark, values)).select(
        "path", "json_type", "n_records", "share"
    )
    assert_rows(discovered, [(*field, n, n / n_objects) for field, n in counts.items()])
