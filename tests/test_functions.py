from datetime import UTC, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from tests.support import DAY_MS, make_df, topic
from trailmart.functions import times
from trailmart.functions.names import normalize_name
from trailmart.functions.shop import price
from trailmart.functions.urls import decoded_domain, decoded_host, strict_domain
from trailmart.operators.events import parse_records
from trailmart.schemas import EVENT_FIELDS

FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def evaluate(spark, function, inputs, schema="x string"):
    df = make_df(spark, schema, [(value,) for value in inputs])
    results = df.select(function(df[0])).toArrow().column(0).to_pylist()
    return dict(zip(inputs, results))


def parse_messages(spark, messages):
    """Map each message to its six event fields, or to None if it is not a JSON object."""
    parsed = parse_records(topic(spark, messages)).toArrow().to_pylist()
    return {
        row["value"]: (
            {name: row[name] for name in EVENT_FIELDS} if row["is_object"] else None
        )
        for row in parsed
    }


def test_decoded_host(spark):
    hosts = {
        "http://www.Ex.com/a?b": "www.Ex.com",
        "http%3A//www.ex.com/a": "www.ex.com",
        "http://a b.com/": "a b.com",
        "http://+a.com/": " a.com",
        "http://под.рф/x": "под.рф",
        "http://%FFx.com/": "�x.com",
        "http://my_host.com/x": "my_host.com",
        "ftp://h/x": "h",
        "HTTP://X.com": "X.com",
        " url:http://sp.com/": "sp.com",
        "http://[::1]:8/x": "[::1]",
        "http://ex.com\\a": "ex.com\\a",
    }
    hosts |= dict.fromkeys(
        [
            "http://ex.com:80/x",
            "http://ex.com:/",
            "http://ex.com#f",
            "http://ex.com?q=http://z.com",
            "http://ex.com?q=a@b",
            "http://ex.com/a@b",
            "http://ex.com/find?q=%D0%B0+b",
            "https://u@ex.com/",
            "http://u:p@ex.com:8/x",
            "http://u%40ex.com%2Fx",
        ],
        "ex.com",
    )
    hosts |= dict.fromkeys(
        [
            None,
            "",
            "-",
            "not a url",
            "www.ex.com",
            "//ex.com/a",
            "http://ex.com:bad/x",
            "http://ex.com:80\n",
            "http://a@b@c.com/",
            "http://ex.com/a%zz",
            "http://ex.com/a%+1",
            "http://ex.com/a%",
            "http%253A%252F%252Fex.com",
            "http:///x",
            "htp://ex.com",
            "http:/ex.com",
            "http:ex.com",
            "file:/x",
            "mailto:a@b.c",
            "javascript:void(0)",
        ],
        "",
    )
    assert evaluate(spark, decoded_host, hosts) == hosts


def test_decoded_domain_strips_one_lowercase_www_prefix(spark):
    domains = {
        "http://www.www.ex.com": "www.ex.com",
        "http://WWW.ex.com": "WWW.ex.com",
        "http://awww.b.com": "awww.b.com",
    }
    assert evaluate(spark, decoded_domain, domains) == domains


def test_strict_domain(spark):
    domains = {
        "HTTP://WWW.Ex.com:80/a": "ex.com",
        "app://guest@awwwb.com": "awwwb.com",
        "//ex.com/путь": "ex.com",
        "http://[2001:DB8::7]/": "[2001:db8::7]",
        "http://10.1.2.3/": "10.1.2.3",
    }
    invalid = [" http://ex.com", "http://a_b.com", "http://под.рф", "http://ex.com/%"]
    invalid += ["ex.com", None]
    domains |= dict.fromkeys(invalid)
    assert evaluate(spark, strict_domain, domains) == domains


def test_log_timestamps_parse_to_exact_milliseconds(spark):
    millis = {
        "1734379368.855": 1734379368855,
        "9999999999.999": 9999999999999,
        "7.5": 7500,
        "0": 0,
    }
    millis |= dict.fromkeys(
        ["1.", ".5", "1.2345", "12345678901", "-1", " 1", "1\n", "1e3", None]
    )
    assert evaluate(spark, times.log_millis, millis) == millis


@settings(max_examples=5, deadline=None, database=None)
@given(drawn=st.lists(st.integers(FIRST_MS, LAST_MS), min_size=50))
def test_date_parts_use_utc(spark, drawn):
    def extract_parts(ms):
        extractors = [times.day_key, times.hour_of_day, times.weekday, times.hour_start]
        return array(*[extract(ms) for extract in extractors])

    def get_expected_parts(ms):
        dt = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ms)
        return [times.to_day_key(dt), dt.hour, dt.weekday(), ms // 3_600_000 * 3600]

    timestamps = [*drawn, FIRST_MS, LAST_MS, -1, 0, DAY_MS - 1, DAY_MS]
    assert evaluate(spark, extract_parts, timestamps, "x bigint") == {
        ms: get_expected_parts(ms) for ms in timestamps
    }


def test_day_key_is_null_for_out_of_range_timestamps(spark):
    days = dict.fromkeys([FIRST_MS - 1, LAST_MS + 1, -(2**63), 2**63 - 1, None])
    assert evaluate(spark, times.day_key, days, "x bigint") == days


def test_normalize_name_lowercases_without_trimming(spark):
    names = {
        "Flat-pack Sofa": "flat_pack_sofa",
        "УДОЧКИ ": "удочки_",
        "2.5 m": "2.5_m",
        None: None,
    }
    assert evaluate(spark, normalize_name, names) == names


def test_price_parses_only_decimal_numbers(spark):
    prices = {" 12.5 ": Decimal("12.5"), "-3": Decimal(-3), "0.125": Decimal("0.125")}
    prices |= dict.fromkeys(["12,5", "n/a", "NaN", "1e3", "", "9" * 40, None])
    assert evaluate(spark, lambda _: price(), prices, "item_price string") == prices


def test_parses_message_fields(spark):
    messages = {
        "{}": {},
        '{"item_price": 12.50, "uid": 7}': {"item_price": "12.50", "uid": "7"},
        '{"item_price":12345678.5}': {"item_price": "12345678.5"},
        '{"item_id": "\\"uid\\": 1.0"}': {"item_id": '"uid": 1.0'},
        '{"device": {"uid": "d"}, "UID": "u", "timestamp": -5}': {"timestamp": -5},
        '{"item_id": 1.50, "category": 1e2}': {"item_id": "1.50", "category": "1e2"},
        ' {"uid": "}"} ': {"uid": "}"},
        '{"uid": "a", "rejected": "yes", "closed": false}': {"uid": "a"},
        '{"uid": "a", "uid": "b"}': {"uid": "b"},
        '{"timestamp": "x", "timestamp": 2}': {"timestamp": 2},
        '{"timestamp": 2, "timestamp": "x"}': {},
    }
    for invalid_timestamp in ['"5"', "5.0", "true", "[5]", LAST_MS + 1, 10**30]:
        messages[f'{{"timestamp": {invalid_timestamp}, "uid": "u"}}'] = {"uid": "u"}
    parsed = parse_messages(spark, messages)
    populated_fields = {
        text: {k: v for k, v in event.items() if v} for text, event in parsed.items()
    }
    assert populated_fields == messages


def test_rejects_malformed_and_non_object_json(spark):
    # Synthetic messages, intentionally malformed for this test.
    truncated = [
        '{"uid": "a"',
        '{"uid": "a", "x": {"y": 1}',
        '{"uid": "a',
        '{"uid": "}',
        "[{}",
    ]
    trailing = [
        '{"uid": "a"} x',
        '{"uid": "a"}}',
        "{}{}",
        "{},{}",
        "{}]}",
        "null }",
        "7}",
    ]
    other = [
        None,
        "",
        "null",
        "7",
        '[{"uid": "a"}]',
        "{'uid': 'a'}",
        '{"item_price": NaN}',
    ]
    invalid = dict.fromkeys(
        [*truncated, *trailing, *other, '{"item_price": 1.}', '{"item_price": 01.5}']
    )
    assert parse_messages(spark, invalid) == invalid
