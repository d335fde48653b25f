"""Edge-case tables extended with synthetic users whose behavior a model should be able to learn.

Users belong to eight segments, each with its own gender, age, active hours, sites and items.
"""

import random
from datetime import date

from tests import awkward_tables
from tests.support import DAY_MS, HOUR_MS
from trailmart.functions.times import to_day_key, midnight_ms

FIRST_DAY = date(2024, 11, 25)
TRIBES, DAYS = 8, 28


def build() -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(11)
    tables = awkward_tables.build_tables()
    for segment in range(TRIBES):
        sites = [f"{letter}.tribe{segment}.example" for letter in "abcdwxyz"]
        tables["domain_cats"] += [(site, f"Topic {segment}") for site in sites]
        uids = [f"tribe{segment}-{user_index:02x}" for user_index in range(48)]
        tables["audience_lists"].append(
            ("autousers" if segment < 2 else "walkers", uids)
        )
        for uid in uids:
            tables["client_profiles"].append((uid, "MF"[segment % 2], 20 + 6 * segment))
            visits = _visits(rng, sites, first_hour=3 * segment)
            tables["web_histories"].append((uid, visits))
            tables["web_logs"] += [(uid, str(ms // 1000), url) for ms, url in visits]
            tables["shop_archive"] += _generate_shop_events(rng, uid, segment)
    tables["film_ratings"] += _generate_ratings(rng)
    return tables


def _to_epoch_ms(day: int, hour: int) -> int:
    return midnight_ms(FIRST_DAY) + day * DAY_MS + hour * HOUR_MS


def _visits(rng: random.Random, sites: list[str], first_hour: int) -> list[tuple]:
    return [
        (
            _to_epoch_ms(rng.randrange(DAYS), first_hour + rng.randrange(3)),
            f"http://{site}/",
        )
        for site in rng.choices(sites, k=8)
    ]


def _generate_shop_events(rng: random.Random, uid: str, segment: int) -> list[tuple]:
    """Generate evening shop events for a user, who has a 50% chance of being a frequent shopper."""
    events = []
    for day in rng.choices(range(DAYS), k=rng.choice([3, 16])):
        event_type = rng.choice(["view", "buy"])
        item = f"Item {segment}-{rng.randrange(12)}"
        ms = _to_epoch_ms(day, rng.randrange(18, 22))
        events.append(
            (uid, event_type, "Things", item, "1", ms, to_day_key(FIRST_DAY, day))
        )
    return events


def _generate_ratings(rng: random.Random) -> list[tuple]:
    """Generate ratings from additive film and user biases."""
    return [
        (
            user,
            film,
            1 + film % 3 + user % 3,
            rng.randrange(1_705_000_000, 1_735_000_000),
        )
        for user in range(100, 160)
        for film in rng.sample(range(100, 160), 20)
    ]
