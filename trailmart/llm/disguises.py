"""Generate surrogate values that preserve the original's kind, gender, script and format."""

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from trailmart.llm.entities import (
    KEY_PREFIX,
    WEB_TOKEN_PREFIX,
    iban_remainder,
    luhn_remainder,
)
from trailmart.llm.people import GIVEN_NAMES, inflect_name, detect_script

# Number of collisions allowed before each widening of a format's value space.
ATTEMPTS_PER_WIDTH = 8

_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_ALPHABETS = (digits, ascii_lowercase, ascii_uppercase, _CYRILLIC, _CYRILLIC.upper())

# Components of synthetic names by script: consonants, vowels and suffixes for each kind of name.
_NAME_PARTS = {
    "latin": {
        "consonants": "bdfgklmnprstv",
        "vowels": "aeiou",
        "female_name": ("na", "ra", "lia", "tte"),
        "male_name": ("no", "rt", "mund", "lius"),
        "neutral_name": ("n", "l", "ry"),
        "family_name": ("son", "ler", "rez", "nier", "mann", "ton"),
    },
    "cyrillic": {
        "consonants": "бвгдзклмнпрст",
        "vowels": "аеиоу",
        "female_name": ("на", "лия", "слава"),
        "male_name": ("мир", "дий", "слав"),
        "neutral_name": ("ша", "ня"),
        "family_name": ("ров", "лев", "нин", "вский", "нский", "цкий", "нко", "вич"),
    },
}


def draw_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate the surrogate for this attempt. It can't be traced to the value without the key."""
    rng = _KeyedRandom(key, f"{kind} {attempt} {value}")
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            # Seed by domain only, so addresses that share a domain also share its surrogate.
            host = _KeyedRandom(key, f"domain {domain}").scramble(host)
            return f"{rng.scramble(local_part + 'a' * extra_width)}@{host}.{tld}"
        case "secret":
            prefix = re.match(f"(?:{KEY_PREFIX}|{WEB_TOKEN_PREFIX})?", value)[0]
            return prefix + rng.scramble(value.removeprefix(prefix) + "0" * extra_width)
        case "phone":
            first_digit = "0" if value[0] == "0" else rng.choose("23456789")
            return first_digit + rng.scramble(value[1:] + "0" * extra_width)
        case "ssn":
            return rng.choose(digits if extra_width else "12345678") + rng.scramble(
                value[1:]
            )
        case "card":
            body = value[0] + rng.scramble(value[1:-1])
            return body + str(-luhn_remainder(body + "0") % 10)
        case "iban":
            country = value[:2]
            account = rng.scramble(value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
            octet_ranges = (
                range(256) if extra_width else ranges_by_length[len(part)]
                for part in value.split(".")
            )
            return ".".join(str(rng.choose(octets)) for octets in octet_ranges)
        case "ipv6":
            return str(ipaddress.IPv6Address(rng.scramble(value)))
    return _name(rng, kind, value, attempt)


def format_surrogate(kind: str, mention_text: str, value: str, surrogate: str) -> str:
    """Format the surrogate to match the original mention's separators, inflection and case."""
    if kind in ("phone", "ssn", "card", "iban"):
        # The value is the mention's trailing alphanumerics, so a leading country code is preserved.
        positions = [i for i, c in enumerate(mention_text) if c.isalnum()][
            -len(value) :
        ]
        replacements = dict(zip(positions, surrogate))
        return (
            "".join(replacements.get(i, c) for i, c in enumerate(mention_text))
            + surrogate[len(value) :]
        )
    if kind.endswith("_name"):
        form_idx = inflect_name(kind, value).index(mention_text.lower())
        surrogate = inflect_name(kind, surrogate)[form_idx].title()
    return (
        surrogate.upper() if kind != "secret" and mention_text.isupper() else surrogate
    )


class _KeyedRandom:
    """Deterministic random generator seeded by a key and a context string."""

    def __init__(self, key: bytes, context: str):
        self._seed = hmac.digest(key, context.encode(), "sha256")
        self._throws = 0

    def choose(self, options: Sequence):
        self._throws += 1
        counter_hash = hashlib.blake2b(
            self._throws.to_bytes(8), key=self._seed, digest_size=8
        )
        return options[int.from_bytes(counter_hash.digest()) % len(options)]

    def scramble(self, text: str) -> str:
        """Replace digits with random digits and letters with ones of the same case and script."""
        hex_match = re.fullmatch(r"[0-9A-Fa-f:]{4,}|[0-9a-f]*::[0-9a-f]*", text)
        alphabets = (digits, "abcdef", "ABCDEF") if hex_match else _ALPHABETS

        def substitute(character: str) -> str:
            if not character.isalnum():
                return character
            matching_alphabets = (
                alphabet for alphabet in alphabets if character in alphabet
            )
            return self.choose(
                next(matching_alphabets, None) or _get_similar_characters(character)
            )

        return "".join(map(substitute, text))


def _get_similar_characters(character: str) -> list[str]:
    """Return characters of the same class and 128-code-point block (a proxy for the script)."""
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    predicates = (str.isalnum, str.isalpha, str.isupper)
    return [
        c
        for c in block
        if all(predicate(c) == predicate(character) for predicate in predicates)
    ]


def _name(rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    """Pick a real given name on early attempts, or fall back to generating a synthetic name."""
    script = detect_script(value)
    gender = kind.removesuffix("_name")
    if gender in GIVEN_NAMES and attempt < ATTEMPTS_PER_WIDTH // 2:
        return rng.choose(
            [name for name in GIVEN_NAMES[gender] if detect_script(name) == script]
        )
    parts = _NAME_PARTS[script]
    n_syllables = 2 + attempt // (ATTEMPTS_PER_WIDTH // 2)
    # The suffix must inflect like the original name to preserve gender and grammatical case.
    n_forms = len(inflect_name(kind, value))
    suffixes = [
        suffix for suffix in parts[kind] if len(inflect_name(kind, suffix)) == n_forms
    ]

    def generate_name() -> str:
        letter_pools = [parts["consonants"], parts["vowels"]] * n_syllables
        return "".join(map(rng.choose, [*letter_pools, suffixes]))

    return "-".join(generate_name() for _ in value.split("-"))
