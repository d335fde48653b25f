"""Detect PII and secrets in text and normalize each mention to a canonical value.

Numbers are detected by format and check digits, secrets by their prefix or preceding context, and
names as described in ``trailmart.llm.people``.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmart.llm.batches import lengths_to_offsets
from trailmart.llm.people import PERSON_PREFILTER, find_name_mentions

# Access key prefixes of widely used services.
KEY_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-)"
)

# JSON Web Token prefix: a Base64-encoded opening brace and quote.
WEB_TOKEN_PREFIX = "eyJ"

_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"

# An ASCII-armoured private key and its Base64 lines. Line breaks may be JSON-escaped.
_KEY_LABEL = "PRIVATE KEY(?: BLOCK)?-----"
_KEY_BLOCK = re.compile(
    rf"{_KEY_LABEL}(?=(?:\s|\\[rn])+[\w+/]{{32}})([\w+/=\s\\]*)-----END"
)
_KEY_LINE = re.compile(r"(?<!\\)[A-Za-z0-9][A-Za-z0-9+/]+")

_NUMBER_FORMATS = {
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ipv4": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
    "ipv6": r"[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}",
    "card": r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}"
    r"|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}|0[1-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /][0-9]{6,8}",
}

# Listed in priority order for overlapping matches. The last matched group is the mention.
_FORMATS = {
    "secret": rf"""\b({KEY_PREFIX}(?=[a-z_-]{{0,200}}[A-Z0-9])[A-Za-z0-9_-]{{16,}})"""
    rf"|(?<![\w-])({WEB_TOKEN_PREFIX}[\w-]{{8,}}\.[\w-]{{8,}}\.[\w-]{{8,}})"
    r"|\bBearer (?=\S{0,200}[0-9])([\w.~+/-]{15,}\w)"
    r"|://[^\s:/@]{1,64}:([^\s/@]{1,200})@"
    rf"""|{_SECRET_NAME}["']? ?(?:[=:] ?["']|=|[=:] ?(?=\S{{0,200}}[0-9]))([^\s"',;&]{{6,}})""",
    "email": r"(?<![\w.%+-])([\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})\b",
    "iban": rf"\b({_NUMBER_FORMATS['iban']})\b",
    "ipv4": rf"(?<!\w)(?<![0-9]\.)({_NUMBER_FORMATS['ipv4']})(?!\w|\.[0-9])",
    "ipv6": rf"(?<![\w:])({_NUMBER_FORMATS['ipv6']})(?![\w:])",
    "card": rf"(?<![\w+])(?<![0-9]\.)({_NUMBER_FORMATS['card']})\b",
    "ssn": rf"(?<![\w-])({_NUMBER_FORMATS['ssn']})(?!\w|-[0-9])",
    "phone": rf"(?<![\w+])({_NUMBER_FORMATS['phone']})\b",
}
_PATTERNS = {kind: re.compile(pattern) for kind, pattern in _FORMATS.items()}

# Every line with a mention matches its kind's prefilter. A linear-time regex engine finds these
# lines first, and the much slower full patterns run only on them. A prefilter must therefore rarely
# match ordinary prose; a single digit, for example, would not be selective enough.
_PREFILTERS = {
    "secret": rf"{KEY_PREFIX}[A-Za-z0-9_-]{{16}}|{WEB_TOKEN_PREFIX}|Bearer |://[^ /@]+@"
    rf"""|(?:{_SECRET_NAME}|(?i:key))["']? ?[=:]|{_KEY_LABEL}""",
    "email": r"[^ ]@[^ @]+\.",
    **_NUMBER_FORMATS,
    "person": PERSON_PREFILTER,
}
_COMBINED_PREFILTER = "|".join(_PREFILTERS.values())

# Maps each kind to the (start, end) offsets of the lines in a text that match its prefilter.
_Ranges = dict[str, list[tuple[int, int]]]

_PHONE_DIGITS = 10


class Mention(NamedTuple):
    """The character span of an entity in a text. Mentions of one entity share kind and value."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the index, text and sorted, non-overlapping mentions of each text that has any."""
    for text_idx, line_ranges in sorted(_prefilter_lines(texts).items()):
        text = texts[text_idx].as_py()
        if mentions := _resolve_overlaps(
            _find_candidate_mentions(text, line_ranges), len(text)
        ):
            yield text_idx, text, mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in values) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _prefilter_lines(texts: pa.Array) -> dict[int, _Ranges]:
    """Return the ranges of lines that match each prefilter, keyed by text index."""
    text_indices = _find_matching_indices(texts, _COMBINED_PREFILTER)
    if not len(text_indices):
        return {}
    lines = pc.split_pattern(texts.take(text_indices), "\n")
    flat_lines = lines.flatten()
    parent_indices = lines.value_parent_indices().to_numpy()
    offsets = lengths_to_offsets(pc.utf8_length(flat_lines).to_numpy() + 1)
    text_starts = offsets[lines.offsets.to_numpy()[parent_indices]]
    line_spans = np.column_stack(
        [
            text_indices[parent_indices],
            offsets[:-1] - text_starts,
            offsets[1:] - text_starts,
        ]
    )
    ranges_by_text = defaultdict(lambda: {kind: [] for kind in _PREFILTERS})
    for kind, prefilter in _PREFILTERS.items():
        for text_idx, start, end in line_spans[
            _find_matching_indices(flat_lines, prefilter)
        ].tolist():
            ranges_by_text[text_idx][kind].append((start, end))
    return ranges_by_text


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _find_candidate_mentions(text: str, line_ranges: _Ranges) -> Iterator[Mention]:
    def iter_matches(kind: str) -> Iterator[re.Match]:
        return (
            match
            for span in line_ranges[kind]
            for match in _PATTERNS[kind].finditer(text, *span)
        )

    for block in _KEY_BLOCK.finditer(text):
        for line in _KEY_LINE.finditer(text, *block.span(1)):
            yield Mention(*line.span(), "secret", line[0])

    emails = set()
    for kind in _PATTERNS:
        for match in iter_matches(kind):
            start = match.start(match.lastindex)
            mention_text = match[match.lastindex]
            # A trailing currency code or amount can be mistaken for additional IBAN groups.
            while (
                kind == "iban"
                and " " in mention_text
                and not _normalize_value(kind, mention_text)
            ):
                mention_text = mention_text.rpartition(" ")[0]
            if value := _normalize_value(kind, mention_text):
                yield Mention(start, start + len(mention_text), kind, value)
            if kind == "email":
                emails.add(value)
    yield from map(
        Mention._make, find_name_mentions(text, line_ranges["person"], emails)
    )


def _resolve_overlaps(candidates: Iterator[Mention], text_length: int) -> list[Mention]:
    covered, mentions = bytearray(text_length), []
    for mention in candidates:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _normalize_value(kind: str, mention_text: str) -> str | None:
    """Return the mention's canonical value, or None if it fails validation for its kind."""
    digits = re.sub(r"[^0-9]", "", mention_text)
    match kind:
        case "secret":
            return mention_text if re.search(r"[A-Za-z0-9]", mention_text) else None
        case "card":
            return digits if luhn_remainder(digits) == 0 else None
        case "iban":
            compact = mention_text.replace(" ", "")
            return (
                compact if len(compact) >= 15 and iban_remainder(compact) == 1 else None
            )
        case "ipv4":
            octets = [int(octet) for octet in mention_text.split(".")]
            return ".".join(map(str, octets)) if max(octets) < 256 else None
        case "ipv6":
            try:
                return str(ipaddress.IPv6Address(mention_text))
            except ValueError:
                return None
        case "phone" | "ssn":
            return digits[-_PHONE_DIGITS:]
    return mention_text.lower()
