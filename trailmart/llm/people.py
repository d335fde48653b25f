"""Rule-based detection of person names and their mentions in a text.

A name is detected from a title, a common given name, an introduction, or an email address that
matches it. Each part of a detected name then counts as a mention throughout that text, whether it
is standalone, uppercase, hyphenated or inflected.
"""

import re
from collections.abc import Iterable, Iterator

FAMILY_NAME = "family_name"

# Common given names that are not also everyday words, by gender.
GIVEN_NAMES = {
    "female": """alice amelie anna barbara camille carmen charlotte claudia elena elizabeth emily
        emma hannah helen isabel jane jennifer jessica julia katharina laura linda lisa lucia
        margaret maria marie mary monika nathalie olivia patricia sabine sarah sofia sophie susan
        ursula анна екатерина елена ирина мария наталья ольга светлана татьяна юлия""".split(),
    "male": """alejandro andreas antonio carlos charles daniel david francois george hans henry
        jacques james javier john jorge jose joseph juan klaus louis manuel matthew michael miguel
        nicolas paul pedro peter philippe pierre richard robert stefan steven thomas william
        александр алексей андрей владимир дмитрий иван михаил николай павел сергей""".split(),
}

# Honorifics, mapped to the gender each one implies.
_TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Frau", "Mme", "Madame", "Sra", "Señora", "Госпожа"], "female"
    ),
    **dict.fromkeys(
        ["Mr", "Herr", "Herrn", "Monsieur", "Sr", "Señor", "Господин"], "male"
    ),
    **dict.fromkeys(["Dr", "Prof"], "neutral"),
}

# Phrases after which any two capitalized words are treated as a name.
_INTRODUCTION = (
    "(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
    "|Full [Nn]ame:|Signed-off-by:)"
)

# Russian given name endings in the six cases. The first row whose nominative matches is used.
_GIVEN_ENDINGS = (
    ("ия", "ии", "ии", "ию", "ией", "ии"),
    ("я", "и", "е", "ю", "ей", "е"),
    ("га", "ги", "ге", "гу", "гой", "ге"),
    ("ша", "ши", "ше", "шу", "шей", "ше"),
    ("а", "ы", "е", "у", "ой", "е"),
    ("ий", "ия", "ию", "ия", "ием", "ии"),
    ("й", "я", "ю", "я", "ем", "е"),
    ("ь", "я", "ю", "я", "ем", "е"),
    ("вел", "вла", "влу", "вла", "влом", "вле"),
    ("", "а", "у", "а", "ом", "е"),
)

# Stem suffixes of Russian family names, mapped to their endings for gender, number and case.
_FAMILY_ENDINGS = {
    ("ов", "ев", "ёв", "ин"): ("", "а", "у", "ым", "е", "ой", "ы", "ых", "ыми"),
    ("ск", "цк"): ("ий", "ого", "ому", "им", "ом", "ая", "ой", "ую", "ие", "их", "ими"),
}


def detect_script(name: str) -> str:
    """Return ``cyrillic`` or ``latin`` from a lowercase name's last letter, where it inflects."""
    return "cyrillic" if "а" <= name[-1] <= "ё" else "latin"


def inflect_name(kind: str, name: str) -> list[str]:
    """Return the base form of a lowercase name, followed by its inflections.

    Names that inflect the same way have corresponding forms at the same index.
    """
    if detect_script(name) == "latin":
        return [name, f"{name}s"]
    if kind == FAMILY_NAME:
        return _inflect_family_name(name)
    endings = next(row for row in _GIVEN_ENDINGS if name.endswith(row[0]))
    return [name.removesuffix(endings[0]) + ending for ending in endings]


def _inflect_family_name(name: str) -> list[str]:
    for stem_suffixes, endings in _FAMILY_ENDINGS.items():
        for ending in filter(name.endswith, endings):
            if (stem := name.removesuffix(ending)).endswith(stem_suffixes):
                return [stem + case_ending for case_ending in endings]
    return [name]


# Maps each spelling that can start a full name to its kind and base form.
_GIVEN_NAME_LOOKUP = {
    **{
        form: (f"{gender}_name", name)
        for gender, names in GIVEN_NAMES.items()
        for name in names
        for form in ([name] if name.isascii() else inflect_name(f"{gender}_name", name))
    },
    # Accented spellings are detected, but never used as surrogates.
    **{name: ("female_name", name) for name in ("amélie", "lucía", "maría", "sofía")},
    **{name: ("male_name", name) for name in ("françois", "josé", "nicolás")},
}

_GIVEN = "|".join(name.capitalize() for name in _GIVEN_NAME_LOOKUP)
_TITLE = "|".join(_TITLES)
_LATIN = [chr(code_point) for code_point in range(0x180)]
_UPPER = "".join(filter(str.isupper, _LATIN)) + "А-ЯЁ"
_LOWER = "".join(filter(str.islower, _LATIN)) + "а-яё"
_NAME_PART = f"[{_UPPER}][{_LOWER}]+"
_NAME = rf"(?:O')?{_NAME_PART}(?:-?{_NAME_PART})?\b"
_CAPITALS = rf"[{_UPPER}]{{3,}}(?:-[{_UPPER}]+)?\b"
_MIDDLE = (
    rf"(?:(?:{_GIVEN}) |[A-Z]\. ){{0,3}}"
    r"(?:(?:van(?: de[nr]?)?|von(?: der)?|de(?: la)?|del|d[aiu]) )?"
)

_PERSON = re.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?:{_TITLE})\.? )?"
    rf"(?:{_MIDDLE}(?P<capitals>{_CAPITALS})|(?:(?P<titled>{_NAME}) )?{_MIDDLE}(?P<last>{_NAME}))"
    rf"|{_INTRODUCTION} (?!(?:{_TITLE})\b)(?P<introduced>{_NAME}) {_MIDDLE}(?P<surname>{_NAME})"
    rf"|(?=[{_UPPER}])(?P<given>{_GIVEN}) (?:(?:{_GIVEN}) |[A-Z]\. ){{0,3}}"
    rf"(?!(?P=given)\b)(?P<family>{_NAME}))"
)
_TWO_NAMES = re.compile(rf"\b({_NAME}) (?={_MIDDLE}({_NAME}))")
_WORD = re.compile(rf"\b(?:O')?[{_UPPER}][{_UPPER}{_LOWER}]+\b")
_COMPOUND = re.compile(f"{_WORD.pattern}(?:-{_WORD.pattern})?")

# Matches every line with a detectable name, except names found only through an email address.
PERSON_PREFILTER = rf"(?:{_TITLE})\.? |(?:{_GIVEN}) [^a-z]|{_INTRODUCTION}"


def find_name_mentions(
    text: str, line_spans: Iterable[tuple[int, int]], emails: Iterable[str]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, value) for each mention, with compound names before their parts.

    ``line_spans`` are the spans of the lines that match ``PERSON_PREFILTER``, and ``emails`` are
    the text's email addresses in lowercase.
    """
    detected = dict.fromkeys(
        [
            *_find_names_by_pattern(text, line_spans),
            *_find_names_from_emails(text, emails),
        ]
    )
    if not detected:
        return
    # On conflict, prefer a base form to another name's inflection, then the earliest detection.
    entity_by_form = {
        form: entity for entity in reversed(detected) for form in inflect_name(*entity)
    }
    entity_by_form |= {name: (kind, name) for kind, name in reversed(detected)}
    for compound in _COMPOUND.finditer(text):
        parts = _WORD.finditer(text, *compound.span()) if "-" in compound[0] else ()
        for word in (compound, *parts):
            if entity := entity_by_form.get(word[0].lower()):
                yield *word.span(), *entity


def _find_names_by_pattern(
    text: str, line_spans: Iterable[tuple[int, int]]
) -> Iterator[tuple[str, str]]:
    for start, end in line_spans:
        for match in _PERSON.finditer(text, start, end):
            if given := match["titled"] or match["introduced"] or match["given"]:
                yield _normalize_given_name(
                    given, _TITLES.get(match["title"], "neutral")
                )
            yield _normalize_family_name(match[match.lastindex])
            preceding_words = (
                text[match.start() : match.start(match.lastindex)].lower().split()
            )
            yield from filter(None, map(_GIVEN_NAME_LOOKUP.get, preceding_words))


def _find_names_from_emails(
    text: str, emails: Iterable[str]
) -> Iterator[tuple[str, str]]:
    local_parts = {_strip_non_letters(email.rpartition("@")[0]) for email in emails}
    for match in _TWO_NAMES.finditer(text) if local_parts else ():
        given, family = (_strip_non_letters(name.lower()) for name in match.groups())
        if not local_parts.isdisjoint(
            [given + family, given[0] + family, family + given]
        ):
            yield from (
                _normalize_given_name(match[1], "neutral"),
                _normalize_family_name(match[2]),
            )


def _normalize_given_name(raw_name: str, default_gender: str) -> tuple[str, str]:
    return _GIVEN_NAME_LOOKUP.get(
        raw_name.lower(), (f"{default_gender}_name", raw_name.lower())
    )


def _normalize_family_name(raw_name: str) -> tuple[str, str]:
    return FAMILY_NAME, _inflect_family_name(raw_name.lower())[0]


def _strip_non_letters(text: str) -> str:
    return "".join(filter(str.isalpha, text))
