"""Detect personally identifiable information (PII) in text.

A mention's ``value`` is normalized, so differently formatted mentions resolve to the same entity.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from ledgerloom.llm.names import GENDER_BY_NAME, TITLES

SURNAME = "surname"

# Entity kinds that are normalized to their alphanumeric characters, ignoring separators.
GROUPED_KINDS = ("card", "iban", "national_id", "phone")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Each group is named after its entity kind and captures the span to replace. The first matching
# alternative takes precedence.
_STRUCTURED_ENTITY = regex.compile(
    rf"""
    (?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)++)
  | (?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)["']?[ ]*[=:][ ]*
    (?:["'](?P<secret>[^\s"']{{8,}}+)["']|(?=[\w+/-]*\d)(?P<secret>[\w+/-]{{8,}}+))
  | \b(?:AKIA|gh[pousr]_|[sp]k[-_](?:live_|test_)?|xox[abp]-|Bearer[ ])
    (?=[a-z_-]*[A-Z0-9])(?P<secret>[A-Za-z0-9_-]{{16,}}+)
  | \beyJ[\w-]++\.eyJ(?P<secret>[\w-]++\.[\w-]{{8,}}+)
  | \b(?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)\b
  | (?<![\w+])\+(?:[17][ .-]?|[0-9]{{2,3}}[ .-]|[0-9]{{2}})
    (?P<phone>\(?[0-9]{{3}}\)?[ .-]?[0-9]{{3}}[ .-]?[0-9]{{4}}|\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}})
    (?![0-9])
  | \b(?i:t[eé]l(?:[eé](?:phone|fono?))?|phone|mobile|fax)\b[.: ]{{1,3}}0?
    (?P<phone>[1-9][0-9]{{6,10}})(?!\w|[.-][0-9])
  | (?<!\w|[0-9][.-])(?:
        (?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})
      | (?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}})
      | (?P<card>[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}})
      | (?P<national_id>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?:1[.-])?(?P<phone>(?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}})
      | (?<![0-9][ ])(?:
            (?P<phone>[2-9][0-9]{{2}}[ ][0-9]{{3}}[ -][0-9]{{4}})
          | 0(?P<phone>[1-9][0-9]{{1,2}}[ ][0-9]{{3,4}}[ ][0-9]{{4}})
          | 0(?P<phone>[1-9][0-9]{{1,3}}[ /][0-9]{{6,8}}|[1-9](?:[ .][0-9]{{2}}){{4}})
        )(?![ ][0-9])
    )(?!\w|[.-][0-9])
  | (?<![\w:])(?P<ipv6>[0-9A-Fa-f]{{1,4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}})(?![\w:])
    """,
    regex.VERBOSE,
)

# Prefilter: every line with a structured mention matches this, so most lines can be skipped.
_ENTITY_PREFILTER = re.compile(r"[0-9@=:_]|AKIA|Bearer|eyJ|k-|xox")

# The body of a PEM-encoded private key, the only mention that can span multiple lines.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s++([\w+/=]++(?:\s++[\w+/=]++)*+)\s*+-----END"
)

_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
_CAPITALISED = regex.compile(rf"{_WORD}(?!\w)")
_CAPITALISED_RUN = regex.compile(rf"\b{_WORD}(?:\.? {_WORD})++")


class Mention(NamedTuple):
    """A character span ``[start, stop)`` with its entity ``kind`` and normalized ``value``."""

    start: int
    stop: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions, last_stop = [], 0
    candidates = [
        *_find_structured_mentions(text),
        *_find_private_keys(text),
        *_find_names(text),
    ]
    for mention in sorted(candidates, key=lambda m: (m.start, -m.stop)):
        if mention.start >= last_stop:
            mentions.append(mention)
            last_stop = mention.stop
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_hexadecimal(text: str) -> bool:
    return not text.strip("0123456789abcdef")


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    line_end = 0
    while prefilter_match := _ENTITY_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        for match in _STRUCTURED_ENTITY.finditer(text, line_start, line_end):
            kind = next(
                name for name, raw_value in match.groupdict().items() if raw_value
            )
            if value := _normalize_value(kind, match[kind]):
                yield Mention(*match.span(kind), kind, value)


def _find_private_keys(text: str) -> Iterator[Mention]:
    return (
        Mention(*match.span(1), "secret", match[1])
        for match in _PRIVATE_KEY.finditer(text)
    )


def _normalize_value(kind: str, raw_value: str) -> str | None:
    """Return the entity's canonical form, or None if the match fails validation."""
    if kind in GROUPED_KINDS:
        value = "".join(filter(str.isalnum, raw_value)).lower()
        # Accept any 16-digit card number, even if mistyped; other lengths must pass the Luhn check.
        if kind == "card" and len(value) != 16 and luhn_remainder(value):
            return None
        return None if kind == "iban" and iban_remainder(value) != 1 else value
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    if not any(map(str.isalnum, raw_value.partition("@")[0])):
        return None
    return (
        raw_value
        if kind == "secret" and not is_hexadecimal(raw_value.lower())
        else raw_value.lower()
    )


def _find_names(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name; yield each mention of their parts."""
    kind_by_name: dict[str, str] = {}
    for phrase in _CAPITALISED_RUN.findall(text):
        words = phrase.lower().split(" ")
        for i, word in enumerate(words[:-1]):
            title_kind = TITLES.get(word.removesuffix("."))
            if title_kind or word in GENDER_BY_NAME:
                *given_names, surname = _take_name_words(
                    words[i + bool(title_kind) : i + 5]
                )
                for name in given_names:
                    kind_by_name.setdefault(
                        name,
                        GENDER_BY_NAME.get(name) or title_kind or GENDER_BY_NAME[word],
                    )
                kind_by_name.setdefault(surname, GENDER_BY_NAME.get(surname, SURNAME))
    if not kind_by_name:
        return
    for match in _CAPITALISED.finditer(text):
        value = match[0].lower()
        inside_word = text[max(match.start() - 1, 0) : match.start()].isalnum()
        if (
            value in kind_by_name
            and len(value) > 1
            and value not in TITLES
            and not inside_word
        ):
            yield Mention(*match.span(), kind_by_name[value], value)


def _take_name_words(words: list[str]) -> list[str]:
    """Return the leading words that form a name, stopping at a sentence boundary.

    A name consists of a first word, any titles, initials or known given names, and a final word.
    """
    name_parts = []
    for word in words:
        name_parts.append(stripped := word.removesuffix("."))
        is_abbreviation = len(stripped) == 1 or stripped in TITLES
        if not is_abbreviation and (
            stripped != word or len(name_parts) > 1 and stripped not in GENDER_BY_NAME
        ):
            break
    return name_parts
