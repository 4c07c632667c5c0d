"""Generate format-preserving surrogates for entities from a secret key.

A surrogate depends only on the key, the entity and an attempt number, so it is deterministic across
tasks. Retries after collisions relax the format so that an unused value always exists.
"""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Sequence

from ledgerloom.llm.entities import (
    GROUPED_KINDS,
    SURNAME,
    iban_remainder,
    is_hexadecimal,
    luhn_remainder,
)
from ledgerloom.llm.names import (
    ALPHABETS,
    EITHER,
    FEMALE,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    MALE,
    SURNAME_ENDINGS,
    get_unicode_script,
)

GIVEN_NAME_KINDS = (FEMALE, MALE, EITHER)

_ATTEMPTS_PER_FORMAT = 4


class _KeyedRandom:
    """A pseudorandom generator, deterministic per context and unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        self._made = 0

    def pick(self, choices: Sequence):
        self._made += 1
        digest = hashlib.blake2b(
            self._made.to_bytes(8), digest_size=8, key=self._seed
        ).digest()
        return choices[int.from_bytes(digest) % len(choices)]

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving script, case and all other characters."""
        return "".join(map(self._like, text))

    def word(self, script: str, length: int) -> str:
        """Generate a pronounceable word that ends in a consonant."""
        consonants, vowels = ALPHABETS[script]
        return "".join(
            self.pick(consonants if remaining % 2 else vowels)
            for remaining in range(length, 0, -1)
        )

    def _like(self, char: str) -> str:
        if char.isdecimal():
            return chr(ord(char) - int(char) + self.pick(range(10)))
        if not char.isalnum():
            return char
        script = get_unicode_script(char)
        if script in ALPHABETS:
            letter = self.pick("".join(ALPHABETS[script]))
            return letter.upper() if char.isupper() else letter
        candidates = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
        char_class = unicodedata.category(char), script
        return self.pick(
            [
                c
                for c in candidates
                if (unicodedata.category(c), get_unicode_script(c)) == char_class
            ]
        )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a value of the same kind, script and format, preserving gender for given names."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_FORMAT
    if kind in GIVEN_NAME_KINDS or kind == SURNAME:
        return _generate_name(key, kind, value, attempt)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        *labels, tld = domain.split(".")
        # Replace the domain independently, so addresses that shared a domain still share one.
        labels = [
            label if label == "example" else _KeyedRandom(key, label).like(label)
            for label in labels
        ]
        return f"{rng.like(local_part + '0' * extra_length)}@{'.'.join([*labels, tld])}"
    if kind == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        choices = (
            range(256) if extra_length else octet_ranges[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.pick(octets)) for octets in choices)
    if kind == "ipv6":
        groups = (
            group and "0" * (4 if extra_length else len(group))
            for group in value.split(":")
        )
        return ":".join(
            "".join(rng.pick("123456789abcdef") for _ in group) for group in groups
        )
    if kind == "card":
        payload = value[0] + rng.like(value[1:-1] + "0" * extra_length)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = rng.like(value[4:] + "0" * extra_length)
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        )
    if kind == "phone":
        return rng.pick("23456789") + rng.like(value[1:] + "0" * extra_length)
    if kind == "secret" and is_hexadecimal(value) and not value.isdecimal():
        return "".join(
            rng.pick(string.hexdigits[:16]) for _ in range(len(value) + extra_length)
        )
    return rng.like(value + "0" * extra_length)


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the casing and separators of the original mention to the surrogate."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate.upper())
        return "".join(
            [next(chars) if char.isalnum() else char for char in original] + [*chars]
        )
    if original.isupper():
        return surrogate.upper()
    return (
        surrogate.title() if kind in GIVEN_NAME_KINDS or kind == SURNAME else surrogate
    )


def _generate_name(key: bytes, kind: str, value: str, attempt: int) -> str:
    script = get_unicode_script(value[0])
    known_names = GIVEN_NAMES.get((script, kind), ())
    if value in known_names and not attempt:
        # Rotate a keyed permutation of the known names, so none maps to itself and no two collide.
        permutation = sorted(
            known_names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        return permutation[permutation.index(value) - 1]
    extra_length = attempt // _ATTEMPTS_PER_FORMAT
    if script not in ALPHABETS:
        return _KeyedRandom(key, kind, value, attempt).like(
            value + value[0] * extra_length
        )
    parts = []
    for part in value.split("-"):
        suffix = GIVEN_NAME_ENDINGS[script].get(kind) or next(
            filter(part.endswith, SURNAME_ENDINGS), ""
        )
        # Seed on the stem, so masculine and feminine forms of a surname get matching surrogates.
        rng = _KeyedRandom(key, kind, part.removesuffix(suffix), attempt)
        parts.append(
            rng.word(script, max(len(part) - len(suffix), 3) + extra_length) + suffix
        )
    return "-".join(parts)
