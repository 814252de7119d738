"""Keyed, format-preserving surrogate values for pseudonymizing entities.

A surrogate depends only on the key, the entity's HMAC digest, its shape and an attempt number. The shape is the
value with all identifying characters masked, so collisions can be resolved using tables that contain no PII.
"""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

from firstbill.llm.entities import (
    FAMILY_NAME,
    cpf_check_digits,
    fold,
    iban_check_digits,
    luhn_check_digit,
)

# Consonants and vowels per script, used to generate pronounceable names.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bcdfghjklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфх", "аеиоу"),
    "GREEK": ("βγδζθκλμνξπρτφχ", "αεηιου"),
}
# Gendered family name suffixes: Russian, Greek, and Latin-script Slavic.
_GENDERED_ENDINGS = (
    "ова ева ина ая ов ев ин ий ου οσ ησ ασ ová ova eva ska ov ev ski".split()
)

# If a name or address still collides after this many attempts, lengthen its mask to enlarge the value space.
_ATTEMPTS_PER_LENGTH = 3
_SEPARATOR = "|"


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "LATIN").split()[0]


@cache
def _get_replacement_alphabets(letter: str) -> tuple[str, str]:
    """Return the alphabets for even and odd positions. Unlisted scripts fall back to nearby Unicode letters."""
    if _get_script(letter) in _LETTERS_BY_SCRIPT:
        return _LETTERS_BY_SCRIPT[_get_script(letter)]
    block = map(chr, range(ord(letter) & ~0x7F, (ord(letter) | 0x7F) + 1))
    candidates = "".join(c for c in block if c.isalpha() and fold(c) == c)
    return (
        "".join(c for c in candidates if _get_script(c) == _get_script(letter))
        or letter,
    ) * 2


def _is_replaceable(character: str) -> bool:
    return character.isalpha() or character.isdecimal()


def _mask_text(text: str) -> str:
    return "".join(
        (
            "0"
            if c.isdecimal()
            else _get_replacement_alphabets(c)[0][0] if c.isalpha() else c
        )
        for c in text
    )


def get_shape(kind: str, value: str) -> str:
    """Return the template for a value's surrogate: a preserved prefix, a masked middle and a preserved suffix."""
    prefix = suffix = ""
    if kind == "email":
        suffix = value[value.rindex(".") :]
    elif kind == "iban":
        prefix = value[:2]
    elif kind == "card":
        prefix = value[0]
    elif kind == FAMILY_NAME:
        suffix = next(
            (ending for ending in _GENDERED_ENDINGS if value[2:].endswith(ending)), ""
        )
    mask = _mask_text(value[len(prefix) : len(value) - len(suffix)])
    return _SEPARATOR.join(
        [prefix, mask.replace("b", "0") if kind == "ipv6" else mask, suffix]
    )


def _fill_mask(kind: str, mask: str, random_ints: Iterator[int]) -> str:
    if kind == "ipv4":
        ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            str(_pick(ranges[len(octet)], random_ints)) for octet in mask.split(".")
        )
    digits = string.hexdigits[:16] if kind == "ipv6" else string.digits
    return "".join(
        (
            _pick(digits, random_ints)
            if c == "0"
            else (
                _pick(_get_replacement_alphabets(c)[i % 2], random_ints)
                if c.isalpha()
                else c
            )
        )
        for i, c in enumerate(mask)
    )


def _pick(choices: Sequence, random_ints: Iterator[int]):
    return choices[next(random_ints) % len(choices)]


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + luhn_check_digit(value[:-1])
    if kind == "cpf":
        return value[:-2] + cpf_check_digits(value[:-2])
    if kind == "iban":
        return value[:2] + iban_check_digits(value[:2], value[4:]) + value[4:]
    return value


def _widen_mask(kind: str, mask: str, extra_chars: int) -> str:
    if kind in (FAMILY_NAME, "email"):
        return next(filter(_is_replaceable, mask), "b") * extra_chars + mask
    return "000.000.000.000" if kind == "ipv4" and extra_chars else mask


def apply_original_format(value: str, original: str) -> str:
    """Format ``value`` with the punctuation, casing and digit script of ``original``, aligned from the right.

    Any extra prefix in ``original``, such as a country code, is preserved.
    """
    new_chars = list(filter(_is_replaceable, value))
    old_chars = list(filter(_is_replaceable, original))
    if (extra_chars := len(new_chars) - len(old_chars)) > 0:
        if not old_chars[0].isalpha():
            return value
        original = (
            old_chars[0]
            + (old_chars[0] if original.isupper() else old_chars[0].lower()[0])
            * extra_chars
            + original[1:]
        )
    formatted = []
    for old_char in reversed(original):
        new_char = (
            new_chars.pop()
            if new_chars and _is_replaceable(old_char)
            else fold(old_char)
        )
        if new_char == fold(old_char):
            formatted.append(old_char)
        elif old_char.isdecimal() and new_char.isdecimal():
            formatted.append(chr(ord(old_char) - int(old_char) + int(new_char)))
        else:
            formatted.append(
                new_char.upper()
                if old_char.isupper() or original.isupper()
                else new_char
            )
    return "".join(reversed(formatted))


class SurrogateGenerator:
    def __init__(self, key: bytes, name_groups: Sequence[Sequence[str]]):
        self.key = key
        cycles = [sorted(group, key=self.digest) for group in name_groups]
        self.given_names = {
            name: cycle[i - 1] for cycle in cycles for i, name in enumerate(cycle)
        }
        if len(self.given_names) < sum(map(len, cycles)) or any(
            len(cycle) < 2 for cycle in cycles
        ):
            raise ValueError(
                "each given name must be in one group, and with at least one other"
            )

    def digest(self, value: str) -> bytes:
        return hmac.digest(self.key, value.encode(), "sha256")[:16]

    def propose(self, kind: str, shape: str, digest: bytes, attempt: int) -> str:
        prefix, mask, suffix = shape.split(_SEPARATOR)
        mask = _widen_mask(kind, mask, attempt // _ATTEMPTS_PER_LENGTH)
        seed = hmac.digest(self.key, digest + f"{kind}/{attempt}".encode(), "sha256")
        random_bytes = hashlib.shake_256(seed).digest(4 * len(mask))
        random_ints = (
            int.from_bytes(random_bytes[i : i + 4])
            for i in range(0, len(random_bytes), 4)
        )
        return _with_check_digits(
            kind, prefix + _fill_mask(kind, mask, random_ints) + suffix
        )
