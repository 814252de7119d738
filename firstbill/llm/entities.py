"""Detect personal data (PII) in text: contact details, account and tax numbers, network addresses and names."""

import ipaddress
import unicodedata
from collections.abc import Callable, Sequence
from itertools import compress
from typing import NamedTuple

import regex

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names, grouped by script and gender. A name is replaced by another from the same group.
GIVEN_NAMES = (
    # Latin script: female, male, unisex.
    "Alice Ana Anna Barbara Beatriz Camille Carmen Claire Elena Elizabeth Emily Emma Fernanda Hannah Isabel Jane "
    "Jennifer Jessica Julia Juliana Katharina Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan",
    "Andreas Antonio Bob Carlos Charles Daniel David Diego François Hans Jacques James Javier João John José Joseph "
    "Juan Klaus Lucas Luis Michael Miguel Paul Paulo Pedro Peter Pierre Richard Robert Stefan Thomas William",
    "Alex Casey Charlie Dominique Jamie Sasha",
    # Cyrillic script: female, male.
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    # Greek script: female, male.
    "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
)
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora Senhor Senhora".split()


class Mention(NamedTuple):
    """An entity occurrence. ``value`` is its canonical form: case-folded, with punctuation removed from numbers."""

    start: int
    end: int
    kind: str
    value: str


def fold(character: str) -> str:
    """Case-fold a letter to a single character, or convert a decimal digit in any script to ASCII."""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    return folded if len(folded := character.casefold()) == 1 else character.lower()[0]


def _fold_case(text: str) -> str:
    return "".join(map(fold, text))


def _normalize_alphanumeric(text: str) -> str:
    return _fold_case("".join(filter(str.isalnum, text)))


def luhn_check_digit(digits: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02d}"


def cpf_check_digits(digits: str) -> str:
    for _ in range(2):
        digits += str(
            10
            * sum(
                int(digit) * weight for weight, digit in enumerate(reversed(digits), 2)
            )
            % 11
            % 10
        )
    return digits[-2:]


def _is_card(value: str) -> bool:
    """Check for a card number. Any 16 digits pass regardless of checksum, since a mistyped number is still sensitive."""
    return (
        len(value) == 16
        or value[0] in "23456"
        and value[-1] == luhn_check_digit(value[:-1])
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value)) and any(map(str.isdigit, value))
    except ValueError:
        return False


class _EntityPattern(NamedTuple):
    """A detection rule for one kind of entity.

    ``hint`` is a cheap RE2 prefilter that matches every text ``expression`` matches. The ``value`` capture group is
    the part to replace.
    """

    kind: str
    hint: str
    expression: str
    canonical: Callable[[str], str] = _normalize_alphanumeric
    confirms: Callable[[str], bool] = bool


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NUMBER_START = r"(?<!\w|\d[.,-])"
_NUMBER_END = r"(?!\w|[.,-]\d)"
_DIGITS = r"\p{Nd}{3}"
_COUNTRY_CODE = r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)[ .-]?"
_LOCAL_PHONE = (
    r"\(\d{2,4}\)[ .-]?\d{3,5}[ .-]?\d{4}|\d{3}(?P<mark>[.-])\d{3}(?P=mark)\d{4}"
)
# When matches overlap, the earlier pattern takes precedence.
_ENTITY_PATTERNS = (
    _EntityPattern(
        "email",
        "@",
        r"(?<![\w.%+-])[.%+-]*+\K\w[\w.%+-]*+@(?:[\w-]++\.)+\p{L}{2,}",
        _fold_case,
    ),
    _EntityPattern(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirms=lambda value: value[2:4] == iban_check_digits(value[:2], value[4:]),
    ),
    _EntityPattern(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
        str,
    ),
    _EntityPattern(
        "ipv6",
        ":[0-9A-Fa-f]{1,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w|:\w)",
        str.lower,
        _is_ipv6,
    ),
    _EntityPattern(
        "cpf", _DIGITS, rf"{_NUMBER_START}\d{{3}}\.\d{{3}}\.\d{{3}}-\d\d{_NUMBER_END}"
    ),
    _EntityPattern(
        "ssn", _DIGITS, rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}"
    ),
    _EntityPattern(
        "phone",
        _DIGITS,
        rf"{_NUMBER_START}(?:{_COUNTRY_CODE}|1[.-])?(?P<value>{_LOCAL_PHONE}){_NUMBER_END}",
    ),
    _EntityPattern(
        "phone",
        r"\+\p{Nd}",
        rf"(?<![\w+]){_COUNTRY_CODE}(?P<value>\d(?:[ .-]?\d){{6,11}}){_NUMBER_END}",
    ),
    _EntityPattern(
        "card",
        _DIGITS,
        rf"{_NUMBER_START}\d{{4}}(?:\d{{9,15}}|([ -])\d{{4}}\1\d{{4}}\1\d{{4}}|([ -])\d{{6}}\2\d{{4,5}}){_NUMBER_END}",
        confirms=_is_card,
    ),
)


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Mask the mentions with NUL characters so that later patterns can't match them. Offsets are preserved."""
    ends = [0, *(mention.end for mention in mentions)]
    segments = (
        text[prev_end:start] + "\0" * (end - start)
        for prev_end, (start, end, *_) in zip(ends, mentions)
    )
    return "".join(segments) + text[ends[-1] :]


class EntityFinder:
    """Regex-based PII detector.

    A person's name is a known given name or a title, followed by one or two capitalised words. Once a name is
    detected, standalone occurrences of its words elsewhere in the text are also reported.
    """

    def __init__(self, given_names: Sequence[str] = GIVEN_NAMES):
        names = [name for group in given_names for name in group.split()]
        self.groups = [
            [_fold_case(name) for name in group.split()] for group in given_names
        ]
        self.given = {_fold_case(name) for name in names}
        word_pattern = r"(?:\p{Lu}['’]|Mc|Mac)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?\b"
        prefix_pattern = rf"\L<titles>\.? (?:(?P<word>\L<given>) (?={word_pattern}))?|(?P<word>\L<given>) (?!(?P=word)\b)"
        remainder_pattern = rf"(?:(?P<word>\L<given>) (?={word_pattern}))?(?:\p{{Lu}}\. )?(?:(?:d[aeo]s?|v[ao]n) )?(?P<word>{word_pattern})"
        self.person = regex.compile(
            rf"\b(?=\p{{Lu}})(?:{prefix_pattern}){remainder_pattern}",
            titles=TITLES,
            given=names,
        )
        self.expressions = [
            regex.compile(pattern.expression) for pattern in _ENTITY_PATTERNS
        ]
        self.hints = [
            *(pattern.hint for pattern in _ENTITY_PATTERNS),
            rf"(?:{'|'.join([*names, *TITLES])})\.? ",
        ]

    def find(
        self, text: str, hint_matches: Sequence[bool] | None = None
    ) -> list[Mention]:
        """Return all mentions in order, without overlaps. ``hint_matches`` flags which ``hints`` match the text."""
        *pattern_hint_matches, has_name_hint = hint_matches or [True] * len(self.hints)
        all_mentions = []
        for pattern, expression in compress(
            zip(_ENTITY_PATTERNS, self.expressions), pattern_hint_matches
        ):
            mentions = [
                Mention(*match.span(), pattern.kind, value)
                for match in expression.finditer(text)
                if pattern.confirms(
                    value := pattern.canonical(
                        match.groupdict().get("value") or match[0]
                    )
                )
            ]
            all_mentions, text = all_mentions + mentions, _mask_mentions(text, mentions)
        return sorted(all_mentions + (self._names(text) if has_name_hint else []))

    def _names(self, text: str) -> list[Mention]:
        name_words = {
            _fold_case(word)
            for match in self.person.finditer(text)
            for word in match.captures("word")
        }
        candidates = (
            regex.finditer(r"\b(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?\b", text)
            if name_words
            else ()
        )
        return [
            Mention(
                *match.span(), GIVEN_NAME if value in self.given else FAMILY_NAME, value
            )
            for match in candidates
            if (value := _fold_case(match[0])) in name_words
        ]
