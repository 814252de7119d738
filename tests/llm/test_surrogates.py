"""All people, addresses and numbers in this module are synthetic test data."""

import ipaddress
import re
import unicodedata

import pytest

from firstbill.llm.entities import (
    GIVEN_NAMES,
    EntityFinder,
    cpf_check_digits,
    iban_check_digits,
    luhn_check_digit,
)
from firstbill.llm.surrogates import replace_personal_data
from tests.llm.corpus import documents, preserves_extra_columns, generate_text

PII_MENTIONS = {
    "Ann.Lee+x7@mail.example.com": "email",
    "иван@пример.рф": "email",
    "用户@例子.com": "email",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+49 30 1234567": "phone",
    "(٠١٧) ٥٥٥-٧٧١٣": "phone",
    "203.0.113.7": "ipv4",
    "2001:db8::8a2e:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "9807915762804490": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "000-12-3456": "ssn",
    "123.456.789-00": "cpf",
}
TEXT_WITH_NAMES = "Maria Silva met Dr. Okafor and John F. O'Brien. Later SILVA thanked Maria. Анна Петрова и Иван Петров."
TEXT_WITHOUT_PII = "Version 4.0 of 2018-11-24, 12:30:45, costs 1,234.50 (3.14159265358979323); 1.2.3.4.5, the Public License."


def run_pii_replacement(spark, rows, key="made-up key"):
    return replace_personal_data(documents(spark, rows), key).collect()


def get_character_pattern(text):
    """Map alphanumeric characters to their Unicode script and category, leaving other characters unchanged."""
    return [
        (unicodedata.name(c).split()[0], unicodedata.category(c)) if c.isalnum() else c
        for c in text
    ]


@pytest.fixture(scope="module")
def surrogate(spark):
    texts = [
        *PII_MENTIONS,
        TEXT_WITH_NAMES,
        "Ask Mrs Silva, ANN.LEE+X7@MAIL.EXAMPLE.COM",
    ]
    return {
        texts[row.doc_id]: row.text
        for row in run_pii_replacement(spark, enumerate(texts))
    }


def test_detects_adjacent_entities_and_ignores_non_pii_numbers():
    text = f"{TEXT_WITHOUT_PII} {' '.join(PII_MENTIONS)}."
    assert {
        text[entity.start : entity.end]: entity.kind
        for entity in EntityFinder().find(text)
    } == PII_MENTIONS


def test_surrogates_preserve_format_script_and_valid_check_digits(surrogate):
    for mention, kind in PII_MENTIONS.items():
        replacement = surrogate[mention]
        assert replacement != mention and [
            entity.kind for entity in EntityFinder().find(replacement)
        ] == [kind]
        assert kind == "ipv6" or get_character_pattern(
            replacement
        ) == get_character_pattern(mention)
        normalized = re.sub(r"\W", "", replacement)
        assert kind != "card" or normalized[-1] == luhn_check_digit(normalized[:-1])
        assert kind != "cpf" or normalized[-2:] == cpf_check_digits(normalized[:-2])
        assert kind != "iban" or normalized[:4] == "GB" + iban_check_digits(
            "GB", normalized[4:]
        )
        assert not kind.startswith("ip") or ipaddress.ip_address(replacement)
    assert (luhn_check_digit("7992739871"), cpf_check_digits("111444777")) == (
        "3",
        "35",
    )


def test_name_surrogates_preserve_gender_script_and_coreference(surrogate):
    before, after = (
        re.findall(r"[\w']+", text)
        for text in (TEXT_WITH_NAMES, surrogate[TEXT_WITH_NAMES])
    )
    pairs = [(old, new) for old, new in zip(before, after) if old != new]
    name_map = dict(pairs)
    assert len(pairs) == 11 and len(set(pairs)) == len(set(name_map.values())) == 10
    for name in ("Maria", "John", "Анна", "Иван"):
        assert any(
            {name, name_map[name]} <= set(group.split()) for group in GIVEN_NAMES
        )
    assert name_map["SILVA"] == name_map["Silva"].upper() and get_character_pattern(
        name_map["O'Brien"]
    ) == get_character_pattern("O'Brien")
    assert name_map["Петрова"].endswith("ова") and get_character_pattern(
        name_map["Петров"]
    ) == get_character_pattern("Петров")
    email = surrogate["Ann.Lee+x7@mail.example.com"]
    assert (
        surrogate["Ask Mrs Silva, ANN.LEE+X7@MAIL.EXAMPLE.COM"]
        == f"Ask Mrs {name_map['Silva']}, {email.upper()}"
    )


def test_phone_number_formats_map_to_same_surrogate(surrogate):
    variants = ["+1 (017) 555-7713", "017-555-7713", "(٠١٧) ٥٥٥-٧٧١٣"]
    assert (
        len({int(re.sub(r"\D", "", surrogate[phone])[-10:]) for phone in variants}) == 1
    )
    assert surrogate[variants[0]].startswith("+1 (")


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_spaces(spark):
    values = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    values += [
        f"Mr {consonant}{vowel}" for consonant in "BCDFGHJKLM" for vowel in "aeiou"
    ]
    rows = run_pii_replacement(
        spark,
        [
            *enumerate(values),
            *((index - len(values), value) for index, value in enumerate(values)),
        ],
    )
    pairs = {(values[row.doc_id], row.text) for row in rows}
    assert (
        len(pairs)
        == len({replacement for _, replacement in pairs} - set(values))
        == len(values)
    )


def test_handles_edge_case_rows_and_varies_surrogates_by_key(spark, surrogate):
    long_text = f"{generate_text(50_000, 1)} 😀 203.0.113.7"
    rows = [
        (1, None),
        (2, ""),
        (3, TEXT_WITHOUT_PII),
        (4, long_text),
        (4, long_text),
        (4, "plain"),
        (None, "203.0.113.7"),
    ]
    result_df = replace_personal_data(documents(spark, rows), "another made-up key")
    actual = result_df.collect()
    (address,) = {
        row.text[span.start : span.end] for row in actual for span in row.entities
    }
    assert address != surrogate["203.0.113.7"]
    expected = [
        (doc_id, text and text.replace("203.0.113.7", address)) for doc_id, text in rows
    ]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert preserves_extra_columns(result_df)


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []
