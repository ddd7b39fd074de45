"""All addresses, numbers and credentials in these tests are synthetic."""

import ipaddress
import re
import time
from datetime import date

import pytest

from orderloom.llm.feistel import CyclicPermutation
from orderloom.llm.pseudonyms import pseudonymize, pseudonymize_text, depseudonymize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, executed_plan, generate_text

KEY = "a made-up key"

PII_SAMPLES = [
    ("email", "", "Jo.Müller+shop7@mail.example.org"),
    ("phone", "+1 ", "(017) 555-7713"),
    ("phone", "", "202-555-0143"),
    ("phone", "+4", "4 20 7946 0958"),
    ("card", "", "4111111111111111"),
    ("card", "", "3782 822463 10005"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("social_security", "", "123-45-6789"),
    ("ip_address", "", "192.0.2.17"),
    ("ip_address", "", "2001:db8::8a2e:370:7334"),
    ("mac_address", "", "00:00:5E:00:53:AF"),
    ("date", "", "2024-02-29"),
    ("date", "", "31/01/1999"),
    ("date", "", "12/25/2020"),
    ("date", "", "March 5, 2021"),
    ("secret", "AKIA", "MADEUPMADEUP2345"),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef01234567"),
    ("secret", "password=", "MadeUp-2-test"),
]


def replaced(text, key=KEY):
    return pseudonymize_text(text, CyclicPermutation(key))[0]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cyclic_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted = [
        CyclicPermutation(KEY).number(value, size, "test") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert all(new != old for old, new in enumerate(permuted))
    assert [
        CyclicPermutation(KEY, -1).number(value, size, "test") for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize("kind, lead, value", PII_SAMPLES)
def test_pseudonymization_is_format_preserving_and_reversible(kind, lead, value):
    text = f"é first\nsee {lead}{value}, thanks"
    pseudonymized_text, [(detected_kind, start, length)] = pseudonymize_text(
        text, CyclicPermutation(KEY)
    )
    pseudonym = pseudonymized_text[start : start + length]
    assert detected_kind == kind
    assert pseudonym != value
    assert pseudonymized_text == text.replace(value, pseudonym)
    assert re.sub(r"\w+", "w", pseudonym) == re.sub(r"\w+", "w", value)
    assert pseudonymize_text(pseudonymized_text, CyclicPermutation(KEY, -1))[0] == text
    assert replaced(text, "another key") != pseudonymized_text


def test_adjacent_values_are_pseudonymized_independently():
    values = [prefix + value for _, prefix, value in PII_SAMPLES]
    for first in values:
        for second in values:
            assert (
                replaced(f"{first} {second}") == f"{replaced(first)} {replaced(second)}"
            )


def luhn_remainder(number):
    digits = [int(digit) for digit in number]
    return (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10


def test_card_with_bad_checksum_is_pseudonymized_and_stays_invalid():
    pseudonym = replaced("4111111111111112")
    assert pseudonym[:-1] != "411111111111111"
    assert luhn_remainder(pseudonym) == 1


def test_pseudonyms_pass_checksum_and_format_validation():
    assert luhn_remainder(replaced("4111111111111111")) == 0
    iban = replaced("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.IPv4Address(replaced("203.0.113.255"))
    assert date.fromisoformat(replaced("2024-02-29"))


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111-1111-1111-1111").replace("-", "") == replaced(
        "4111111111111111"
    )
    assert replaced("ANN@EXAMPLE.COM").lower() == replaced("ann@example.com")
    phones = ["+12025550143", "+1 (202) 555-0143", "+1 202.555.0143"]
    assert len({re.sub(r"\D", "", replaced(phone)) for phone in phones}) == 1
    pseudonymized_date = date.fromisoformat(replaced("2021-03-05"))
    assert replaced("05.03.2021") == f"{pseudonymized_date:%d.%m.%Y}"
    assert (
        replaced("5 March 2021")
        == f"{pseudonymized_date.day} {pseudonymized_date:%B %Y}"
    )


def test_values_failing_validation_are_unchanged():
    text = (
        "378282246310006, 256.1.1.1, 1.2.3.4.5, 2023-02-29, 000-12-3456, GB00WEST12345698765432, "
        "Version 2.0. In 1999, 12:30:45, $1,299.50, token = tokenizer, @handle, std::vector"
    )
    assert pseudonymize_text(text, CyclicPermutation(KEY)) == (text, [])


@pytest.mark.parametrize("unit", ["1", "a.", "1 ", "a@", "token=", "f"])
def test_long_adversarial_input_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    replaced(f"password={unit * 100_000} 7")
    assert time.process_time() - start_time < 20


def test_pseudonymization_preserves_rows_and_columns_without_shuffle(spark):
    long_text = f"{generate_text(1, 30_000)} ann@example.com"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (50, "ann@example.com"),
        (50, "ann@example.com"),
    ]
    docs = documents(spark, rows)
    pseudonymized_df = pseudonymize(docs, KEY)
    result = pseudonymized_df.collect()
    assert pseudonymized_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in result] == [
        (doc_id, text and replaced(text)) for doc_id, text in rows
    ]
    assert [len(row.findings) for row in result] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        1,
        1,
    ]
    assert "Exchange" not in executed_plan(pseudonymized_df)
    assert [
        (row.doc_id, row.text)
        for row in depseudonymize(pseudonymized_df, KEY).collect()
    ] == rows
    assert pseudonymize(documents(spark, []), KEY).collect() == []
