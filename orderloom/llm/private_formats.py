"""Detection, validation and format-preserving pseudonymization for each PII format."""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from orderloom.llm.feistel import CyclicPermutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Longer values, such as signed tokens, are permuted in chunks of this many characters.
CHUNK_SIZE = 256


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern and its replacement function.

    ``replace`` returns the pseudonym for a match's ``value`` group, or None if validation fails.
    """

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, CyclicPermutation], str | None]


def _get_alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block, such as a to z.

    For a non-alphanumeric character, return only that character.
    """
    if not character.isalnum():
        return character
    category = unicodedata.category(character)
    block_start = ord(character) & ~0x7F
    block_chars = map(chr, range(block_start, block_start + 0x80))
    return "".join(
        char for char in block_chars if unicodedata.category(char) == category
    )


def _permute(
    text: str,
    cycle: CyclicPermutation,
    tweak: str,
    alphabet_fn: Callable[[str], str] = _get_alphabet,
) -> str:
    alphabets = {character: alphabet_fn(character) for character in set(text)}
    chunks = (
        text[start : start + CHUNK_SIZE] for start in range(0, len(text), CHUNK_SIZE)
    )
    return "".join(
        "".join(cycle.symbols(chunk, [*map(alphabets.get, chunk)], tweak))
        for chunk in chunks
    )


def _cycle_walk(value, permute: Callable, is_valid: Callable):
    """Apply ``permute`` until the result is valid, giving a permutation of the valid values."""
    while not is_valid(value := permute(value)):
        pass
    return value


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(
    template: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), template)


def _permute_preserving_case(text: str, cycle: CyclicPermutation, tweak: str) -> str:
    permuted = _permute(
        re.sub("[A-Z]", lambda match: match[0].lower(), text), cycle, tweak
    )
    return "".join(
        new.upper() if "A" <= old <= "Z" else new for old, new in zip(text, permuted)
    )


def _permute_hex(text: str, cycle: CyclicPermutation, tweak: str) -> str:
    def get_hex_alphabet(character: str) -> str:
        return hex_digits if character in hex_digits else character

    hex_digits = "0123456789ABCDEF" if text.isupper() else "0123456789abcdef"
    return _cycle_walk(
        text,
        lambda value: _permute(value, cycle, tweak, get_hex_alphabet),
        lambda value: value.isupper() == text.isupper(),
    )


def _pseudonymize_secret(match: re.Match, cycle: CyclicPermutation) -> str | None:
    is_hex = re.compile("[0-9a-f]+|[0-9A-F]+").fullmatch
    value = match["value"]
    if is_hex(value):
        return _permute_hex(value, cycle, "secret")
    # A value with no digits is likely a word or variable, unless it is quoted or has a key prefix.
    if not _extract_digits(value) and not match.groupdict().get("quote", True):
        return None
    return _cycle_walk(
        value,
        lambda text: _permute(text, cycle, "secret"),
        lambda text: not is_hex(text),
    )


def _pseudonymize_email(match: re.Match, cycle: CyclicPermutation) -> str:
    mailbox = _permute_preserving_case(match["mailbox"], cycle, "mailbox")
    return f"{mailbox}@{_permute_preserving_case(match['host'], cycle, 'host')}{match['ending']}"


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_iban(match: re.Match, cycle: CyclicPermutation) -> str | None:
    value = match["value"]
    # The pattern may have matched a trailing word or number as an extra IBAN group.
    while len(compact := value.replace(" ", "")) >= 15:
        country = compact[:2]
        check_digits = compact[2:4]
        account = compact[4:]
        if check_digits == _compute_iban_check_digits(country, account):
            account = _permute(account, cycle, "iban")
            pseudonym = _fill_template(
                value,
                country + _compute_iban_check_digits(country, account) + account,
                "[^ ]",
            )
            return pseudonym + match["value"][len(value) :]
        value = value.rpartition(" ")[0]
    return None


def _compute_luhn_check_digit(digits: str) -> int:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[::-2])
    return -(doubled_sum + sum(map(int, digits[-2::-2]))) % 10


def _pseudonymize_card(match: re.Match, cycle: CyclicPermutation) -> str | None:
    """Pseudonymize a card number, preserving its Luhn validity.

    An invalid 16-digit number may be a mistyped card, so it maps to another invalid number.
    """
    digits = _extract_digits(match["value"])
    checksum_offset = int(digits[-1]) - _compute_luhn_check_digit(digits[:-1])
    if checksum_offset and len(digits) != 16:
        return None
    payload = digits[0] + _permute(digits[1:-1], cycle, "card")
    return _fill_template(
        match["value"],
        f"{payload}{(_compute_luhn_check_digit(payload) + checksum_offset) % 10}",
    )


def _pseudonymize_ssn(match: re.Match, cycle: CyclicPermutation) -> str | None:
    is_valid_ssn = re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match
    if not is_valid_ssn(match["value"]):
        return None
    return _cycle_walk(
        match["value"], lambda value: _permute(value, cycle, "ssn"), is_valid_ssn
    )


def _pseudonymize_phone(match: re.Match, cycle: CyclicPermutation) -> str:
    return _permute(match["value"], cycle, "phone")


def _pseudonymize_ipv4(match: re.Match, cycle: CyclicPermutation) -> str | None:
    octets = match["value"].split(".")
    values = [*map(int, octets)]
    alphabets = [OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if not all(value in alphabet for value, alphabet in zip(values, alphabets)):
        return None
    return ".".join(map(str, cycle.symbols(values, alphabets, "ipv4")))


def _pseudonymize_ipv6(match: re.Match, cycle: CyclicPermutation) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return _permute_hex(match["value"], cycle, "ipv6")


def _pseudonymize_mac_address(match: re.Match, cycle: CyclicPermutation) -> str:
    return _permute_hex(match["value"], cycle, "mac")


def _pseudonymize_date(match: re.Match, cycle: CyclicPermutation) -> str | None:
    def permute_date(value: date) -> date:
        num_days = (LAST_DAY - FIRST_DAY).days + 1
        return FIRST_DAY + timedelta(
            cycle.number((value - FIRST_DAY).days, num_days, "date")
        )

    has_month_name = match["month"] in MONTHS
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        date_value = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    # A date like 12/25/2020 is unambiguously month-first; its pseudonym must not parse as day-first.
    is_month_first = not has_month_name and match.start("month") == match.start()
    date_value = _cycle_walk(
        date_value,
        permute_date,
        lambda candidate: candidate.day > 12 or not is_month_first,
    )

    width = 1 if has_month_name else min(len(match["day"]), len(match["month"]))
    fields = {
        "year": str(date_value.year),
        "month": (
            MONTHS[date_value.month - 1]
            if has_month_name
            else f"{date_value.month:0{width}}"
        ),
        "day": f"{date_value.day:0{width}}",
    }
    ordered_fields = [fields[name] for name in sorted(fields, key=match.start)]
    return _fill_template(match["value"], ordered_fields, "[0-9]+|[A-Za-z]+")


def _build_format(
    kind: str,
    replace: Callable[[re.Match, CyclicPermutation], str | None],
    value_pattern: str,
    prefix_pattern: str = r"(?<!\d)(?<!\d\.)",
    suffix_pattern: str = r"(?!\.?\d)",
) -> PiiFormat:
    """Build a PII format that, by default, does not match inside a longer or dotted number."""
    pattern = f"{prefix_pattern}(?P<value>{value_pattern}){suffix_pattern}".replace(
        r"\d", "[0-9]"
    )
    return PiiFormat(kind, re.compile(pattern), replace)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"
_DATES = (
    rf"{_YEAR}(?P<mark>[-/.]){_MONTH}(?P=mark){_DAY}",
    rf"{_DAY}(?P<mark>[-/.]){_MONTH}(?P=mark){_YEAR}",
    rf"{_MONTH}(?P<mark>[-/.]){_DAY}(?P=mark){_YEAR}",
    rf"{_DAY} {_MONTH_NAME} {_YEAR}",
    rf"{_MONTH_NAME} {_DAY},? {_YEAR}",
)
_SECRET_NAMES = "password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk_live_"
_EMAIL = r"(?P<mailbox>[\w.%+-]++)@(?P<host>(?:[\w-]{1,63}\.){1,8})(?P<ending>[^\W_0-9]{2,24})"
_SECRET_ASSIGNMENT = rf"""(?i:{_SECRET_NAMES})["']? ?[=:] ?(?P<quote>["']?)"""
_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
_HEX_START = r"(?i)(?<![\w:])"
_HEX_END = r"(?!:?\w)"

# In order of precedence: text replaced by one format is skipped by later formats.
PII_FORMATS = (
    _build_format("email", _pseudonymize_email, _EMAIL, r"(?<![\w.%+-])", ""),
    _build_format(
        "secret",
        _pseudonymize_secret,
        "[A-Za-z0-9_-]{16,}",
        rf"\b(?:{_KEY_PREFIXES})",
        "",
    ),
    _build_format(
        "secret", _pseudonymize_secret, r"[\w+/@!~-]{7,}\w", _SECRET_ASSIGNMENT, ""
    ),
    _build_format("iban", _pseudonymize_iban, _IBAN, r"\b", r"\b"),
    _build_format(
        "mac_address",
        _pseudonymize_mac_address,
        "(?:[0-9a-f]{2}:){5}[0-9a-f]{2}",
        _HEX_START,
        _HEX_END,
    ),
    _build_format(
        "ip_address",
        _pseudonymize_ipv6,
        "[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7}",
        _HEX_START,
        _HEX_END,
    ),
    _build_format("ip_address", _pseudonymize_ipv4, r"\d{1,3}(?:\.\d{1,3}){3}"),
    _build_format(
        "phone", _pseudonymize_phone, r"(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-. ]\d{4}"
    ),
    _build_format("card", _pseudonymize_card, r"(?<!\+)\d{13,19}"),
    _build_format(
        "card", _pseudonymize_card, r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    ),
    _build_format("social_security", _pseudonymize_ssn, r"\d{3}-\d\d-\d{4}"),
    *(_build_format("date", _pseudonymize_date, pattern) for pattern in _DATES),
    _build_format(
        "phone", _pseudonymize_phone, r"(?:[ ().-]{0,2}\d){7,14}", r"(?<!\w)\+[1-9]"
    ),
)

# Every PII match contains this pattern, so text without it can be skipped.
PII_PREFILTER_PATTERN = f"[0-9@=:]|{_KEY_PREFIXES}"
