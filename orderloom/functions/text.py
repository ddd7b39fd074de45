"""Normalisation of free text, codes and boolean flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag values that parse as true.
TRUTHY_VALUES = ("1", "yes", "true", "y")

# Matches a well-formed, lowercase email address.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}"

PHONE_DIGITS = 10

# ASCII whitespace and punctuation, excluding space and apostrophe. They are listed explicitly
# because Java matches a plain list of characters twice as fast as named classes or ranges.
_WORD_BREAK = r'([\t\n\x0B\f\r!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~])'


def trimmed_lower(text: Column) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def trimmed_upper(text: Column) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def title_case(text: Column) -> Column:
    """Capitalise each word, so that ``mary-jane o'neil`` becomes ``Mary-Jane O'neil``.

    Spark's ``initcap`` starts words after spaces only, so every other word break is followed by a
    space for the length of that call.
    """
    lower = F.lower(text)
    spaced = F.regexp_replace(lower, _WORD_BREAK, "$1 ")
    rejoined = F.regexp_replace(F.initcap(spaced), _WORD_BREAK + " ", "$1")
    return F.when(text.rlike(_WORD_BREAK), rejoined).otherwise(F.initcap(lower))


def trimmed_title(text: Column) -> Column:
    """Trim spaces and convert to title case."""
    return title_case(F.trim(text))


def to_code(text: Column) -> Column:
    """Lowercase and replace spaces with underscores: ``Web Shop`` becomes ``web_shop``."""
    return F.lower(F.replace(text, F.lit(" "), F.lit("_")))


def clean_phone(text: Column) -> Column:
    """Return the last ten digits of a phone number, or all digits if there are fewer."""
    return F.substring(
        F.regexp_replace(text, "[^0-9]+", ""), -PHONE_DIGITS, PHONE_DIGITS
    )


def is_email(text: Column) -> Column:
    """Check whether the entire string is a well-formed email address. Nulls propagate."""
    return text.rlike(rf"\A{EMAIL_PATTERN}\z")


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def parse_flag(text: Column, true_words: Sequence[str] = TRUTHY_VALUES) -> Column:
    """Check whether the trimmed, lowercased value is in ``true_words``. Null parses as false."""
    return is_true(trimmed_lower(text).isin(*true_words))


def join_tags(tags: Column, separator: str = ", ") -> Column:
    """Join array elements into one string, treating null elements as empty strings."""
    return F.array_join(tags, separator, "")
