"""Unit tests for the column functions, using synthetic values."""

import string
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from orderloom.functions import dates, keys, money, numbers, text
from tests.builders import at, make_dataframe
from tests.compare import rows

CLEANER_CASES = {
    text.title_case: {
        "GOLD": "Gold",
        "mary-jane o'NEIL": "Mary-Jane O'neil",
        "toys/games & more": "Toys/Games & More",
        " a - b\tc\nd_e ": " A - B\tC\nD_E ",
        "ÅSA öberg—ek": "Åsa Öberg—ek",
        "3rd (x).": "3rd (X).",
        "": "",
    },
    text.to_code: {"Mobile App": "mobile_app", " In-Store": "_in-store"},
    text.trimmed_upper: {" xa ": "XA", "\txa": "\tXA"},
    text.clean_phone: {
        "+1 (202) 555-0143": "2025550143",
        "123": "123",
        "n/a": "",
        "١٢3": "3",
    },
    text.parse_flag: {
        " Yes ": True,
        "y": True,
        "1": True,
        "no": False,
        "": False,
        None: False,
    },
    text.is_email: {
        "a.b@mail.example": True,
        "a@b": False,
        "a@b.test\n": False,
        "é@b.test": False,
    },
    numbers.parse_double: {
        " -1.5 ": -1.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1E2": 100.0,
        **dict.fromkeys(
            ["$5", "1,000", "NaN", "Infinity", "10d", "0x1", "\t1", "1e999", ".", ""]
        ),
    },
    numbers.parse_whole: {
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        "1e3": 1000,
        "9223372036854775807": 2**63 - 1,
        f"0.{'0' * 10_000}25e10001": 3,
        **dict.fromkeys(
            ["1e-10000", "0e10000", "1e-999999999", "-1e-99999999999999999999"], 0
        ),
        **dict.fromkeys(["9223372036854775808", "two", "1e999999999"]),
    },
    numbers.parse_money: {
        "$1,299.50": Decimal("1299.50"),
        " $ -1.005": Decimal("-1.01"),
        "1.23456789E7": Decimal("12345678.90"),
        **dict.fromkeys(["EUR 5", "12345678901", "9999999999.995", "1 000"]),
    },
    money.clean_quantity: {"0": None, "0.4": None, "2.5": 3, "-1": -1},
    money.clean_discount: {"60": 60.0, "60.01": None, "-10": -10.0, "15%": None},
    dates.parse_date: {
        "05/01/2024": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        "1500-02-28": date(1500, 2, 28),
        **dict.fromkeys(
            ["5/1/2024", "31/02/2024", " 2024-01-05", "2024-01-05 00:00", "2024-01"]
        ),
    },
    dates.parse_timestamp: {
        "31/01/2024 17:05:09": at("2024-01-31 17:05:09"),
        "1/2/2024 3:4:5": at("2024-02-01 03:04:05"),
        **dict.fromkeys(
            ["1/2/2024 24:00:00", "1/2/2024 0:0:60", "1/2/24 0:0:0", "1/2/2024"]
        ),
    },
}


@pytest.mark.parametrize("cleaner", CLEANER_CASES, ids=lambda cleaner: cleaner.__name__)
def test_cleaner(spark, cleaner):
    expected = {None: None, **CLEANER_CASES[cleaner]}
    input_df = make_dataframe(spark, "text string", [(value,) for value in expected])
    assert dict(rows(input_df.select("text", cleaner(F.col("text"))))) == expected


def test_cleaners_accept_custom_options(spark):
    cleaned_df = spark.range(1).select(
        dates.parse_date(F.lit("01/31/2024"), day_first=False),
        dates.parse_timestamp(F.lit("1/31/2024 9:00:00"), day_first=False),
        money.clean_discount(F.lit("75"), limit=80),
        text.join_tags(F.lit(["a", "b"]), separator="|"),
        text.parse_flag(F.lit("Ja"), true_words=["ja"]),
    )
    assert rows(cleaned_df) == [
        (date(2024, 1, 31), at("2024-01-31 09:00"), 75.0, "a|b", True)
    ]


def test_title_case_capitalizes_after_ascii_whitespace_and_punctuation_except_apostrophe(
    spark,
):
    delimiters = set(string.whitespace + string.punctuation) - {"'"}
    characters = [chr(code) for code in range(1, 128) if not chr(code).isupper()]
    input_df = make_dataframe(
        spark, "text string", [(f"a{char}b",) for char in characters]
    )
    assert rows(input_df.select(text.title_case(F.col("text")))) == [
        (f"A{char}B" if char in delimiters else f"A{char}b",) for char in characters
    ]


def test_divide_and_round_avoids_double_rounding(spark):
    dividends = [
        "1.005",
        "-1.005",
        "3.014999",
        "1004999.999999",
        "0",
        "2",
        "123456789012345678.9",
    ]
    cases = [
        (Decimal(dividend), divisor)
        for dividend in dividends
        for divisor in (1, 3, 10**6)
    ]
    operands_df = make_dataframe(
        spark, "a decimal(38,6), b bigint", [*cases, (Decimal(1), 0)]
    )
    actual = rows(
        operands_df.withColumn(
            "quotient", numbers.divide_and_round(F.col("a"), F.col("b"))
        )
    )
    with localcontext(prec=60):
        for a, b, quotient in actual:
            expected = (
                float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) if b else None
            )
            assert quotient == expected


def test_margin_uses_decimal_arithmetic(spark):
    expected = {
        (200.0, 150.0): 25.0,
        (200.0, 175.31): 12.35,
        (-8.0, 6.0): 175.0,
        (4e20, 1e20): 75.0,
        (0.0, 5.0): None,
        (5.0, None): None,
    }
    prices_df = make_dataframe(spark, "list double, cost double", expected)
    margins_df = prices_df.withColumn(
        "margin", money.margin_pct(F.col("list"), F.col("cost"))
    )
    assert {
        (price, cost): margin for price, cost, margin in rows(margins_df)
    } == expected


def test_sum_if_distinguishes_no_matches_from_null_amounts(spark):
    lines_df = make_dataframe(
        spark,
        "kind string, paid boolean, amount bigint",
        [
            ("none paid", False, 5),
            ("unknown", True, None),
            ("some", True, 2),
            ("some", None, 3),
        ],
    )
    paid, amount = F.col("paid"), F.col("amount")
    sums_df = lines_df.groupBy("kind").agg(
        money.sum_if(paid, amount), money.sum_if(paid, amount, 0)
    )
    assert rows(sums_df) == [
        ("none paid", None, 0),
        ("some", 2, 2),
        ("unknown", None, None),
    ]


def test_net_revenue_sums_without_floating_point_error(spark):
    lines_df = make_dataframe(
        spark, "net_amount double", [(0.1,), (0.2,), (-0.3,), (None,)]
    )
    assert rows(lines_df.agg(money.net_revenue())) == [(0.0,)]


def test_hash_keys_preserve_null_positions(spark):
    input_df = make_dataframe(
        spark, "a string, b string, c decimal(12,2)", [("é", None, Decimal("0.5"))]
    )
    hash_inputs = ("é||0.50", f"é-{keys.NULL_KEY_PLACEHOLDER}")
    assert rows(
        input_df.select(keys.row_key("a", "b", "c"), keys.surrogate_key("a", "b"))
    ) == [tuple(md5(value.encode()).hexdigest() for value in hash_inputs)]


def test_time_functions_ignore_session_time_zone_dst(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = dates.parse_timestamp(F.lit("10/03/2024 02:30:00"))
    midnight = dates.timestamp(at("2024-03-10"))
    hour = timedelta(hours=1)
    result_df = session.range(1).select(
        dates.hour_start(dst_gap_time),
        dates.hours_between(midnight, dst_gap_time),
        dates.time_bucket(dst_gap_time, hour) - dates.time_bucket(midnight, hour),
    )
    assert rows(result_df) == [(at("2024-03-10 02:00"), 2.5, 2)]
