"""Tests that compare column expressions with Python's built-in arithmetic, codecs and CSV reader."""

import codecs
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, struct, transform

from lotwise.functions.delimited import quote_field, split_fields, split_records
from lotwise.functions.money import exact_sum, ieee_divide, round_cents, round_whole
from lotwise.functions.parsing import parse_as, parse_day_first_timestamp, parse_float
from lotwise.functions.text import decode_windows_1250, strip
from lotwise.functions.times import (
    detect_dst_issue,
    from_market_time,
    iso_text,
    whole_days_between,
)
from tests.support import by_hand
from tests.support.comparison import collect_rows
from tests.support.rows import column


def evaluate(spark, expr_fn, data_type, values):
    return [
        value
        for (value,) in collect_rows(
            column(spark, data_type, values).select(expr_fn(col("value")))
        )
    ]


def total(spark, amounts, num_partitions=3):
    return (
        column(spark, "double", amounts)
        .repartition(num_partitions)
        .agg(exact_sum(col("value")))
        .first()[0]
    )


def test_rounding_is_half_to_even_on_the_binary_value(spark):
    amounts = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    assert evaluate(spark, round_cents, "double", amounts) == [
        round(amount * 100) / 100 for amount in amounts
    ]
    assert list(map(str, evaluate(spark, round_whole, "double", [2.5, 3.5, -0.4]))) == [
        "2.0",
        "4.0",
        "0.0",
    ]


def test_division_by_zero_returns_infinity_or_nan(spark):
    quotients = evaluate(
        spark, lambda x: ieee_divide(x, lit(0)), "double", [1.0, -1.0, 0.0, None]
    )
    assert list(map(str, quotients)) == ["inf", "-inf", "nan", "None"]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.decimals(-(10**6), 10**6, places=8), min_size=5, max_size=60),
    st.integers(1, 5),
)
def test_exact_sum_matches_decimal_arithmetic(spark, amounts, num_partitions):
    assert total(spark, map(float, amounts), num_partitions) == float(
        sum(amounts, Decimal(0))
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([None], 0.0),
        ([0.1] * 10, 1.0),
        ([4e12 + 0.25, 0.01, -4e12], 0.26),
        ([9.9e12] * 10_000, 9.9e16),
        ([1e25, 0.01, -1e25], 0.01),
        ([2.0**115] * 64, 2.0**121),
        ([1e300, 1.0], 1e300),
        ([1.0, math.inf], math.inf),
        ([math.inf, -math.inf], math.nan),
    ],
)
def test_exact_sum_edge_cases(spark, amounts, expected):
    assert str(total(spark, amounts)) == str(expected)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "bigint",
            {"+07": 7, "-9223372036854775808": -(2**63)},
            ["1.0", " 1", "1\n", "9223372036854775808", "١"],
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "2.": 2.0, "1E-2": 0.01},
            ["1d", "0x1p3", "NaN", "1e999", ".", "1,5", "1e"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025-01-01 ", "0000-01-01", "2025"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "true "]),
        (
            "timestamp_ntz",
            {"2025-01-31T09:00:00.5Z": datetime(2025, 1, 31, 9, 0, 0, 500000)},
            [
                "2025-01-31T09:00:00",
                "2025-01-31T24:00:00Z",
                "2025-01-31T09:00:60Z",
                "2025-01-31",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, kind, accepted, refused):
    parsed = evaluate(
        spark,
        lambda text: parse_as(text, kind),
        "string",
        [*accepted, *refused, "", None],
    )
    assert parsed == [*accepted.values(), *[None] * (len(refused) + 2)]


def test_parse_float_accepts_infinity_and_nan(spark):
    texts = [
        "1e999",
        "-1e999",
        "INF",
        "-Infinity",
        "+inf",
        "nan",
        "-NaN",
        "1.5",
        "infinit",
        "na",
        "1d",
        "",
        None,
    ]
    expected = ["inf", "-inf", "inf", "-inf", "inf", "nan", "nan", "1.5", *["None"] * 5]
    assert list(map(str, evaluate(spark, parse_float, "string", texts))) == expected


def test_utc_conversion_matches_zoneinfo_for_every_half_hour_over_four_years(spark):
    def convert_with_zoneinfo(local_time):
        first, second = (
            local_time.replace(tzinfo=ZoneInfo("Europe/Warsaw"), fold=fold)
            for fold in (0, 1)
        )
        if first.utcoffset() == second.utcoffset():
            return str(first.astimezone(timezone.utc).replace(tzinfo=None))
        return "ambiguous" if first.utcoffset() > second.utcoffset() else "skipped"

    def convert_with_spark(local_ts):
        return coalesce(
            detect_dst_issue(local_ts, from_market_time(local_ts)),
            from_market_time(local_ts).cast("string"),
        )

    times = [
        datetime(2023, 1, 1) + timedelta(minutes=30 * step) for step in range(48 * 1461)
    ]
    assert evaluate(spark, convert_with_spark, "timestamp_ntz", times) == list(
        map(convert_with_zoneinfo, times)
    )


def test_parses_market_times_around_dst_transitions(spark):
    expected = {
        "01.04.2025 15:09:10": datetime(2025, 4, 1, 13, 9, 10),
        "1.1.2025 0:0:0": datetime(2024, 12, 31, 23),
        "30.03.2025 01:59:59": datetime(2025, 3, 30, 0, 59, 59),
        "30.03.2025 02:00:00": "skipped",
        "30.03.2025 03:00:00": datetime(2025, 3, 30, 1),
        "25.10.2025 02:30:00": datetime(2025, 10, 25, 0, 30),
        "26.10.2025 01:59:59": datetime(2025, 10, 25, 23, 59, 59),
        "26.10.2025 02:00:00": "ambiguous",
        "26.10.2025 02:59:59": "ambiguous",
        "26.10.2025 03:00:00": datetime(2025, 10, 26, 2),
        "31.02.2025 10:00:00": None,
        "01.02.2025 10:00:60": None,
        "01.02.25 10:00:00": None,
        " 01.02.2025 10:00:00": None,
    }

    def parse_to_utc(text):
        local_ts = parse_day_first_timestamp(text)
        utc_ts = from_market_time(local_ts)
        return struct(
            detect_dst_issue(local_ts, utc_ts).alias("problem"), utc_ts.alias("utc")
        )

    assert [
        r["problem"] or r["utc"]
        for r in evaluate(spark, parse_to_utc, "string", expected)
    ] == list(expected.values())


def test_whole_days_between_counts_complete_24_hour_periods(spark):
    start = lit("2025-01-01 23:00:00").cast("timestamp_ntz")
    ends = [
        datetime(2025, 1, 3, 1),
        datetime(2025, 1, 2, 23),
        datetime(2025, 1, 2, 22, 59, 59, 999999),
    ]
    assert evaluate(
        spark, lambda end: whole_days_between(start, end), "timestamp_ntz", ends
    ) == [1, 1, 0]


def test_iso_text_includes_fractional_seconds_only_when_nonzero(spark):
    times = [datetime(2025, 1, 31, 9), datetime(2025, 1, 31, 9, 0, 0, 120000)]
    assert evaluate(spark, iso_text, "timestamp_ntz", times) == [
        "2025-01-31T09:00:00Z",
        "2025-01-31T09:00:00.12Z",
    ]


def test_strip_trims_only_unicode_whitespace(spark):
    assert evaluate(
        spark, strip, "string", ["\xa0\t a b\u2003\r\n", "\u200ba\x1f"]
    ) == ["a b", "\u200ba\x1f"]


def test_decoding_matches_python_codecs_on_random_bytes(spark):
    # Synthetic bytes, chosen so that surrogates and truncated multibyte sequences are frequent.
    rng = Random(1)
    boms = [b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE]
    alphabet = b"\x00a\x81\x82\xb3\xc5\xd8\xdc\xed\xa0\xfe\xff"
    contents = [
        rng.choice(boms) + bytes(rng.choices(alphabet, k=rng.randrange(7)))
        for _ in range(3000)
    ]
    contents += [
        bytes(range(256)),
        codecs.BOM_UTF16_LE + ("ż\U0001f4c8" * 200_000).encode("utf-16-le"),
    ]
    assert evaluate(spark, decode_windows_1250, "binary", contents) == list(
        map(by_hand.decode, contents)
    )


def test_splitting_matches_csv_module_on_random_text(spark):
    # Synthetic text with stray and unclosed quotes.
    rng = Random(2)
    alphabet = ['"', '"', ";", "\n", "\r\n", "ż", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(4000)]
    texts.append('a;"' + 'x""\n' * 30_000 + '"\n' + "b;c\n" * 50_000)
    actual = evaluate(
        spark,
        lambda text: transform(split_records(text), split_fields),
        "string",
        texts,
    )
    assert actual == list(map(by_hand.csv_records, texts))


def test_quote_field_round_trips_through_split_fields(spark):
    texts = ["plain", " padded ", 'a;"b"', "two\r\nlines", '"', ""]
    assert evaluate(
        spark, lambda text: split_fields(quote_field(text)), "string", texts
    ) == [[text] for text in texts]
