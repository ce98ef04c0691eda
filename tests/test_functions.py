"""Test edge cases in column expressions and date arithmetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    sum_columns,
    count_non_null,
    fingerprint,
    indicator,
)
from tallyhouse.functions.dates import (
    end_of_month,
    parse_iso_date,
    month_index,
    shift_month_end,
    to_utc_date,
)
from tallyhouse.functions.lists import (
    collect_distinct,
    expand_value_counts,
    collect_value_counts,
)
from tallyhouse.functions.money import to_cents, convert_currency, from_cents
from tallyhouse.functions.ratios import percent_change, relative_change
from tallyhouse.functions.text import normalize_key_part, parse_yes_no
from tallyhouse.periods import (
    as_date,
    month_end,
    month_ends,
    month_number,
    trailing_year_start,
)
from tests.support import override_spark_conf


def evaluate(spark, schema, rows, expression):
    """Evaluate the expression over the input rows and return the results in order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark, ansi):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
        "",
        None,
    ]
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_dates = evaluate(
            spark, "text string", ["2024-02-29", *invalid_dates], parse_iso_date("text")
        )
    assert parsed_dates == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_month_arithmetic_matches_between_spark_and_python(spark):
    dates = [date(2023, 2, 28), date(2024, 2, 1), date(2024, 12, 31), date(1999, 1, 15)]
    assert evaluate(spark, "day date", dates, month_index("day")) == list(
        map(month_number, dates)
    )
    assert evaluate(spark, "day date", dates, end_of_month(month_index("day"))) == list(
        map(month_end, dates)
    )
    assert evaluate(spark, "day date", dates, shift_month_end("day", 12)) == [
        month_end(day, 12) for day in dates
    ]
    assert month_ends("2023-12-05", "2024-02-01") == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_day_based_trailing_year_excludes_oldest_month_end_across_leap_day():
    assert trailing_year_start(date(2023, 12, 31)) == date(2022, 12, 31)
    assert trailing_year_start(date(2024, 12, 31)) == date(2024, 1, 1)
    assert trailing_year_start(date(2024, 12, 31), calendar_months=True) == date(
        2023, 12, 31
    )


@pytest.mark.parametrize("text", ["20241231", "2024-W01-1", "2024-02-30", "31/12/2024"])
def test_as_date_rejects_invalid_dates_and_unsupported_formats(text):
    with pytest.raises(ValueError):
        as_date(text)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    ]
    with override_spark_conf(
        spark, {"spark.sql.session.timeZone": "America/Vancouver"}
    ):
        assert evaluate(spark, "at timestamp", timestamps, to_utc_date("at")) == [
            date(2024, 1, 1),
            date(1969, 12, 31),
        ]


def test_cents_round_trip_preserves_amounts(spark):
    amounts = [0.29, -0.07, 1.1, 8_999_999_999_999.99, None]
    assert evaluate(spark, "amount double", amounts, to_cents("amount")) == [
        29,
        -7,
        110,
        899_999_999_999_999,
        None,
    ]
    assert (
        evaluate(spark, "amount double", amounts, from_cents(to_cents("amount")))
        == amounts
    )


def test_converted_amounts_preserve_fractional_cents_and_sum_exactly(spark):
    rows = [(0.1, 0.813614), (0.2, 0.813614), (-0.3, 0.813614)]
    converted = convert_currency(to_cents("amount"), "rate")
    assert evaluate(spark, "amount double, rate double", rows, converted)[0] == Decimal(
        "8.13614"
    )
    assert evaluate(spark, "amount double, rate double", rows, F.sum(converted)) == [0]


def test_convert_currency_supports_large_and_high_precision_rates(spark):
    rows = [
        (12.34, 1e7),
        (5e10, 1 / 1.35),
        (-3.0, -123.456),
        (1.0, 1e-15),
        (1.0, None),
        (None, 1e7),
    ]
    expected = [
        1234 * 10**7,
        5 * 10**12 * Decimal(repr(1 / 1.35)),
        Decimal("37036.8"),
        Decimal("1e-13"),
        None,
        None,
    ]
    assert (
        evaluate(
            spark,
            "amount double, rate double",
            rows,
            convert_currency(to_cents("amount"), "rate"),
        )
        == expected
    )


def test_change_ratios_are_null_for_zero_or_null_baseline(spark):
    rows = [(150, 100), (50, -100), (1, 0), (0, 0), (None, 5), (5, None)]
    assert evaluate(spark, "a long, b long", rows, relative_change("a", "b")) == [
        0.5,
        -1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, "a long, b long", rows[:3], percent_change("a", "b")) == [
        50.0,
        -150.0,
        None,
    ]


def test_row_wise_helpers_handle_nulls(spark):
    rows = [(1, 2), (1, None), (None, None)]
    assert evaluate(spark, "a int, b int", rows, sum_columns("ab")) == [3, None, None]
    assert evaluate(spark, "a int, b int", rows, count_non_null("ab")) == [2, 1, 0]
    assert evaluate(spark, "a int, b int", rows, indicator(F.col("b") > 0)) == [1, 0, 0]


def test_text_helpers_normalize_case_and_trim_spaces_but_not_tabs(spark):
    labels = ["  ÉPARGNE ", "term\t", "", None]
    assert evaluate(spark, "text string", labels, normalize_key_part("text")) == [
        "épargne",
        "term\t",
        "",
        "default_value",
    ]
    flags = [" Yes ", "y", "1", "NO", "0", "y\t", "?", "", None]
    assert evaluate(spark, "text string", flags, parse_yes_no("text")) == [
        1,
        1,
        1,
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_list_aggregations_sort_by_code_point_and_skip_nulls(spark):
    rows = [("😀", 1), ("Ａ", 2), ("a", 1), ("B", 3), (None, 4)]
    assert evaluate(spark, "name string, n long", rows, collect_distinct("name")) == [
        ["B", "a", "Ａ", "😀"]
    ]
    assert evaluate(
        spark,
        "name string, n long",
        rows,
        expand_value_counts(collect_value_counts("name", "n")),
    ) == [list("BBBaＡＡ😀")]


def test_fingerprint_distinguishes_same_value_in_different_columns(spark):
    columns = [f"column {index}" for index in range(20)]
    rows = [
        tuple("x" if index == non_null_index else None for index in range(20))
        for non_null_index in range(21)
    ]
    schema = ", ".join(f"`{name}` string" for name in columns)
    fingerprints = evaluate(
        spark, schema, rows + rows[:3], F.struct(*fingerprint(columns))
    )
    assert len(set(fingerprints)) == len(rows)
