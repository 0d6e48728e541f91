"""Tests for column expressions, using synthetic and deliberately malformed input."""

from datetime import date, datetime

import pytest

from galeworks.functions import clock, numbers, text
from galeworks.functions.clock import Month
from galeworks.runtime import create_small_df
from tests.building import INF, NAN


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression("x")).collect()]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_decimal_comma_accepts_only_finite_decimals(spark):
    invalid = [
        None,
        "",
        " ",
        "n/d",
        "NaN",
        "Infinity",
        "1.234,5",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "٣",
    ]
    valid = {"100,5": 100.5, "\t-2.\xa0": -2.0, "+,5e1": 5.0, "7\n": 7.0}
    assert_evaluates_to(
        spark, numbers.parse_decimal_comma, valid | dict.fromkeys(invalid)
    )


def test_parse_grouped_decimal_strips_dots_only_when_comma_is_present(spark):
    cases = {
        "4.500,00": 4500.0,
        "4500.00": 4500.0,
        " 4.500 ": 4.5,
        "1,2,3": None,
        None: None,
    }
    assert_evaluates_to(spark, numbers.parse_grouped_decimal, cases)


def test_null_and_non_finite_values_are_not_clipped_to_zero(spark):
    values = [None, NAN, -INF, -1.0, 0.5, 3.0]
    clipped = evaluate(
        spark,
        lambda x: numbers.clip_to_unit(numbers.finite_or_null(x)),
        values,
        "double",
    )
    assert clipped == [None, None, None, 0.0, 0.5, 1.0]


def test_normalized_key_trims_unicode_whitespace_and_keeps_accents(spark):
    assert_evaluates_to(
        spark, text.normalized_key, {" sertão do sul\t\n": "SERTÃO DO SUL", "\xa0": ""}
    )


def test_parse_iso_instant_with_and_without_utc_offset(spark):
    invalid = [
        "2026-02-30T00:00:00",
        "2026-10-01T24:00:00",
        "2026-10-01 00:00:00",
        "soon",
        None,
    ]
    cases = {
        "2026-10-04T02:30:00": datetime(2026, 10, 4, 2, 30),
        "2026-10-01T00:00:00Z": datetime(2026, 10, 1),
        "2026-10-01T00:00:00-03:00": datetime(2026, 10, 1, 3),
        "2026-10-01T00:00:00+05:30": datetime(2026, 9, 30, 18, 30),
        "2026-10-01T00:00:00-00:30": datetime(2026, 10, 1, 0, 30),
        "2026-10-01T00:00:00Z\n": None,
    }
    assert_evaluates_to(spark, clock.parse_iso_instant, cases | dict.fromkeys(invalid))


def test_parse_day_accepts_day_first_and_iso_formats(spark):
    valid = {" 03/02/2026": date(2026, 2, 3), "2026-03-02": date(2026, 3, 2)}
    assert_evaluates_to(
        spark,
        clock.parse_day,
        valid | dict.fromkeys(["31/02/2026", "3/2/2026", "2026-03", ""]),
    )


def test_local_day_respects_time_zone_and_historical_dst(spark):
    cases = {
        datetime(2026, 9, 1, 2, 59): date(2026, 8, 31),
        datetime(2026, 9, 1, 3): date(2026, 9, 1),
        datetime(2018, 12, 1, 2): date(2018, 12, 1),
    }
    assert_evaluates_to(spark, clock.local_day, cases, "timestamp_ntz")


def test_month_bounds_and_arithmetic():
    september = Month.parse("2026-09")
    assert september.start == datetime(2026, 9, 1, 3)
    assert september.last_hour == datetime(2026, 10, 1, 2)
    assert (september.shifted(4), september.shifted(-24)) == (
        Month(2027, 1),
        Month(2024, 9),
    )


@pytest.mark.parametrize("month", [0, 13])
def test_out_of_range_month_is_rejected(month):
    with pytest.raises(ValueError, match="between 1 and 12"):
        Month(2026, month)


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{'a': 1}",
        '[{"a": 1}]',
        "{},{}",
        "",
        None,
    ]
    cases = {' {"a": 1}\n': True, "{}": True} | dict.fromkeys(invalid, False)
    assert_evaluates_to(
        spark, lambda x: text.parse_json_object(x, "a int").isNotNull(), cases
    )


def test_epoch_seconds_ignores_session_time_zone_and_dst_gap(spark):
    cases = {
        datetime(1970, 1, 1): 0,
        datetime(1969, 12, 31, 23, 59, 58, 500_000): -1,
        datetime(2026, 10, 4, 2, 30, 0, 999_999): 1_791_081_000,
        None: None,
    }
    assert_evaluates_to(spark, clock.epoch_seconds, cases, "timestamp_ntz")
