"""Tests for the shared column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from fleetlens.functions import clock, kinds, numbers
from tests.fleet import NOW, make_df
from tests.oddities import SKIPPED_HOUR


def evaluate_expression(spark, expression, dtype, values):
    df = (
        make_df(spark, enumerate(values), place="int", x=dtype)
        .orderBy("place")
        .select(expression)
    )
    return [value for (value,) in df.collect()]


def test_timestamps_are_formatted_as_utc_during_session_time_zone_dst_gap(spark):
    assert evaluate_expression(
        spark, clock.format_utc_timestamp("x"), "bigint", [NOW, SKIPPED_HOUR, -1]
    ) == [
        "2026-03-08T20:00:00",
        "2026-03-08T02:30:00",
        "1969-12-31T23:59:59",
    ]


def test_date_conversion_and_rounding_handle_negative_timestamps(spark):
    timestamps = [-1, 0, 86399]
    dates = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]
    assert (
        evaluate_expression(spark, clock.to_utc_date("x"), "bigint", timestamps)
        == dates
    )
    assert evaluate_expression(
        spark, clock.floor_to("x", 300), "bigint", timestamps
    ) == [-300, 0, 86100]
    assert evaluate_expression(
        spark, clock.ceil_to("x", 300), "bigint", timestamps
    ) == [0, 0, 86400]


def test_lookback_uses_calendar_arithmetic():
    end_of_march = NOW + 23 * clock.DAY
    assert clock.lookback_seconds(NOW, 36, "hours") == 36 * 3600
    assert clock.lookback_seconds(NOW, 1, "months") == 28 * clock.DAY
    assert clock.lookback_seconds(end_of_march, 1, "months") == 31 * clock.DAY
    assert clock.lookback_seconds(NOW, 3, "years") == (3 * 365 + 1) * clock.DAY
    with pytest.raises(ValueError, match="unknown unit"):
        clock.lookback_seconds(NOW, 1, "moons")


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    finite = evaluate_expression(spark, numbers.is_finite(col("x")), "double", values)
    assert finite == [True, True, False, False, False, None]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [
        1.005,
        -1.005,
        12.344999999999999,
        12.3449999996,
        100.005 - 100,
        0.0,
        1e19,
    ]
    rounded = evaluate_expression(
        spark, numbers.round_with_tolerance("x"), "double", values
    )
    assert rounded == [1.01, -1.01, 12.35, 12.34, 0.01, 0.0, 1e19]


def test_metric_kind_returns_first_match(spark):
    names = [
        "Available disk",
        "cpu MEMORY",
        "vCPUs",
        "Datagram",
        "Offset",
        "Uptime",
        "",
    ]
    actual = evaluate_expression(spark, kinds.metric_kind("x"), "string", names)
    assert actual == ["disco", "memoria", "cpu", "memoria", "disco", None, None]


@pytest.mark.parametrize(
    "word", ["disk", "Ó", "a.b", "[x]", "it's", "\\", "^-&", "ß", ""]
)
def test_contains_any_keyword_matches_lowercase_substring_search(spark, word):
    names = ["DIS\N{KELVIN SIGN}", "diſk", "dısk", "MEMÓRIA"]
    names += ["A.B", "axb", "[X]", "IT'S \\", "^-&ß"]
    expected = [word.lower() in name.lower() for name in names]
    assert (
        evaluate_expression(
            spark, kinds.contains_any_keyword("x", [word]), "string", names
        )
        == expected
    )
