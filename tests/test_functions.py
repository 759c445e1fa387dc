import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterbook.functions import numbers, periods, times
from meterbook.functions.periods import Month
from meterbook.session import create_local_df
from tests.support import override_conf


def evaluate_expression(spark, values, data_type, expression):
    df = create_local_df(spark, [(value,) for value in values], {"x": data_type})
    return [row[0] for row in df.select(expression).collect()]


def round_to_cents(amount: float) -> Decimal:
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_amount_rounding_matches_decimal_half_up(spark):
    rng = random.Random(1)
    ties = [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(1, 10)
        for _ in range(150)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    amounts = [
        sign * a
        for a in [0.0, 1e-9, 1.005, 99999999.994, *ties, *near_ties]
        for sign in (1, -1)
    ]
    expected = [round_to_cents(amount) for amount in amounts]
    assert (
        evaluate_expression(spark, amounts, "double", numbers.round_to_decimal("x"))
        == expected
    )
    assert evaluate_expression(spark, amounts, "double", numbers.cents("x")) == [
        e * 100 for e in expected
    ]


def test_cents_handles_decimals_and_nulls(spark):
    amounts = [Decimal("0.29"), Decimal("-1.15"), Decimal("99999999.99"), None]
    actual = evaluate_expression(spark, amounts, "decimal(10,2)", numbers.cents("x"))
    assert actual == [29, -115, 10**10 - 1, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_from_cents_raises_only_when_precision_is_exceeded(spark, ansi):
    with override_conf(spark, "spark.sql.ansi.enabled", ansi):
        largest = evaluate_expression(
            spark, [2**63 - 1], "bigint", numbers.from_cents("x")
        )
        assert largest == [Decimal("92233720368547758.07")]
        with pytest.raises(PySparkException):
            evaluate_expression(spark, [10**12], "bigint", numbers.from_cents("x", 12))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", [99999999.995, -1e300, math.inf])
def test_amount_overflow_raises_regardless_of_ansi_mode(spark, ansi, amount):
    with override_conf(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        PySparkException
    ):
        evaluate_expression(spark, [amount], "double", numbers.round_to_decimal("x"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_conversion_rounds_half_even_and_raises_on_overflow(spark, ansi):
    with override_conf(spark, "spark.sql.ansi.enabled", ansi):
        values = [0.5, 1.5, 1.7, 2.5, -0.5, -1.5, None]
        assert evaluate_expression(spark, values, "double", numbers.whole("x")) == [
            0,
            2,
            2,
            2,
            0,
            -2,
            None,
        ]
        with pytest.raises(PySparkException):
            evaluate_expression(spark, [3e9], "double", numbers.whole("x"))


def test_divide_rounded_avoids_double_rounding(spark):
    pairs = [
        (1, 2),
        (-1, 2),
        (1, -2),
        (10_000, 20_001),
        (2**62 + 1, 2),
        (2**62 - 1, 2**63 - 1),
    ]
    df = create_local_df(
        spark, [*pairs, (1, 0), (None, 1)], {"a": "bigint", "b": "bigint"}
    )
    exact_quotients = [Fraction(a, b) for a, b in pairs]
    expected = [
        math.floor(abs(q) + Fraction(1, 2)) * (1 if q > 0 else -1)
        for q in exact_quotients
    ]
    actual = [row[0] for row in df.select(numbers.divide_rounded("a", "b")).collect()]
    assert actual == [*expected, None, None]


def test_percentage_does_not_overflow_near_bigint_limit(spark):
    result = evaluate_expression(
        spark, [9 * 10**18], "bigint", numbers.percentage("x div 8", "x")
    )
    assert result == [Decimal("12.50")]


def test_durations_use_wall_clock_time_across_dst_transition(spark):
    trip_times = (
        datetime(2024, 3, 10, 1, 50),
        datetime(2024, 3, 10, 3, 10, 0, 999_999),
    )
    schema = dict.fromkeys(["pickup_datetime", "dropoff_datetime"], "timestamp_ntz")
    df = create_local_df(spark, [trip_times], schema)
    durations = df.select(times.duration_seconds(), times.duration_micros()).first()
    assert tuple(durations) == (4800, 4_800_999_999)


def test_utc_conversion_ignores_session_time_zone(spark):
    dst_overlap_time = datetime(2024, 11, 3, 6, 30, tzinfo=UTC)
    expected = [dst_overlap_time.replace(tzinfo=None)]
    assert (
        evaluate_expression(
            spark, [dst_overlap_time], "timestamp", times.to_utc_ntz("x")
        )
        == expected
    )
    eastern_time = dst_overlap_time.astimezone(timezone(timedelta(hours=-5)))
    assert (
        evaluate_expression(
            spark, [0], "int", times.timestamp_ntz_literal(eastern_time)
        )
        == expected
    )


def test_python_and_spark_parse_file_names_identically(spark):
    expected_by_name = {
        "raw_2024_1.parquet": Month(2024, 1),
        "raw_2024_10.parquet": Month(2024, 10),
        "raw_2024_01.parquet": None,
        "raw_2024_13.parquet": None,
        "raw_0999_1.parquet": None,
        "raw_2024_1.parquet\n": None,
        "raw_2024_1xparquet": None,
    }
    assert {
        name: Month.of_file(f"/a_1/raw_2_3/{name}") for name in expected_by_name
    } == expected_by_name
    month_expr = F.when(
        periods.is_landing_file_name("x"),
        F.array(*periods.parse_file_month("x").values()),
    )
    actual = evaluate_expression(spark, expected_by_name, "string", month_expr)
    assert [parts and Month(*parts) for parts in actual] == list(
        expected_by_name.values()
    )
