"""Exact arithmetic on money and distances.

Amounts are summed as integer cents in bigints, which is exact and several times faster than
summing decimals. They are converted to decimals only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum precision of a scale-2 decimal that fits in an interval.
_INTERVAL_PRECISION = 14


def isolate_codegen(expression: str) -> Column:
    """Return an equivalent expression that Spark compiles into a separate method.

    Spark inlines all columns of a projection into one method, and the JVM does not JIT-compile
    methods over 8 kB, making them ten times slower. Repeating the expression triggers
    subexpression elimination, which moves it out of that method and evaluates it once.
    """
    return F.expr(f"greatest({expression}, {expression})")


def strict_cast(value: str, data_type: str) -> Column:
    """Cast a value, failing the job if it does not fit the type."""
    error = f"raise_error('a value does not fit {data_type}')"
    return isolate_codegen(
        f"coalesce(try_cast({value} AS {data_type}), if({value} IS NULL, NULL, {error}))"
    )


def whole(value: str, data_type: str = "int") -> Column:
    """Round to an integer using half-even rounding."""
    return strict_cast(f"rint({value})", data_type)


def cents(amount: str) -> Column:
    """Convert an amount to integer cents, rounding its decimal form half away from zero.

    1.005 gives 101 even though its double is just below the midpoint: the amount is compared
    with the double nearest to that midpoint, which is the same value.
    """
    return isolate_codegen(_to_cents_sql(amount))


def from_cents(amount_cents: str, precision: int = 20) -> Column:
    """Convert integer cents to a decimal with two places, failing on overflow."""
    return F.expr(_from_cents_sql(amount_cents, precision))


def round_to_decimal(amount: str) -> Column:
    """Round like ``cents``, to a decimal(10,2). A plain cast would print and parse each double."""
    return isolate_codegen(_from_cents_sql(_to_cents_sql(amount), 10))


def widen_integer(value: str) -> str:
    """Widen an integer expression so that scaling it cannot overflow."""
    return f"cast({value} AS decimal(28,0))"


def divide_rounded(dividend: str, divisor: str) -> Column:
    """Divide integers and round once, half away from zero. Return null if the divisor is 0."""
    return F.expr(_divide_rounded_sql(dividend, divisor))


def mean_amount(total_cents: str, count: str, precision: int = 20) -> Column:
    """Compute the mean amount from a total in cents and a count, to two decimal places."""
    return from_cents(_divide_rounded_sql(total_cents, count), precision)


def percentage(part: str, total: str, precision: int = 20) -> Column:
    """Compute 100 * part / total for two integers, to two decimal places."""
    return mean_amount(f"{widen_integer(part)} * 10000", total, precision)


def _to_cents_sql(amount: str) -> str:
    magnitude = f"abs(double({amount}))"
    floored = f"floor({magnitude} * 100)"
    return f"bigint(signum({amount}) * ({floored} + int({magnitude} >= ({floored} + 0.5D) / 100)))"


def _from_cents_sql(amount_cents: str, precision: int) -> str:
    if precision <= _INTERVAL_PRECISION:
        # Casting an interval to a decimal uses only integer arithmetic and raises on overflow
        # regardless of ANSI mode.
        amount = f"({amount_cents}) * INTERVAL '0.01' SECOND"
    else:
        amount = f"cast({amount_cents} AS decimal(19,0)) * 0.01BD"
    return f"cast({amount} AS decimal({precision},2))"


def _divide_rounded_sql(dividend: str, divisor: str) -> str:
    # Rounding x half away from zero equals trunc(2x) - trunc(x), regardless of sign.
    numerator = widen_integer(dividend)
    denominator = f"nullif({divisor}, 0)"
    return f"(2 * {numerator} div {denominator} - {numerator} div {denominator})"
