"""Exact decimal arithmetic. All rounding is HALF_UP (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.schemas import TOTAL


def is_finite(*columns: str) -> Column:
    """Return true if none of the double columns is null, NaN or infinite. Never returns null."""
    condition = " AND ".join(f"abs({column}) < double('inf')" for column in columns)
    return F.expr(f"coalesce({condition}, false)")


def overflows(column_types: dict[str, DecimalType]) -> Column:
    """Return true if any double column is finite but overflows its decimal type after rounding.

    Comparing against the smallest value that rounds out of range avoids a cast per row.
    """
    conditions = []
    for column, dtype in column_types.items():
        limit = 10 ** (dtype.precision - dtype.scale) - Decimal(5).scaleb(
            -dtype.scale - 1
        )
        conditions.append(
            f"abs({column}) >= {limit}D AND abs({column}) < double('inf')"
        )
    return F.expr(f"coalesce({' OR '.join(conditions)}, false)")


def round_to_decimal(column: str, dtype: DecimalType) -> Column:
    """Round a double from its shortest decimal form, so 27.15 gives 27.2; null on overflow."""
    return F.col(column).try_cast(dtype)


def shortest_text(column: str) -> Column:
    """Format a double as its shortest round-trip string.

    Java 17 emits unnecessary digits for some large values.
    """
    value = F.col(column)
    candidates = [
        F.regexp_replace(
            F.format_string(f"%.{decimals}E", value), r"(\.\d+?)0*E\+0*", "$1E"
        )
        for decimals in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )
    return F.coalesce(F.when(F.abs(value) >= 1e15, shortest), value.cast("string"))


def tenths(column: str) -> Column:
    """Scale a one-decimal measure to integer tenths, so sums of products are exact."""
    return F.expr(f"cast({column} * 10 AS BIGINT)")


def exact_ratio(total: Column | str, count: Column | str, dtype: DecimalType) -> Column:
    """Divide a decimal total by a count, rounding once to ``dtype``; null if the count is 0."""
    return F.try_divide(total, count).cast(dtype)


def exact_mean(
    column: Column | str, dtype: DecimalType, over: WindowSpec | None = None
) -> Column:
    """Average the non-null decimals in a group or window, rounding once to ``dtype``.

    Spark's ``avg`` keeps only four more decimal places than its input, so double rounding can
    turn 0.049996 into 0.1.
    """
    total, count = F.sum(column), F.count(column)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return exact_ratio(total, count, dtype)


def exact_total(column: Column | str) -> Column:
    """Sum a group's non-null one-decimal values; null if there are none."""
    return F.sum(column).cast(TOTAL)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range [``low``, ``high``]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
