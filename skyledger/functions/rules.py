"""Data quality rules for raw records, stored readings and city list entries.

Raw records are validated before rounding: rainfall of -0.04 is rejected although it
would be stored as 0.0. The mean is never compared with the minimum or the maximum.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_finite, overflows, shortest_text
from skyledger.schemas import COORDINATE, COORDINATES, MAX_NAME_LENGTH, MEASURES

# A daily maximum strictly outside these limits is unusual in the tropics, but still valid.
USUAL_MAX_LOW_C = 15.0
USUAL_MAX_HIGH_C = 40.0

WET_DAY_MM = Decimal("1.0")

_INVERTED_RANGE = "temp_min_c > temp_max_c"
_NEGATIVE_RAINFALL = "rainfall_mm < 0"


def is_valid() -> Column:
    """Return true if a raw record passes every rule; never null."""
    return is_finite(*MEASURES) & F.expr(
        f"NOT ({_INVERTED_RANGE} OR {_NEGATIVE_RAINFALL})"
    )


def first_violated_rule() -> Column:
    """Return the name of the first rule that a raw record violates, or null."""
    return (
        F.when(~is_finite(*MEASURES), "missing_value")
        .when(F.expr(_INVERTED_RANGE), "inverted_range")
        .when(F.expr(_NEGATIVE_RAINFALL), "negative_rainfall")
    )


def rejection_reason() -> Column:
    """Describe the first violated rule, with the offending column or values; null if valid."""
    missing_reasons = [
        F.when(~is_finite(name), f"missing value for {name}") for name in MEASURES
    ]
    temp_min, temp_max, rainfall = map(
        shortest_text, ["temp_min_c", "temp_max_c", "rainfall_mm"]
    )
    inverted_reason = F.format_string(
        "temp_min_c (%s) > temp_max_c (%s)", temp_min, temp_max
    )
    negative_reason = F.format_string("negative rainfall_mm (%s)", rainfall)
    return F.coalesce(
        *missing_reasons,
        F.when(F.expr(_INVERTED_RANGE), inverted_reason),
        F.when(F.expr(_NEGATIVE_RAINFALL), negative_reason),
    )


def warning_kind(
    low: float = USUAL_MAX_LOW_C, high: float = USUAL_MAX_HIGH_C
) -> Column:
    """Return 'high' or 'low' if the daily maximum is above ``high`` or below ``low``, else null."""
    temp_max = F.col("temp_max_c")
    return F.when(temp_max > high, "high").when(temp_max < low, "low")


def outcome() -> Column:
    """Return a raw record's validation outcome: its violated rule, else 'warned' or 'clean'."""
    return F.coalesce(
        first_violated_rule(), F.nvl2(warning_kind(), F.lit("warned"), F.lit("clean"))
    )


def is_complete() -> Column:
    """Return true if all four measures of a stored reading are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))


def is_wet() -> Column:
    """Return true if a stored reading meets the wet-day threshold; null if rainfall is null."""
    return F.expr(f"rainfall_mm >= {WET_DAY_MM}")


def city_entry_rules() -> dict[str, Column]:
    """Map each rule name to the condition that excludes a city list entry from the cities table."""
    return {
        "name_null": F.isnull("city_name"),
        "name_too_long": F.length("city_name") > MAX_NAME_LENGTH,
        "coordinate_missing": ~is_finite(*COORDINATES),
        "coordinate_overflow": overflows(dict.fromkeys(COORDINATES, COORDINATE)),
    }
