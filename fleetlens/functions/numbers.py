"""Validation and rounding of metric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, signum

# Allow for floating-point error in the six least significant bits of the operands. Assume operands
# are at least percentage-scale, since a small difference can come from large operands.
RELATIVE_TOLERANCE = 2.0**-46
MIN_OPERAND_MAGNITUDE = 100.0

# Cap the tolerance so that it does not visibly change the decimals of very large values.
MAX_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so one comparison covers all three cases.
    """
    return F.abs(value) < float("inf")


def round_with_tolerance(value: Column | str, scale: int = 2) -> Column:
    """Round a mean or difference to ``scale`` decimal places, with ties away from zero.

    A mean of exactly 12.345 may evaluate to 12.344999999999999, depending on the merge order of
    partial sums. Adding a tolerance of about 1e-12 to the magnitude makes the result independent of
    partitioning, while a true 12.3449999996 still rounds down.
    """
    magnitude = F.abs(value)
    tolerance = least(
        greatest(magnitude, lit(MIN_OPERAND_MAGNITUDE)) * RELATIVE_TOLERANCE,
        lit(MAX_TOLERANCE),
    )
    return F.round(signum(value) * (magnitude + tolerance), scale)
