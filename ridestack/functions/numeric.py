"""Exact rounding of ratios of non-negative counts.

Rounding a floating-point quotient can land on the wrong side of a half
(23 / 160 * 100 gives 14.37 in doubles), so both helpers round with exact
integer arithmetic on decimal(38,0) values, halves away from zero, and only
then scale to the result type.  They run on aggregated rows, never per ride.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for a non-negative numerator and positive denominator."""
    return ((numerator - numerator % denominator) / denominator).cast("bigint")


def rounded_percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded to ``places`` decimals, as a double.

    Both inputs are non-negative counts.  A zero or null ``whole`` gives null.
    """
    scale = 10**places
    p = part.cast(_EXACT)
    w = whole.cast(_EXACT)
    # round(100 * p / w, places) == floor((200 * scale * p + w) / (2 * w)) / scale
    scaled = _floor_div(p * F.lit(200 * scale) + w, w * F.lit(2))
    return F.when(whole > 0, scaled / F.lit(float(scale))).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """total / count rounded to a whole number, halves up, as a bigint; null when count is 0."""
    t = total.cast(_EXACT)
    c = count.cast(_EXACT)
    return F.when(count > 0, _floor_div(t * F.lit(2) + c, c * F.lit(2))).cast("bigint")
