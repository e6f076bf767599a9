"""Normalisation and classification of the weekday and part-of-day labels.

The feed writes labels in any case and pads them; Silver stores them trimmed of
U+0020 spaces and upper-cased.  Tabs and no-break spaces are not trimmed, so a
label padded with them stays a distinct value, exactly as stored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven normalised weekday names.
WEEKDAY_NAMES = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")

# Normalised weekday labels that make a row a weekend row.
WEEKEND_DAYS = ("SATURDAY", "SUNDAY")

# Normalised part-of-day labels and their sort order; any other label, and a
# null label, sorts as 0.
PART_OF_DAY_ORDER = (("MORNING", 1), ("AFTERNOON", 2), ("EVENING", 3), ("NIGHT", 4))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), then upper-case; null stays null."""
    return F.upper(F.trim(_col(c), F.lit(" ")))


def weekend_flag(normalized_day: Column | str) -> Column:
    """True for SATURDAY or SUNDAY, false for anything else including null."""
    return F.coalesce(_col(normalized_day).isin(*WEEKEND_DAYS), F.lit(False))


def part_of_day_order(normalized_part: Column | str) -> Column:
    """1 to 4 for MORNING, AFTERNOON, EVENING, NIGHT; 0 for other labels and null."""
    c = _col(normalized_part)
    expr = None
    for label, order in PART_OF_DAY_ORDER:
        expr = F.when(c == label, F.lit(order)) if expr is None else expr.when(c == label, F.lit(order))
    return expr.otherwise(F.lit(0))


def day_type_label(is_weekend: Column | str) -> Column:
    """'Weekend' when the flag is true, otherwise 'Weekday'."""
    return F.when(_col(is_weekend), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def calendar_day_name(date: Column | str) -> Column:
    """Upper-case English weekday name of a date (MONDAY ... SUNDAY)."""
    return F.upper(F.date_format(_col(date), "EEEE"))


def calendar_parts(date: Column | str) -> tuple[Column, Column]:
    """Year and month of a date, as integers; the day of month is taken from the feed, not derived."""
    return F.year(_col(date)), F.month(_col(date))
