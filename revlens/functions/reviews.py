"""Column expressions for review ratings and keyed-row checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review is "bad" when its rating is strictly below this many stars.
BAD_BELOW_STARS = 3


def is_bad(stars: Column) -> Column:
    """Strictly below three stars; 2.5 is bad, 3 is not, null never is."""
    return stars < F.lit(BAD_BELOW_STARS)


def is_fractional(stars: Column) -> Column:
    """A non-null rating that is not a whole number (such as 2.5)."""
    return stars.isNotNull() & (stars % F.lit(1.0) != F.lit(0.0))


def any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def is_usable(required=("review_id", "user_id", "business_id", "stars")) -> Column:
    """A row a keyed review table can hold: every required column set, a whole rating."""
    return all_present(required) & ~is_fractional(F.col("stars"))


def as_day(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when it is no calendar date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
