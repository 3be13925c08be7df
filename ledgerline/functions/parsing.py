"""Column expressions that turn exported order-line text into typed values.

Every function here returns a ``Column`` built only from Spark's built-in
functions, so parsing stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in an export, matched exactly (no trimming).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "<NA>", "#NA", "#N/A", "#N/A N/A",
)

# Day-first calendar dates: one or two digit day and month, four digit year.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"

# A plain decimal number with an optional sign; no exponent, no grouping.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"

# An integral number, optionally written with a zero fraction ("5401.0").
INTEGRAL_PATTERN = r"^[+-]?\d+(\.0*)?$"

AMOUNT_TYPE = "decimal(18,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the text is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def clean_text(c) -> Column:
    """The text itself, or NULL when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def parse_day_first_date(c) -> Column:
    """Parse ``d/M/yyyy`` after trimming blanks; anything else gives NULL.

    ISO dates, two-digit years, trailing times and impossible days such as
    31/02 all become NULL, so a result never depends on which rows came first.
    """
    t = F.trim(_col(c))
    return F.when(
        ~is_missing(_col(c)) & t.rlike(DAY_FIRST_PATTERN),
        F.try_to_date(t, DAY_FIRST_FORMAT),
    )


def parse_amount(c, dtype: str = AMOUNT_TYPE) -> Column:
    """Parse a money amount written as a plain decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(~is_missing(_col(c)) & t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast(dtype))


def amount_is_negative(c) -> Column:
    """Sign test on the unrounded text, so -0.00001 still counts as negative."""
    t = F.trim(_col(c))
    return t.rlike(PLAIN_NUMBER_PATTERN) & (t.try_cast("double") < 0)


def parse_postal_code(c) -> Column:
    """Integral postal codes as bigint ("05401" and "5401.0" give 5401), else NULL."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?\d+)", 1)
    return F.when(~is_missing(_col(c)) & t.rlike(INTEGRAL_PATTERN), whole.try_cast("bigint"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def month_start(d) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def iso_weekday(d) -> Column:
    """ISO day of week: 1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")
