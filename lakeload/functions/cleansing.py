"""Column expressions that clean Brazilian tax IDs and phone numbers.

All are built-in Spark expressions, so they run inside whole-stage code generation. Digits
mean ASCII 0-9 only. Nothing here validates check digits: the rules only normalise shape.
A null input always gives null; an input without digits gives the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters removed by the punctuation-stripping rules.
TAX_ID_PUNCTUATION = "-."
PHONE_PUNCTUATION = "-. ()"

# A phone with more digits than this carries an area code in front.
PHONE_LOCAL_DIGITS = 11

_MAX_LEN = 2147483647


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: ColumnOrName) -> Column:
    """Every character other than ASCII 0-9 removed; leading zeros kept."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def strip_leading_zeros(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), "^0+", "")


def clean_tax_id(c: ColumnOrName) -> Column:
    """Digits-only personal (CPF) or company (CNPJ) tax ID, leading zeros included."""
    return digits_only(c)


def strip_tax_id_punctuation(c: ColumnOrName) -> Column:
    """Remove only dashes and dots; spaces, slashes and letters stay."""
    return F.translate(_col(c), TAX_ID_PUNCTUATION, "")


def strip_phone_punctuation(c: ColumnOrName) -> Column:
    """Remove dashes, dots, spaces (U+0020) and parentheses; everything else stays."""
    return F.translate(_col(c), PHONE_PUNCTUATION, "")


def clean_phone_bounded_from_digits(d: Column) -> Column:
    """Bounded rule over a digits-only column ``d``.

    Longer than 11 digits: the first two digits (area code) followed by digits 3 to 13
    without leading zeros; otherwise ``d`` without leading zeros. Digits after the 13th
    are dropped.
    """
    return F.when(
        F.length(d) > PHONE_LOCAL_DIGITS,
        F.concat(F.substring(d, 1, 2), strip_leading_zeros(F.substring(d, 3, PHONE_LOCAL_DIGITS))),
    ).otherwise(strip_leading_zeros(d))


def clean_phone_from_digits(d: Column) -> Column:
    """Default rule over a digits-only column ``d``.

    With ``z`` = ``d`` without leading zeros: when ``d`` is longer than 11 digits, the first
    two characters of ``z`` followed by the rest of ``z`` without leading zeros; otherwise
    ``z``. The result may exceed 11 digits.
    """
    z = strip_leading_zeros(d)
    return F.when(
        F.length(d) > PHONE_LOCAL_DIGITS,
        F.concat(F.substring(z, 1, 2), strip_leading_zeros(F.substring(z, 3, _MAX_LEN))),
    ).otherwise(z)


def clean_phone_bounded(c: ColumnOrName) -> Column:
    return clean_phone_bounded_from_digits(digits_only(c))


def clean_phone(c: ColumnOrName) -> Column:
    return clean_phone_from_digits(digits_only(c))


# The cast alone would also take type suffixes ("12d") and infinity.
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))$"


def read_number(c: ColumnOrName) -> Column:
    """A text measure as a double: spaces trimmed, decimals, exponents and NaN accepted.

    Text that does not read as a number gives null (so it adds nothing to a sum) instead of
    failing the query under ANSI mode.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def calendar_day(c: ColumnOrName) -> Column:
    """The date that eight digits (``yyyyMMdd``) name; null for other text and for days that do not exist."""
    text = _col(c)
    dashed = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when((F.length(text) == 8) & text.rlike("^[0-9]{8}") & ~text.startswith("0000"), dashed.try_cast("date"))


def utc_day(c: ColumnOrName) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def register_regex_replace(spark: SparkSession, name: str = "regex_replace") -> str:
    """Make ``name(input, pattern, replacement)`` callable from SQL in this session.

    It replaces every match of a Java regular expression. It is a SQL function over the
    built-in ``regexp_replace``, so the optimizer inlines it and no Python runs per row.
    Null input gives null.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(input STRING, pattern STRING, replacement STRING) RETURNS STRING "
        "RETURN regexp_replace(input, pattern, replacement)"
    )
    return name
