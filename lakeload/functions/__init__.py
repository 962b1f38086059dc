"""Column functions: cleansing rules and text-to-number parsing."""

from lakeload.functions.cleansing import (
    calendar_day,
    clean_phone,
    clean_phone_bounded,
    clean_phone_bounded_from_digits,
    clean_phone_from_digits,
    clean_tax_id,
    digits_only,
    read_number,
    register_regex_replace,
    strip_leading_zeros,
    strip_phone_punctuation,
    strip_tax_id_punctuation,
    utc_day,
)

__all__ = [
    "calendar_day",
    "clean_phone",
    "clean_phone_bounded",
    "clean_phone_bounded_from_digits",
    "clean_phone_from_digits",
    "clean_tax_id",
    "digits_only",
    "read_number",
    "register_regex_replace",
    "strip_leading_zeros",
    "strip_phone_punctuation",
    "strip_tax_id_punctuation",
    "utc_day",
]
