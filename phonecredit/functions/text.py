"""String expressions: titles, prices and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price counts when its text is a plain decimal number.
COUNTED_PRICE_REGEX = r"\A-?[0-9]+(\.[0-9]+)?\z"
# A price page's integer part: optional minus and ASCII digits.
INTEGER_TEXT_REGEX = r"\A-?[0-9]+\z"
TEN_DIGIT_PHONE_REGEX = r"\A[0-9]{10}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brand_of(title: Column | str) -> Column:
    """Text before the first U+0020 space, or the whole title without one."""
    return F.substring_index(_col(title), " ", 1)


def model_of(title: Column | str) -> Column:
    """Text after the first U+0020 space, or '' when there is none."""
    t = _col(title)
    cut = F.instr(t, " ")
    return F.when(t.isNull(), F.lit(None).cast("string")) \
        .when(cut == 0, F.lit("")) \
        .otherwise(F.substr(t, cut + F.lit(1)))


def counted_price(price_text: Column | str) -> Column:
    """The price as a double when its text is a plain decimal number, else null."""
    p = _col(price_text)
    return F.when(p.rlike(COUNTED_PRICE_REGEX), p.try_cast("double"))


def truncated_int(mean: Column) -> Column:
    """Truncate toward zero; null when the value is outside the 32-bit range."""
    return mean.try_cast("int")


def normalize_title(title: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space, trim, lower-case."""
    collapsed = F.regexp_replace(_col(title), r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))


def strip_unicode_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (newlines, no-break spaces)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def integer_before_dot(text: Column | str) -> Column:
    """The integer written before the first '.', or null when that is not one."""
    head = F.substring_index(_col(text), ".", 1)
    return F.when(head.rlike(INTEGER_TEXT_REGEX), head.try_cast("long"))


def is_ten_digit_phone(phone: Column | str) -> Column:
    """True for exactly ten ASCII digits, the shape of a customer number."""
    return _col(phone).rlike(TEN_DIGIT_PHONE_REGEX)
