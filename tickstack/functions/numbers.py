"""Number parsing with explicit rules, independent of Spark's lenient casts.

Spark's string-to-double cast accepts ``1d``, ``1f`` and hexadecimal forms, and the
integer cast has its own idea of white space, so text is matched against a decimal
pattern first and only the matched core is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstack.functions.jsontext import kind

# White space trimmed around numbers and keys: the characters Python's str.strip()
# removes (ASCII controls \t to \r and \x1c to \x1f, space, and the Unicode spaces).
WHITE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = rf"^{WHITE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITE_SPACE}*$"
# Optional sign and ASCII digits.
INTEGER_PATTERN = rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$"

_MAX_DOUBLE = 1.7976931348623157e308


def finite(x: Column) -> Column:
    """``x`` when it is a finite double, else NULL."""
    return F.when(x.between(-_MAX_DOUBLE, _MAX_DOUBLE), x)


def decimal_text_to_double(text: Column) -> Column:
    """Double of a trimmed decimal text (sign, fraction, exponent allowed); NULL when the
    text is anything else or does not give a finite value."""
    core = F.regexp_extract(text, DECIMAL_PATTERN, 1)
    return finite(F.when(core != "", core.try_cast("double")))


def integer_text_to_long(text: Column) -> Column:
    """64-bit integer of a trimmed text of an optional sign and digits; NULL otherwise or
    when out of range."""
    core = F.regexp_extract(text, INTEGER_PATTERN, 1)
    return F.when(core != "", core.try_cast("bigint"))


def json_number(value: Column, allow_text: bool = True) -> Column:
    """Finite double from a VARIANT that is a JSON number or, when ``allow_text``, a
    string holding a decimal number. Booleans, objects and the rest give NULL. Where
    several values of one row are tested, :func:`tickstack.functions.jsontext.with_members`
    and :func:`number_of_kind` inspect each value once."""
    return number_of_kind(value, kind(value), allow_text)


def json_integer(value: Column, allow_text: bool = True) -> Column:
    """64-bit integer from a VARIANT that is a JSON number without fraction or exponent
    or, when ``allow_text``, a string of an optional sign and digits."""
    return integer_of_kind(value, kind(value), allow_text)


def number_of_kind(value: Column, k: Column, allow_text: bool = True) -> Column:
    """:func:`json_number` for a VARIANT whose JSON type ``k`` is already known."""
    as_number = F.when(k.isin("integer", "number"), finite(F.try_variant_get(value, "$", "double")))
    if not allow_text:
        return as_number
    return F.when(k == "string", decimal_text_to_double(F.try_variant_get(value, "$", "string"))).otherwise(as_number)


def integer_of_kind(value: Column, k: Column, allow_text: bool = True) -> Column:
    """:func:`json_integer` for a VARIANT whose JSON type ``k`` is already known."""
    as_number = F.when(k == "integer", F.try_variant_get(value, "$", "bigint"))
    if not allow_text:
        return as_number
    return F.when(k == "string", integer_text_to_long(F.try_variant_get(value, "$", "string"))).otherwise(as_number)


def string_of_kind(value: Column, k: Column) -> Column:
    """The text of a JSON string VARIANT whose type ``k`` is known, else NULL."""
    return F.when(k == "string", F.try_variant_get(value, "$", "string"))
