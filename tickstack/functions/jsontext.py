"""Strict JSON decoding on Spark's VARIANT type.

Spark's JSON readers are lenient: ``try_parse_json`` ignores text after the first
value and ``from_json`` accepts single quotes. A text is strict JSON here when it
holds exactly one JSON value (double-quoted strings, no NaN or Infinity) with only
white space around it. Parsing the text inside an array (``[t]``) and as an object
member (``{"v":t}``) accepts exactly those texts: any trailing token would have to
continue both an array and an object, and no token does. The value is taken from the
array form, so a text costs two parses and no Python.

Duplicate object members keep their last value (``spark.sql.variant.allowDuplicateKeys``,
set by :func:`tickstack.session.configure`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON types reported by :func:`kind` and :func:`text_kind`.
KINDS = ("string", "integer", "number", "boolean", "null", "object", "array")


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one strict JSON value, else NULL.

    JSON ``null`` gives a VARIANT null, which is not SQL NULL.
    """
    as_element = _parsed(text, "[", "]")
    as_member = _parsed(text, '{"v":', "}")
    return F.when(as_member.isNotNull(), F.try_variant_get(as_element, "$[0]", "variant"))


def _parsed(text: Column, before: str, after: str) -> Column:
    """VARIANT of ``text`` between ``before`` and ``after``, NULL if that is not JSON.

    ``try_parse_json`` refuses strings of more than 20,000,000 characters, so texts that
    could hold one go to ``from_json``, where the limit is an option."""
    wrapped = F.concat(F.lit(before), text, F.lit(after))
    options = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.when(F.length(text) > 20_000_000, F.from_json(wrapped, "variant", options)).otherwise(F.try_parse_json(wrapped))


def text_kind(text: Column) -> Column:
    """JSON type of an already validated JSON text, read from its first character.

    Numbers are reported as ``number``; use :func:`kind` to tell integers apart.
    """
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .when(first != "", F.lit("number"))
    )


def kind(value: Column) -> Column:
    """JSON type of a VARIANT: one of :data:`KINDS`, NULL for SQL NULL.

    ``integer`` is a number written without fraction or exponent. The VARIANT keeps
    in-range integers as BIGINT and larger ones as DECIMAL(p, 0) beyond the 64-bit
    range; a DECIMAL(p, 0) within that range came from a literal such as ``12.0``.
    Where several tests inspect one value, :func:`with_members` computes its type once.
    """
    return kind_of_schema(value, F.schema_of_variant(value))


def path_of(name: str) -> str:
    """JSON path of a top-level member ``name``, which has no single quotes."""
    return f"$['{name}']"


def member(value: Column, name: str) -> Column:
    """The top-level member ``name`` of a VARIANT object, NULL when absent."""
    if "'" in name:
        # A path cannot spell such a name.
        return member_by(value, F.lit(name))
    return F.try_variant_get(value, path_of(name), "variant")


def member_by(value: Column, name: Column) -> Column:
    """The top-level member whose name is the value of column ``name``."""
    return F.try_element_at(F.try_variant_get(value, "$", "map<string,variant>"), name)


def has_member(value: Column, name: str) -> Column:
    """True when the VARIANT is an object with a top-level member ``name`` (any value)."""
    return member(value, name).isNotNull()


def string_value(value: Column) -> Column:
    """The text of a VARIANT that is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_text(value: Column) -> Column:
    """JSON text of a VARIANT (object members in name order)."""
    return F.to_json(value)


# A JSON string, and the character (for private use) before a number that is kept as a string.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_MARK = "\uf8ff"


def with_exact_numbers(value: Column, text: Column) -> Column:
    """``value``, the VARIANT of a strict JSON ``text``, but with each number as a string of its
    spelling after a :data:`NUMBER_MARK`. A VARIANT would keep 1.50 as 1.5 and 1E400 as infinity.

    Only texts with digits outside of strings are parsed again."""
    tokens = F.regexp_extract_all(text, F.lit(rf'({_STRING}|-?[0-9][-+.0-9eE]*|[^"0-9-]+)'), F.lit(1))
    marked = F.transform(tokens, lambda token: F.when(token.rlike("^[-0-9]"), F.concat(F.lit('"' + NUMBER_MARK), token, F.lit('"'))).otherwise(token))
    has_numbers = value.isNotNull() & F.regexp_replace(text, _STRING, "").rlike("[0-9]")
    return F.when(has_numbers, _parsed(F.array_join(marked, ""), "", "")).otherwise(value)


def exact_text(value: Column) -> Column:
    """JSON text of a VARIANT from :func:`with_exact_numbers`, its numbers spelt as they were."""
    return F.regexp_replace(json_text(value), f'"{NUMBER_MARK}([^"]*)"', "$1")


def string_or_literal(value: Column) -> Column:
    """The text of a JSON string from :func:`with_exact_numbers`, or the spelling of a number."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.startswith(NUMBER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def number_by_value(literal: Column) -> Column:
    """One spelling for all JSON number literals of equal value: plain digits where 38 of them
    suffice, as :func:`json_text` writes decimals, else digits and an exponent."""
    digits = F.regexp_replace(literal, r"^-?([0-9]+)(?:\.([0-9]+))?.*$", "$1$2")
    fraction = F.length(F.regexp_extract(literal, r"\.([0-9]+)", 1))
    exponent = F.coalesce(F.regexp_extract(literal, r"[eE]([-+]?[0-9]+)", 1).try_cast("decimal(38,0)"), F.lit(0))
    core = F.regexp_replace(digits, r"^0+|0+$", "")
    zeros = F.length(F.regexp_extract(digits, r"(0*)$", 1))
    parts = F.struct(core.alias("core"), (exponent - fraction + zeros).alias("shift"), F.when(literal.startswith("-"), "-").otherwise("").alias("sign"))

    def spelt(part: Column) -> Column:
        core, shift, sign = part["core"], part["shift"], part["sign"]
        size = F.length(core)
        few = (size + F.greatest(shift, F.lit(0)) <= 38) & (shift >= -38)
        moved = shift.cast("int")
        whole = F.concat(core, F.repeat(F.lit("0"), moved))
        padded = F.lpad(core, F.greatest(size, 1 - moved), "0")
        point = F.length(padded) + moved
        broken = F.concat(F.substring(padded, F.lit(1), point), F.lit("."), F.substring(padded, point + 1, F.length(padded)))
        return F.when(core == "", "0").when(few, F.concat(sign, F.when(moved >= 0, whole).otherwise(broken))).otherwise(F.concat(sign, core, F.lit("e"), shift.cast("string")))

    # A one-element array gives the parts a name, so that they are worked out once.
    return F.transform(F.array(parts), spelt)[0]


def canonical_json(text: Column) -> Column:
    """Text of a strict JSON value with members in name order and numbers of equal value spelt
    alike, NULL for other texts.

    :func:`json_text` does so for all numbers but those with an exponent or more than 38 digits."""
    value = strict_json(text)
    exact = exact_text(with_exact_numbers(value, text))
    tokens = F.regexp_extract_all(exact, F.lit(rf'({_STRING}|-?[0-9][-+.0-9eE]*|[^"0-9-]+)'), F.lit(1))
    respelt = F.transform(tokens, lambda token: F.when(token.rlike("^[-0-9]"), number_by_value(token)).otherwise(token))
    return F.when(text.rlike(r"[0-9][eE][-+]?[0-9]|[0-9.]{38}"), F.array_join(respelt, "")).otherwise(json_text(value))


def last_member_text(text: Column, name: Column) -> Column:
    """Text of the last top-level member ``name`` of a JSON object. Integers keep all digits, and
    an object its members as written, repeated ones included."""
    members = F.map_entries(F.from_json(text, "map<string,string>", {"maxStringLen": str(2**31 - 1)}))
    return F.try_element_at(F.filter(members, lambda member: member["key"] == name), F.lit(-1))["value"]


def kind_of_schema(value: Column, schema: Column) -> Column:
    """:func:`kind` from a VARIANT and its already computed ``schema_of_variant``."""
    as_long = F.try_variant_get(value, "$", "bigint")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BIGINT", F.lit("integer"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.rlike(r"^DECIMAL\(\d+,0\)$") & as_long.isNull(), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def with_members(df: DataFrame, payload: str, members: dict[str, str]) -> DataFrame:
    """Add, for each ``column -> member name``, the member's VARIANT as ``column`` and its
    JSON type (see :data:`KINDS`) as ``column + "_kind"``.

    Member lookup, type inspection and the type name are separate projections, each
    referring to the previous one's columns, so every member is extracted and inspected
    once per row however many tests use it."""
    staged = df.select("*", *[member(F.col(payload), name).alias(col) for col, name in members.items()])
    staged = staged.select("*", *[F.schema_of_variant(F.col(col)).alias(col + "_schema") for col in members])
    staged = staged.select("*", *[kind_of_schema(F.col(col), F.col(col + "_schema")).alias(col + "_kind")
                                  for col in members])
    return staged.drop(*[col + "_schema" for col in members])
