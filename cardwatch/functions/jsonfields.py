"""Strict JSON field access on top of Spark's VARIANT type.

``try_parse_json`` gives a VARIANT that keeps the JSON type of every value:
integer tokens become BIGINT, tokens with a fraction or exponent become
DECIMAL or DOUBLE, and text stays STRING. That lets a message be checked for
"is this key a JSON integer / a JSON number" without a Python UDF, and the
values extracted as doubles equal the JSON numbers exactly.

``try_parse_json`` is strict about NaN, Infinity and single quotes (and about
repeated keys unless ``spark.sql.variant.allowDuplicateKeys`` is set, as
``cardwatch.session`` recommends), but it stops after the first complete
value; :func:`parse_strict` makes sure that this value is the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def is_blank(value: Column) -> Column:
    """Null, empty or only white space."""
    return value.isNull() | value.rlike(r"^\s*$")


def parse_strict(value: Column) -> Column:
    """VARIANT of a JSON text, or null when it is not strict JSON.

    Within brackets, anything after the value makes the text malformed or a
    second element. Only text that closes the bracket itself could hide more;
    it cannot close a brace as well, so text with a bracket is tried in both.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    one = F.variant_get(inside, "$[1]", "variant").isNull()
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return F.when(one & (~F.contains(value, F.lit("]")) | braced), F.variant_get(inside, "$[0]", "variant"))


# Bare non-finite number tokens after a ':' ',' or '[' and before ',' '}' or ']'.
NON_FINITE_TOKEN = r"(?<=[:,\[])\s*[-+]?(?:NaN|Infinity)\s*(?=[,}\]])"


def parse_lenient(value: Column) -> Column:
    """Like :func:`parse_strict`, but bare ``NaN`` and ``Infinity`` tokens are
    read as JSON null (for jobs that keep such messages with a null field).

    The token rewrite is textual: a string value that itself contains
    ``: NaN,`` would be rewritten too; only that string's text changes."""
    has_token = F.contains(value, F.lit("NaN")) | F.contains(value, F.lit("Infinity"))
    return parse_strict(F.when(has_token, F.regexp_replace(value, NON_FINITE_TOKEN, "null")).otherwise(value))


def path(key: str) -> str:
    """JSON path of a top-level key."""
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    escaped = key.replace("'", "\\'")
    return f"$['{escaped}']"


def kind(v: Column, key: str) -> Column:
    """Type name of a key's value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; null when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, path(key), "variant"))


def kind_of(v: Column) -> Column:
    """Type name of a whole variant value."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def is_present(k: Column) -> Column:
    """Key present and not JSON null."""
    return k.isNotNull() & (k != F.lit("VOID"))


def is_integer_kind(k: Column) -> Column:
    return F.coalesce(k.isin(*INTEGER_KINDS), F.lit(False))


def is_number_kind(k: Column) -> Column:
    return F.coalesce(is_integer_kind(k) | k.startswith("DECIMAL") | (k == F.lit("DOUBLE")), F.lit(False))


def get_double(v: Column, key: str) -> Column:
    return F.try_variant_get(v, path(key), "double")


def get_long(v: Column, key: str) -> Column:
    return F.try_variant_get(v, path(key), "bigint")


def get_string(v: Column, key: str) -> Column:
    return F.try_variant_get(v, path(key), "string")


def plain_text(v: Column, key: str, k: Column | None = None) -> Column:
    """The key's value as text, numbers in plain decimal digits."""
    k = kind(v, key) if k is None else k
    path_ = path(key)
    exact = F.coalesce(F.try_variant_get(v, path_, "decimal(38,18)").cast("string"), F.try_variant_get(v, path_, "decimal(38,0)").cast("string"))
    digits = F.when(F.contains(exact, F.lit(".")), F.regexp_replace(exact, r"\.?0+$", "")).otherwise(exact)
    fraction = is_number_kind(k) & ~is_integer_kind(k)  # the text of an integer is its digits
    return F.when(fraction, F.coalesce(digits, get_string(v, key))).otherwise(get_string(v, key))


def integer_value(v: Column, key: str, k: Column | None = None) -> Column:
    """The key's value as BIGINT when it is a JSON integer, else null."""
    k = kind(v, key) if k is None else k
    return F.when(is_integer_kind(k), get_long(v, key))


def number_value(v: Column, key: str, k: Column | None = None) -> Column:
    """The key's value as DOUBLE when it is a JSON number, else null."""
    k = kind(v, key) if k is None else k
    return F.when(is_number_kind(k), get_double(v, key))


def int32_value(v: Column, key: str, k: Column | None = None) -> Column:
    """The key's value as INT when it is a JSON integer inside the INT range."""
    x = integer_value(v, key, k)
    return F.when(x.between(INT32_MIN, INT32_MAX), x.cast("int"))


def truncated_int(v: Column, key: str, k: Column | None = None) -> Column:
    """A JSON number truncated toward zero to INT; null for text, null, NaN,
    missing keys and values outside the INT range."""
    return truncated(number_value(v, key, k))


def truncated(x: Column) -> Column:
    """A double truncated toward zero to INT; null outside the INT range."""
    t = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return F.when(x.between(float(INT32_MIN), float(INT32_MAX)), t.cast("int"))


def rounded_decimal(v: Column, key: str, precision: int, scale: int, k: Column | None = None) -> Column:
    """A JSON number rounded half-up to ``scale`` decimals; null when it is not a
    number or does not fit ``DECIMAL(precision, scale)``."""
    k = kind(v, key) if k is None else k
    exact = F.try_variant_get(v, path(key), "decimal(38,18)")
    as_double = get_double(v, key)
    # Exact decimal text when the number fits DECIMAL(38,18), the double otherwise.
    src = F.coalesce(F.round(exact, scale), F.round(as_double.try_cast(f"decimal(38,{scale})"), scale))
    return F.when(is_number_kind(k), src.try_cast(f"decimal({precision},{scale})"))


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
