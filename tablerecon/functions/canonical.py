"""Canonical comparison text.

Every cell is compared as text, so a ``bigint`` 7 and a ``double`` 7.0 are
equal, and NULL equals the empty string. The rules, per Spark type:

* NULL and NaN give ``''``.
* Integers give their digits; booleans give ``1`` / ``0``.
* Floats (widened to double): infinities give ``inf`` / ``-inf``; whole values
  give integer digits (``-0`` gives ``0``); other values are rounded to 15
  significant digits, trailing zeros dropped, exponent form below 1e-4.
* Decimals give their exact text without trailing fractional zeros.
* Strings lose outer whitespace of every Unicode kind; case and inner text stay.
* Dates give ``yyyy-MM-dd``; timestamps ``yyyy-MM-dd HH:mm:ss`` plus
  ``.ffffff`` when the microseconds are non-zero (instants are rendered in UTC).
* Structs, arrays and maps give compact JSON (null struct fields omitted,
  map entries sorted); binary gives hex.

Everything is a built-in Spark expression, so one ``select`` renders a whole
table inside whole-stage code generation. Applying the rules to their own
output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.strip() treats as whitespace (str.isspace()):
# tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# separators 0x1c-0x1f, space, next line, no-break space, Ogham space mark,
# the en quad to hair space block 0x2000-0x200a, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Drops trailing zeros of a fraction (and a bare point) before an exponent or
# the end: 0.300000000000000 -> 0.3, 1.00000000000000e-05 -> 1e-05.
_TRAILING_ZEROS = r"(?:(\.\d*?[1-9])0+|\.0*)(?=e|$)"


def strip_text(col: Column) -> Column:
    """Remove outer Unicode whitespace, keeping inner text and case."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def _let(name: str, value: str, use: str) -> str:
    """SQL: ``use`` with ``value`` under a name, worked out once however often it is mentioned."""
    return f"get(transform(array({value}), {name} -> {use}), 0)"


# 2^e (0 <= e <= 124) and 5^e (0 <= e <= 44) as exact decimals; a bigint holds 2^62 and a double 5^22.
_POWER_OF_TWO = """(CAST(shiftleft(1L, least({e}, 62)) AS DECIMAL(38, 0))
    * CAST(shiftleft(1L, {e} - least({e}, 62)) AS DECIMAL(38, 0)))"""
_POWER_OF_FIVE = """(CAST(power(5D, least({e}, 22)) AS DECIMAL(38, 0))
    * CAST(power(5D, {e} - least({e}, 22)) AS DECIMAL(38, 0)))"""


# Non-whole doubles x at 15 significant digits, rounded from their exact binary value.
#
# Java rounds the shortest text that reads back as the double. That differs
# from the exact value only if this text has 16 digits and ends in 5: the
# double itself may lie below that half. Both are then compared as whole
# numbers, and a double that rounds down is replaced by the next smaller one.
# With x = m / 2^k and its text = n / 10^places, both are taken times
# 10^places * 2^(k - places). Below 1e-15 those numbers get too long, and
# Java's rounding stands.
_TEXT_PARTS = """struct(
    ltrim('0', replace(substring_index(s, 'E', 1), '.', '')) AS digits,
    length(substring_index(s, 'E', 1)) - instr(substring_index(s, 'E', 1), '.')
      - IF(instr(s, 'E') = 0, 0, try_cast(substring_index(s, 'E', -1) AS INT)) AS places,
    53 - CAST(floor(log2(abs(x))) AS INT) AS k)"""
_HALVES = f"""struct(
    CAST(CAST(abs(x) * power(2D, t.k) AS BIGINT) AS DECIMAL(38, 0)) * {_POWER_OF_FIVE.replace("{e}", "t.places")} AS exact,
    CAST(t.digits AS DECIMAL(38, 0)) * {_POWER_OF_TWO.replace("{e}", "(t.k - t.places)")} AS half)"""
_ROUNDS_DOWN = f"""CASE
    WHEN length(t.digits) = 16 AND endswith(t.digits, '5') AND abs(x) >= 1E-15D THEN
      {_let("h", _HALVES, "h.exact < h.half OR (h.exact = h.half AND substring(t.digits, 15, 1) IN ('0', '2', '4', '6', '8'))")}
    ELSE false END"""
_ROUNDED = f"format_string('%.15g', IF({_ROUNDS_DOWN}, x * 0.9999999999999999D, x))"
_SHORTENED = f"""IF(abs(x) >= 999999999999999.5D, CAST(CAST(r AS DECIMAL(38, 0)) AS STRING), regexp_replace(r, r'{_TRAILING_ZEROS}', '$1'))"""
_LONG_FRACTION = _let("s", "CAST(abs(x) AS STRING)", _let("t", _TEXT_PARTS, _let("r", _ROUNDED, _SHORTENED)))

# Whole doubles x beyond the bigint range: x = m * 2^e with m an exact integer,
# multiplied out in decimal arithmetic so every digit is exact.
_BIG_WHOLE = _let(
    "e",
    "CAST(floor(log2(abs(x))) AS INT) - 60",
    f"CAST(CAST(CAST(x / power(2D, e) AS BIGINT) AS DECIMAL(38, 0)) * {_POWER_OF_TWO.replace('{e}', 'e')} AS STRING)",
)


def double_text(x: str) -> str:
    """SQL for the canonical text of a double, given as SQL too.

    Nearly all doubles are whole or have at most 15 digits in their shortest text.
    """
    return f"""CASE
    WHEN {x} IS NULL OR isnan({x}) THEN ''
    WHEN rint({x}) = {x} AND abs({x}) < 9.2E18D THEN CAST(CAST({x} AS BIGINT) AS STRING)
    WHEN rint({x}) <> {x} AND length(CAST({x} AS STRING)) <= 16 AND instr(CAST({x} AS STRING), 'E') = 0 THEN CAST({x} AS STRING)
    WHEN rint({x}) <> {x} THEN {_let("x", x, _LONG_FRACTION)}
    WHEN abs({x}) < 1E38D THEN {_let("x", x, _BIG_WHOLE)}
    WHEN abs({x}) = double('Infinity') THEN IF({x} > 0, 'inf', '-inf')
    ELSE format_string('%.0f', {x}) END"""


def _decimal_text(x: Column) -> Column:
    text = x.cast("string")
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.coalesce(F.when(F.instr(text, ".") > 0, trimmed).otherwise(text), F.lit(""))


def _timestamp_text(x: Column) -> Column:
    text = F.date_format(x, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.coalesce(F.regexp_replace(text, r"\.000000$", ""), F.lit(""))


def _local_timestamp_text(x: str) -> str:
    """SQL for zone-less timestamps: the cast prints trimmed microseconds; pad them to six."""
    text = f"CAST({x} AS STRING)"
    plain_year = f"length({text}) BETWEEN 19 AND 26 AND substring({text}, 5, 1) = '-'"
    other = f"regexp_replace(date_format({x}, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), r'\\.000000$', '')"
    return f"coalesce(IF({plain_year}, IF(instr({text}, '.') > 0, rpad({text}, 26, '0'), {text}), {other}), '')"


def _json_ready(x: Column, dtype: T.DataType) -> Column:
    """Sort map entries so that equal maps print alike."""
    if isinstance(dtype, T.MapType):
        return F.map_from_entries(F.array_sort(F.map_entries(x)))
    return x


def canonical_column(name: str, dtype: T.DataType) -> Column:
    """Canonical text of the column ``name`` of the given Spark type; never NULL."""
    quoted = f"`{name}`"
    x = F.col(quoted)
    if isinstance(dtype, T.StringType):
        return F.coalesce(strip_text(x), F.lit(""))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(x.cast("int").cast("string"), F.lit(""))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.coalesce(x.cast("string"), F.lit(""))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.expr(double_text(quoted if isinstance(dtype, T.DoubleType) else f"double({quoted})"))
    if isinstance(dtype, T.DecimalType):
        return _decimal_text(x)
    if isinstance(dtype, T.DateType):
        return F.coalesce(x.cast("string"), F.lit(""))
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(_local_timestamp_text(quoted))
    if isinstance(dtype, T.TimestampType):
        session_zone = F.current_timezone()
        return _timestamp_text(F.to_utc_timestamp(x, session_zone))
    if isinstance(dtype, T.BinaryType):
        return F.coalesce(F.hex(x), F.lit(""))
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.coalesce(F.to_json(_json_ready(x, dtype)), F.lit(""))
    if isinstance(dtype, T.NullType):
        return F.lit("")
    return F.coalesce(x.cast("string"), F.lit(""))


def canonical_select(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Render every column of ``df`` as canonical text.

    Columns are addressed by position, so raw names holding dots or repeated
    names are safe; ``names`` (default: the current names) become the output
    names.
    """
    fields = df.schema.fields
    out_names = names if names is not None else [f.name for f in fields]
    positional = df.toDF(*[f"__c{i}" for i in range(len(fields))])
    return positional.select(*[canonical_column(f"__c{i}", f.dataType).alias(out_names[i]) for i, f in enumerate(fields)])


def exact_amount(text: Column | str) -> Column:
    """Canonical text as an amount with six decimals, halves rounded up; null where it is no finite number."""
    return F.nullif(text, F.lit("")).try_cast("decimal(38,6)")
