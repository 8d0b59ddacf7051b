"""Column expressions that take delivered text lines apart.

Delivered files have no quoting convention: a line is split at every ``;``, so a
quoted description holding a ``;`` shifts the later fields.  Numbers are read
after trimming spaces; anything that is not a plain decimal number (exponent form
allowed) is null, and so are NaN and infinities.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.schema import HEADER_FIRST_FIELD, TRADE_FIELDS

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# What a report can read as a trade value: a decimal number, NaN or an infinity.
VALUE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity)\z"
# A whole number with optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_cr(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def first_field(c: Column) -> Column:
    """Text before the first ``;``, or the whole line when it has none."""
    return F.substring_index(c, ";", 1)


def is_header(line: Column) -> Column:
    """True for a header line, wherever it occurs in a file."""
    return first_field(strip_cr(line)) == F.lit(HEADER_FIRST_FIELD)


def fields(line: Column) -> Column:
    """The line (carriage return removed) split at every ``;``, empty fields kept."""
    return F.split(strip_cr(line), ";", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; null past the end."""
    return F.get(parts, i)


def parse_int(c: Column) -> Column:
    """Whole number after trimming spaces; null when empty or not an int."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Finite decimal number after trimming spaces; null otherwise."""
    t = F.trim(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def typed_fields(parts: Column, strict: bool = False) -> list[Column]:
    """The ten trade fields of a split line as typed, named columns.

    Lenient (the default) turns anything unreadable into null.  Strict fails on a
    missing field or a trade value that is no number, in queries that read it; a
    value of NaN is null there too, and the other numbers are always read leniently.
    """
    out = []
    for i, (name, dtype) in enumerate(TRADE_FIELDS):
        raw = parts[i] if strict else field(parts, i)
        if dtype.typeName() in ("integer", "double"):
            if strict and name == "trade_usd":
                out.append(F.nanvl(F.trim(raw).cast(dtype), F.lit(None).cast(dtype)).alias(name))
            else:
                out.append((parse_int(raw) if name == "year" else parse_double(raw)).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def unreadable_value(parts: Column) -> Column:
    """True when the trade value is missing, empty or no number at all."""
    i = [name for name, _ in TRADE_FIELDS].index("trade_usd")
    return ~F.coalesce(F.trim(field(parts, i)).rlike(VALUE_PATTERN), F.lit(False))


def bad_number_field(parts: Column) -> Column:
    """True when a non-empty number field does not parse."""
    checks = []
    for i, (name, dtype) in enumerate(TRADE_FIELDS):
        if name == "year" or dtype.typeName() == "double":
            raw = field(parts, i)
            parsed = parse_int(raw) if name == "year" else parse_double(raw)
            checks.append((raw != F.lit("")) & parsed.isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))
