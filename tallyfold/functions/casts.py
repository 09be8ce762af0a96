"""Column expressions that type feed text: integers, ISO dates and export timestamps.

Feed values arrive as text and can be padded, written as floats, carry thousands separators or be
junk. Every rule here is a plain Catalyst expression, so it runs inside whole-stage codegen, never
depends on the session's ANSI setting and never calls Python per row.

Two modes exist for each cast: lenient (a value that does not convert becomes NULL) and strict (such
a value fails the job, naming the column and the value). NULL and the empty string are "absent" and
give NULL in both modes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction or a bare fraction, and an
# optional exponent. Anything else (separators, 'NaN', units, '<10') is not a number.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# YYYY-MM-DD alone or followed by 'T' and a time of day.
ISO_DATE_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?\z"
)

# 'YYYY-MM-DD HH:MM:SS[.ffffff]' with an optional UTC offset, as the clean exports write it.
EXPORT_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?"
    r"([+-][0-9]{2}:?[0-9]{2}|Z)?$"
)

# Characters stripped from both ends of a number before it is parsed.
WHITE_SPACE = " \t\n\r\x0b\x0c"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absent(c: Column | str) -> Column:
    """True where a text value is NULL or the empty string (a landed CSV cannot tell them apart)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def int_lenient(c: Column | str) -> Column:
    """Text to a 32-bit integer: trimmed decimal text, truncated toward zero, else NULL.

    '12', ' 12 ', '12.0' and '12.7' give 12, '-12.7' gives -12 and '1e3' gives 1000; text outside
    the signed 32-bit range, '1,234', '12d', 'NaN', 'NA' and '' give NULL.
    """
    text = F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    # The digits before the point are read as they are: a double would round long fractions up.
    whole = F.regexp_extract(text, "^[+-]?[0-9]*", 0)
    plain = F.when(whole.rlike("[0-9]"), whole.try_cast("int")).otherwise(F.lit(0))
    number = F.when(text.rlike("[eE]"), _shifted(text)).otherwise(plain)
    # Most values are digits alone, so those are told apart first.
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int")).when(text.rlike(DECIMAL_NUMBER), number)


def _shifted(text: Column) -> Column:
    """A number with an exponent as an integer, by moving its point: digits are cut off, never rounded."""
    before = F.regexp_extract(text, "^[+-]?([0-9]*)", 1)
    digits = F.concat(before, F.regexp_extract(text, "[.]([0-9]*)", 1))
    exponent = F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1)
    far = F.when(exponent.startswith("-"), -(10**9)).otherwise(10**9)  # further than any number of digits
    leading = F.length(F.regexp_extract(digits, "^0*", 0))
    size = F.length(before) - leading + F.coalesce(exponent.try_cast("int"), far).cast("long")  # digits before the point
    significant = F.substr(digits, leading + 1)
    kept = F.rpad(F.substr(significant, F.lit(1), size.cast("int")), size.cast("int"), F.lit("0"))
    value = F.concat(F.when(text.startswith("-"), "-").otherwise(""), kept).try_cast("int")
    return F.when((significant == "") | (size <= 0), F.lit(0)).when(size <= 10, value)


def date_lenient(c: Column | str) -> Column:
    """Text to a date: a valid YYYY-MM-DD, alone or followed by 'T' and a time; else NULL."""
    text = _col(c).cast("string")
    return F.when(
        text.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def timestamp_lenient(c: Column | str) -> Column:
    """Export text such as '2025-08-21 16:27:15.890233+00:00' to that UTC wall-clock instant.

    The result is a zone-less timestamp holding UTC time, the type of the stored audit columns.
    A value that does not match the export layout gives NULL.
    """
    text = F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    wall = F.regexp_extract(text, r"^([0-9-]{10})[ T]([0-9:]{8}([.][0-9]+)?)", 0)
    wall = F.regexp_replace(wall, "T", " ").try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, r"([+-])([0-9]{2}):?([0-9]{2})$", 0)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        offset == "", F.lit(0)
    ).otherwise(
        sign
        * (
            F.regexp_extract(offset, r"([0-9]{2}):?([0-9]{2})", 1).cast("int") * 60
            + F.regexp_extract(offset, r"([0-9]{2}):?([0-9]{2})", 2).cast("int")
        )
    )
    utc_wall = wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    return F.when(text.rlike(EXPORT_TIMESTAMP_TEXT), utc_wall)


def fail_unless_converted(raw: Column | str, typed: Column, label: str) -> Column:
    """Return ``typed``, but fail the query where present ``raw`` text converted to NULL."""
    raw = _col(raw)
    message = F.concat(
        F.lit(f"cannot convert value of column '{label}': '"), raw.cast("string"), F.lit("'")
    )
    return F.when(~is_absent(raw) & typed.isNull(), F.raise_error(message)).otherwise(typed)


def int_strict(c: Column | str, label: str | None = None) -> Column:
    """Like :func:`int_lenient`, but a present value that does not convert fails the query."""
    name = label or (c if isinstance(c, str) else "value")
    return fail_unless_converted(c, int_lenient(c), name)


def date_strict(c: Column | str, label: str | None = None) -> Column:
    """Like :func:`date_lenient`, but a present value that does not convert fails the query."""
    name = label or (c if isinstance(c, str) else "value")
    return fail_unless_converted(c, date_lenient(c), name)


def typed(c: Column | str, kind: str, strict: bool = False, label: str | None = None) -> Column:
    """Cast text to ``kind`` ('int', 'date', 'timestamp' or 'string') in the chosen mode."""
    if kind == "int":
        return int_strict(c, label) if strict else int_lenient(c)
    if kind == "date":
        return date_strict(c, label) if strict else date_lenient(c)
    if kind == "timestamp":
        value = timestamp_lenient(c)
        return fail_unless_converted(c, value, label or str(c)) if strict else value
    return _col(c).cast("string")
