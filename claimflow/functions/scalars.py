"""Scalar cell and header functions, built only from Spark built-ins.

Everything here returns a Column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from keys, labels and the branch cell: space, LF, tab and CR.
# Ideographic space (U+3000) and no-break space (U+00A0) are deliberately kept.
STRIPPED_CHARS = " \n\t\r"

# Day 0 of each workbook date system: 1900 system (datemode 0), 1904 system (datemode 1).
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"
# Valid day serials per date system: [low, high).
SERIAL_RANGE_1900 = (61, 2958466)
SERIAL_RANGE_1904 = (1, 2957004)

# Mail Date headers are accepted only in this exact layout, with the zone literally +0800:
# 'Mon, 1 Jan 2018 09:30:00 +0800'.
MAIL_DATE_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{1,2}) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{4}) "
    r"([0-9]{2}):([0-9]{2}):([0-9]{2}) \+0800$"
)
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A plain decimal amount written as text, once trimmed: digits, one optional point, a sign.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove every space, LF, tab and CR, interior ones included."""
    return F.translate(_col(c), STRIPPED_CHARS, "")


def shortest_decimal_text(num) -> Column:
    """A double as its shortest decimal text, without exponent and without '.0'.

    12345678.0 -> '12345678', 1.5 -> '1.5', 1.5e-21 -> '0.0000000000000000000015'. Where the shortest
    form has an exponent, its digits are written out with the zeros that the exponent stands for.
    """
    n = _col(num)
    shortest = n.cast("string")  # shortest round-trip digits, such as -1.5E-21
    digits = F.translate(F.substring_index(shortest, "E", 1), "-.", "")
    digits = F.when(F.regexp_replace(shortest, "E.*", "").endswith(".0"), F.left(digits, F.length(digits) - 1)).otherwise(digits)
    exponent = F.substring_index(shortest, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.when(
        exponent + 1 >= F.length(digits), F.rpad(digits, exponent + 1, "0")
    ).otherwise(F.concat(F.left(digits, exponent + 1), F.lit("."), F.substring(digits, exponent + 2, F.length(digits))))
    written = F.concat(F.when(n < 0, F.lit("-")).otherwise(F.lit("")), F.when(exponent < 0, small).otherwise(large))
    return (
        F.when(n.isNull() | F.isnan(n), F.lit(None).cast("string"))
        .when(((n % F.lit(1.0)) == 0) & (F.abs(n) < F.lit(1e15)), n.cast("long").cast("string"))
        .when(~shortest.contains("E"), shortest)
        .otherwise(written)
    )


def serial_is_valid(num, datemode) -> Column:
    """True when ``num`` is a convertible day serial; an unknown date system never is."""
    n, m = _col(num), _col(datemode)
    lo0, hi0 = SERIAL_RANGE_1900
    lo1, hi1 = SERIAL_RANGE_1904
    in_range = F.when(m == 0, (n >= lo0) & (n < hi0)).when(m == 1, (n >= lo1) & (n < hi1))
    return F.coalesce(in_range & ~F.isnan(n), F.lit(False))


def serial_to_timestamp(num, datemode) -> Column:
    """Excel day serial to a naive timestamp; NULL when out of range for the date system.

    Seconds are the fraction of the day times 86400, rounded half to even, and 86400
    carries into the next day.
    """
    n, m = _col(num), _col(datemode)
    days = F.floor(n)
    secs = F.bround((n - days) * F.lit(86400.0), 0).cast("long")
    total = days.cast("long") * F.lit(86400) + secs
    epoch = F.when(m == 1, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")
    return F.when(serial_is_valid(n, m), F.timestamp_add("SECOND", total, epoch))


def mail_time_parse(date_raw) -> Column:
    """Parse a Date header of the exact form 'Mon, 1 Jan 2018 09:30:00 +0800'.

    Returns the wall-clock time as TIMESTAMP_NTZ with no zone shift; NULL for any other
    layout, zone or trailing comment, and for impossible dates.
    """
    d = _col(date_raw)

    def part(i: int) -> Column:
        return F.regexp_extract(d, MAIL_DATE_PATTERN, i).cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(d, MAIL_DATE_PATTERN, 3))
    ts = F.try_make_timestamp_ntz(part(4), month.cast("int"), part(2), part(5), part(6), part(7))
    return F.when(d.rlike(MAIL_DATE_PATTERN), ts)


def mail_time_format(ts) -> Column:
    """Format a mail time back into the header layout used in error text."""
    return F.concat(F.date_format(_col(ts), "EEE, d MMM yyyy HH:mm:ss"), F.lit(" +0800"))


def cell_coerce(cell, role: str, datemode=None) -> Column:
    """Typed value of one cell for a column role; NULL where the value is blank or bad.

    Whether a present value is acceptable is decided from the typed value and the cell kind
    by the row typing (:func:`claimflow.operators.rows.typed_select`).
    """
    c = _col(cell)
    kind, num, text = c["kind"], c["num"], c["text"]
    if role == "text":
        return F.when(kind == "text", F.nullif(text, F.lit(""))).when(kind == "number", shortest_decimal_text(num))
    if role == "key":
        return F.when(kind == "text", F.nullif(strip_whitespace(text), F.lit("")))
    if role in ("date", "required_date"):
        return F.when(kind == "number", serial_to_timestamp(num, datemode)).cast("timestamp_ntz")
    if role == "amount":
        return _amount(kind, num, F.regexp_replace(text, r"^\s+|\s+$", ""))
    raise ValueError(f"unknown column role {role!r}")


def _amount(kind: Column, num: Column, trimmed: Column) -> Column:
    return (
        F.when((kind == "number") & ~F.isnan(num), num.try_cast("decimal(18,2)"))
        .when((kind == "text") & trimmed.rlike(PLAIN_DECIMAL_PATTERN), trimmed.try_cast("decimal(18,2)"))
        .cast("decimal(18,2)")
    )
