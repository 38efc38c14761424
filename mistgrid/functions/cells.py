"""Cells, probabilities and their text form, as Spark column expressions.

A cell is ``ARRAY<STRUCT<lo:INT, hi:INT>>``, one interval per axis. Spark
orders such arrays axis by axis, ``lo`` then ``hi``, which is the order the
operators sort cells in. Probabilities are ``DECIMAL(12,9)`` so that sums
and distance thresholds are exact; masses are ``DECIMAL(22,9)`` and
distances ``DECIMAL(24,9)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_TYPE = T.ArrayType(T.StructType([
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
]))
PROB_TYPE = T.DecimalType(12, 9)
MASS_TYPE = T.DecimalType(22, 9)
DIST_TYPE = T.DecimalType(24, 9)

# Internal exact arithmetic: probabilities, masses, distances and eps as
# 64-bit counts of 1e-9 (nano-units). Sums of DECIMAL(12,9) widen beyond
# 18 digits, where Spark leaves fast 64-bit decimals for BigDecimal objects;
# nano-unit longs stay exact and inside generated code.
UNITS = 10 ** 9


def to_prob(value: Column) -> Column:
    """A double or string probability as DECIMAL(12,9), rounded half-even.

    Doubles convert through their shortest decimal form, so 0.12 becomes
    exactly 0.120000000.
    """
    wide = value.cast(T.DecimalType(38, 18))
    return F.bround(wide, 9).cast(PROB_TYPE)


def to_units(value: Column) -> Column:
    """An exact decimal with at most nine places as a count of nano-units."""
    return (value * F.lit(UNITS)).cast("long")


def from_units(units: Column, data_type: T.DecimalType = DIST_TYPE) -> Column:
    """Nano-units back to an exact decimal."""
    return (units.cast(T.DecimalType(20, 0)) / F.lit(UNITS)).cast(data_type)


def cells_valid_order(cell: Column, strict: bool = True) -> Column:
    """True when every interval has non-null bounds with lo < hi (or <=)."""
    if strict:
        bad = F.exists(cell, lambda x: x.isNull() | x.lo.isNull() | x.hi.isNull() | (x.lo >= x.hi))
    else:
        bad = F.exists(cell, lambda x: x.isNull() | x.lo.isNull() | x.hi.isNull() | (x.lo > x.hi))
    return ~bad


def format_cell(cell: Column) -> Column:
    """``lo-hi`` per axis, comma separated, e.g. ``3-4,7-8``."""
    return F.array_join(F.transform(cell, lambda x: F.concat(x.lo.cast("string"), F.lit("-"),
                                                             x.hi.cast("string"))), ",")


def read_cell(text: Column) -> Column:
    """The cell that :func:`format_cell` wrote as ``text``."""
    def interval(axis: Column) -> Column:
        bounds = F.split(axis, r"(?<=\d)-")
        return F.struct(bounds[0].cast("int").alias("lo"), bounds[1].cast("int").alias("hi"))

    return F.transform(F.split(text, ","), interval)


def format_prob(prob: Column) -> Column:
    """The shortest text that reads back to the same probability.

    At least one digit follows the point (``0.0``, ``0.12``, ``1.0``); values
    below 0.001 use mantissa ``E`` exponent (``1.0E-4``), as Java prints
    doubles. Works on the exact DECIMAL(12,9) value, never on a double.
    """
    units = (prob.cast(PROB_TYPE) * F.lit(10 ** 9)).cast("long")
    negative = units < 0
    mag = F.abs(units)
    whole = (mag / F.lit(10 ** 9)).cast("long").cast("string")
    frac = F.regexp_replace(F.lpad((mag % F.lit(10 ** 9)).cast("string"), 9, "0"), "0+$", "")
    plain = F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    digits = mag.cast("string")
    tail = F.regexp_replace(F.substring(digits, 2, 64), "0+$", "")
    exponent = F.length(digits) - F.lit(10)
    scientific = F.concat(F.substring(digits, 1, 1), F.lit("."),
                          F.when(tail == "", F.lit("0")).otherwise(tail),
                          F.lit("E"), exponent.cast("string"))
    body = F.when((mag == 0) | (mag >= 10 ** 6), plain).otherwise(scientific)
    return F.when(prob.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body))


def format_line(point_id: Column, cell: Column, prob: Column) -> Column:
    """One dataset line: ``id,lo-hi,...,lo-hi,prob``."""
    return F.concat_ws(",", point_id.cast("string"), format_cell(cell), format_prob(prob))
