"""Validation and reading of the zero-padded numbers in package sections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightmart.functions.text import WHITESPACE_CLASS, strip_whitespace

_WS = "[" + WHITESPACE_CLASS + "]*"
_DECIMAL_SHAPE = "^" + _WS + r"[+-]?[0-9]+\.?[0-9]*" + _WS + r"\z"
_INTEGER_SHAPE = "^" + _WS + r"[+-]?[0-9]+" + _WS + r"\z"

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Capacity of one batch in grams (280 tonnes); loads are basis points of it.
CAPACITY_GRAMS = 280_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bad_decimal(value: Column | str) -> Column:
    """True when the value is non-empty and not a decimal number (optional sign,
    digits, optional fraction; surrounding blanks allowed).  NULL/'' is fine."""
    v = _col(value)
    return F.coalesce((v != "") & ~v.rlike(_DECIMAL_SHAPE), F.lit(False))


def is_bad_int32(value: Column | str) -> Column:
    """True when the value is non-empty and not an integer within 32-bit range."""
    v = _col(value)
    in_range = strip_whitespace(v).try_cast("decimal(38,0)").between(INT32_MIN, INT32_MAX)
    well_formed = v.rlike(_INTEGER_SHAPE) & F.coalesce(in_range, F.lit(False))
    return F.coalesce((v != "") & ~well_formed, F.lit(False))


def read_weight_kg(value: Column | str) -> Column:
    """The section's weight field in kilograms: the number divided by 1000
    (``00077700`` gives 77.7); 0.0 when missing or empty."""
    v = _col(value)
    return F.when(F.coalesce(v, F.lit("")) == "", F.lit(0.0)).otherwise(
        strip_whitespace(v).try_cast("double") / F.lit(1000.0)
    )


def read_count(value: Column | str) -> Column:
    """A zero-padded integer as bigint; 0 when missing or empty."""
    v = _col(value)
    return F.when(F.coalesce(v, F.lit("")) == "", F.lit(0).cast("bigint")).otherwise(
        strip_whitespace(v).try_cast("bigint")
    )


def grams(weight_kg: Column | str) -> Column:
    """Whole grams of a weight in kilograms."""
    return F.round(_col(weight_kg) * F.lit(1000.0)).cast("bigint")


def load_bp_from_grams(grams_col: Column | str, capacity_grams: int = CAPACITY_GRAMS) -> Column:
    """Load in basis points of capacity, truncated: grams x 10000 / capacity."""
    scaled = _col(grams_col).cast("decimal(38,0)") * F.lit(10000)
    return (scaled / F.lit(capacity_grams)).cast("bigint")
