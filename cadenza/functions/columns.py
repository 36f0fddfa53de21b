"""Scalar and aggregate column expressions.

Everything here compiles to Catalyst expressions, so it stays inside
whole-stage code generation; nothing runs in Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_length(c: Column | str = "artist_name") -> Column:
    """Length of a string in UTF-8 bytes, as a double ('Café' is 5); null stays null."""
    return F.octet_length(_col(c)).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over the rows where both values are non-null, as an aggregate.

    Null when fewer than two such rows exist or either column is constant over
    them (where Spark's ``corr`` would divide by zero); NaN when a value is NaN.
    Rounding is clamped into [-1, 1].
    """
    xc, yc = _col(x), _col(y)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    # least/greatest skip nulls and order NaN last, so both cases pass through untouched.
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(r.isNull() | F.isnan(r), r).otherwise(clamped)


def format_line(cols: Sequence[Column | str], sep: str = ",") -> Column:
    """Join the values as text with ``sep``; a null becomes an empty field.

    Doubles use Spark's shortest round-trip text, so every number reads back as
    the same value ('NaN' for NaN).  ``concat_ws`` alone would skip nulls and
    shift later fields, hence the ``coalesce``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def spelling_key(c: Column | str) -> Column:
    """What spellings of one name share: Unicode lower case, no white space at the ends, single spaces inside."""
    return F.btrim(F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " "))
