"""Strict number conversion for positional text fields.

``try_cast`` gives null instead of an error, accepts surrounding white space
(carriage returns included) and rejects decimals in integer fields and values
out of range, which is exactly the validation the parsers need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_number(field: Column, dtype: T.DataType) -> Column:
    """Converts text to ``dtype``; null when it is not a number of that type."""
    if isinstance(dtype, T.StringType):
        return field
    return field.try_cast(dtype)


# Type code per position for the validity check.
_TYPE_CODES = {"int": "i", "bigint": "l", "double": "d"}


def fields_convert(fields: Column, types: Sequence[T.DataType]) -> Column:
    """True when each field of the array converts to the type at its position.

    Positions typed as strings always pass.  The check is one expression
    (``zip_with`` over the fields and a type code per position, then
    ``forall``): a filter on it stays small after the optimizer pushes it
    below the projections, where a chain of per-field null checks would be
    copied once per field.
    """
    codes = F.array(*[F.lit(_TYPE_CODES.get(t.simpleString(), "s")) for t in types])

    def converts(v: Column, code: Column) -> Column:
        return (F.when(code == "i", v.try_cast("int").isNotNull())
                .when(code == "l", v.try_cast("long").isNotNull())
                .when(code == "d", v.try_cast("double").isNotNull())
                .otherwise(F.lit(True)))

    # The cast also takes Java's spellings: 1d, 5f, 0x1p3, NaN, Infinity.
    doubles = F.concat_ws(" ", *[F.get(fields, F.lit(i)) for i, t in enumerate(types) if isinstance(t, T.DoubleType)])
    checked = F.zip_with(F.slice(fields, 1, len(types)), codes, converts)
    return ~doubles.rlike("[dDfFnNxX]") & F.forall(checked, lambda ok: ok)


def sum_as_long(col) -> Column:
    """Sum as a 64-bit integer, nulls counted as 0 (0 for an all-null group)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.coalesce(c.cast("long"), F.lit(0).cast("long"))).cast("long")
