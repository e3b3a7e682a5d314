"""Vector expressions on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_squares(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def dot_shorter(u: Column, v: Column) -> Column:
    """Dot product over the shorter array's length (extra elements are ignored)."""
    return F.aggregate(F.zip_with(u, v, lambda x, y: F.coalesce(x * y, F.lit(0.0))),
                       F.lit(0.0), lambda acc, x: acc + x)


def cosine(u: Column, v: Column) -> Column:
    """dot / (|u| |v|), with each norm over its whole array; 0 when a norm is 0.

    Null when either array is null; NaN elements make the result NaN.
    """
    nu = F.sqrt(sum_squares(u))
    nv = F.sqrt(sum_squares(v))
    return (F.when(u.isNull() | v.isNull(), F.lit(None).cast("double"))
            .when((nu == 0) | (nv == 0), F.lit(0.0))
            .otherwise(dot_shorter(u, v) / (nu * nv)))
