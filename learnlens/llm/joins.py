"""Join helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that are sent to every task at most (some tens of MB); larger sides are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Mark a side for broadcasting if it is counted to be small.

    ``narrow`` holds a few numbers a row and is already materialised, so that
    counting it is cheap.
    """
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    The optimizer may copy the expression of an ordinary column into each place
    that reads it, also into functions over array elements, which then repeat it for every
    element. It doesn't do so across a generator, here one of a single row.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
