"""Expressions over the per-column measurement lists of a pen period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_sum(col: Column) -> Column:
    """Sum of a list of doubles; null members and a null list count as 0."""
    return F.coalesce(
        F.aggregate(col, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))),
        F.lit(0.0),
    )
