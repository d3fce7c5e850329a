"""Individual bird sheets: per-period live-weight columns to long weighings.

A bird sheet has one row per bird and one live-weight column per period:
``PV début`` for the placement weight and ``PV fin P<n>`` for the weight at
the end of period ``n``. Other columns identify the bird. The unpivot runs
row by row (no shuffle), so it scales with the sheet and keeps whatever
partitioning the sheet already has.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Live-weight headers of a bird sheet: placement weight, then end of period n.
PLACEMENT_HEADER = "PV début"
PERIOD_HEADER = re.compile(r"^PV fin P(\d+)$")


def weight_columns(columns: list[str]) -> dict[str, int]:
    """Live-weight columns of a sheet mapped to their period (0 = placement)."""
    found = {}
    for name in columns:
        if name.strip() == PLACEMENT_HEADER:
            found[name] = 0
        else:
            m = PERIOD_HEADER.match(name.strip())
            if m:
                found[name] = int(m.group(1))
    return found


def weighings_long(sheet: DataFrame, id_columns: list[str]) -> DataFrame:
    """One row per bird and weighing, with ``period`` and ``weight``.

    Cells left blank (a bird that died, or was not weighed) and text that is
    not a number yield no row.
    Columns that are neither identifiers nor live weights are dropped.
    """
    periods = weight_columns(sheet.columns)
    if not periods:
        raise ValueError("sheet has no live-weight columns")
    # Each weight comes with the number of its period, so no row has to look its header up.
    cells = [x for c, p in periods.items() for x in (F.lit(p), F.col(f"`{c}`").try_cast("double"))]
    long = sheet.select(*[F.col(f"`{c}`") for c in id_columns],
                        F.stack(F.lit(len(periods)), *cells).alias("period", "weight"))
    return long.where(F.col("weight").isNotNull())
