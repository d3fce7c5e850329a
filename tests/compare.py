"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["pens", "pen_periods", "deaths", "weighings", "pen_weights", "protocol_cells", "registry",
          "set_params", "entry_cells", "code_list"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> str:
    """Order rows on a coarse rendering, so float noise cannot reorder them."""
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> bool:
    """Row lists equal up to float rounding of sums taken in another order."""
    if len(got) != len(expected):
        return False
    for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    idx = [got.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
