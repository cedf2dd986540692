"""Multiset comparison of result frames with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    return v


def rows_of(records, columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def same_rows(spark_df, duck_rel, digits: int = 6) -> tuple[bool, str]:
    cols = spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.collect()], cols, digits)
    names = [d[0] for d in duck_rel.description]
    right_raw = [dict(zip(names, r)) for r in duck_rel.fetchall()]
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"oracle lacks columns {missing}"
    right = rows_of(right_raw, cols, digits)
    if left == right:
        return True, ""
    extra_l = [r for r in left if r not in right][:3]
    extra_r = [r for r in right if r not in left][:3]
    return False, f"spark {len(left)} rows vs oracle {len(right)}; spark-only {extra_l}; oracle-only {extra_r}"
