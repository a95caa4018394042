"""Comparison helpers for Spark results against pandas or DuckDB results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Equal row sets by ``key``; floats equal within tolerance, nulls equal nulls."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = got.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(map(_norm, g[col].tolist()), map(_norm, e[col].tolist()))):
            if a is None or b is None:
                assert a is None and b is None, (col, i, a, b, g.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (col, i, a, b, g.iloc[i].to_dict())
            else:
                assert a == b, (col, i, a, b)
