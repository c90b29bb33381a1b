"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _sort_key(row):
    return tuple((v is None, f"{v:.5g}" if isinstance(v, float) else str(v)) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 12, ordered: bool = False):
    """Rows of a Spark DataFrame equal those of a pandas frame, as a multiset (or in order).

    Floats compare with a relative tolerance of 1e-7, since sums may run in another order.
    """
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got, want = rows(got_pdf, digits), rows(expected, digits)
    assert len(got) == len(want), f"got {len(got)} rows, want {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad and not ordered:
        gc, wc = Counter(got), Counter(want)
        missing = list((wc - gc).elements())
        extra = list((gc - wc).elements())
        bad = [(g, w) for g, w in zip(sorted(extra, key=_sort_key), sorted(missing, key=_sort_key)) if not _close(g, w)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
