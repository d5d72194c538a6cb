"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["business", "checkin", "tip", "reviewer", "elite", "review", "friend"]


def duck(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = str(v).replace("T", " ")[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:030.10f}") for v in row)


def assert_same(spark_df, sql: str, source_dir: str, columns: list[str] | None = None,
                tol: float = 1e-9, allow_empty: bool = False) -> int:
    """Assert equal multisets of rows; numbers compare within ``tol``. Returns the row count."""
    got_pdf = spark_df.toPandas()
    want_pdf = duck(sql, source_dir)
    columns = columns or list(got_pdf.columns)
    assert list(want_pdf.columns)[: len(columns)] == columns or set(columns) <= set(want_pdf.columns), (
        f"SQL columns {list(want_pdf.columns)} vs {columns}")
    got = sorted(rows_of(got_pdf, columns), key=_key)
    want = sorted(rows_of(want_pdf, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs SQL {len(want)}"
    if not allow_empty:
        assert got, "both results are empty"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, (c, g, w)
                if a is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)
