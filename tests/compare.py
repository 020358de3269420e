"""Helpers comparing a Spark result with DuckDB SQL or another frame."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

RUN_TIME_COLUMNS = ("batch_timestamp", "detected_at", "reported_at")


def duck(sql: str, folder: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _flatten(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in pdf.columns:
        col = pdf[c]
        sample = next((v for v in col if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
        if sample is not None and (isinstance(sample, dict) or hasattr(sample, "asDict")):
            for f in ("start", "end"):
                out[f"{c}_{f}"] = [None if v is None else (v[f] if isinstance(v, dict) else v[f]) for v in col]
        else:
            out[c] = col
    res = pd.DataFrame(out)
    for c in res.columns:
        s = res[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            res[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(hasattr(v, "tzinfo") for v in s if v is not None):
            res[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return res


def normalize(pdf: pd.DataFrame, ignore=RUN_TIME_COLUMNS) -> pd.DataFrame:
    pdf = _flatten(pdf.drop(columns=[c for c in ignore if c in pdf.columns]))
    pdf = pdf[sorted(pdf.columns)]
    keyed = pdf.astype(object).where(pdf.notna(), None)
    order = sorted(range(len(pdf)), key=lambda i: tuple(_sort_key(v) for v in keyed.iloc[i]))
    return pdf.iloc[order].reset_index(drop=True)


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    return (2, str(v) if not isinstance(v, (int, float, np.number)) else f"{float(v):+030.10f}")


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ignore=RUN_TIME_COLUMNS,
                        rel: float = 1e-9):
    a = normalize(actual, ignore)
    e = normalize(expected, ignore)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for c in a.columns:
        x, y = a[c].tolist(), e[c].tolist()
        for i, (u, v) in enumerate(zip(x, y)):
            if (_is_null(u) or _is_nan(u)) and (_is_null(v) or _is_nan(v)) and (_is_null(u) or _is_null(v)):
                continue
            if isinstance(u, float) or isinstance(v, float):
                if isinstance(u, float) and isinstance(v, float) and math.isnan(u) and math.isnan(v):
                    continue
                assert not _is_null(u) and not _is_null(v), (c, i, u, v)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6), (c, i, u, v)
            else:
                assert u == v, (c, i, u, v)


def _is_null(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA


#: Stands for NaN, as pandas can't tell it from NULL.
NAN_MARK = 1e300


def assert_matches_sql(spark_df, sql: str, folder: str, tables: list[str], **kw):
    """Compare with SQL over the tables; NULL and NaN are different results."""
    floats = [name for name, kind in spark_df.dtypes if kind in ("double", "float")]
    marked = spark_df.withColumns({c: F.when(F.isnan(c), NAN_MARK).otherwise(F.col(c)) for c in floats})
    if floats:
        replaced = ", ".join(f'CASE WHEN isnan("{c}") THEN {NAN_MARK} ELSE "{c}" END AS "{c}"' for c in floats)
        sql = f"SELECT * REPLACE ({replaced}) FROM ({sql.strip().rstrip(';')})"
    assert_frames_match(marked.toPandas(), duck(sql, folder, tables), **kw)


def _is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)
