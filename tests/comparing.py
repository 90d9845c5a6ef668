"""Reading the test tables and comparing results with expected rows."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["adverts", "recommendation_requests", "valuation_requests", "dashboard_filters"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(scale: str = "sf0.01"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir(scale), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if type(v) is dt.date:      # DuckDB hands dates to pandas as timestamps at midnight
        return pd.Timestamp(v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame):
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else x)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-6, abs_=1e-6):
    """Order-insensitive comparison of a Spark result with expected rows."""
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got = sorted(rows_of(got_pdf), key=_sort_key)
    exp = sorted(rows_of(expected), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
