"""Compare a Spark result with plain SQL over the same raw tables (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["card_catalog", "price_pulls", "model_runs", "chronos_predictions",
              "gru_predictions", "card_metrics"]


def data_dir(sf: str) -> str:
    """Folder of one data size below ``TEST_DATA_DIR`` (sf0.001, sf0.01, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def run_sql(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                rel: float = 1e-9) -> None:
    """Same columns (by name), same multiset of rows, floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a_rows, e_rows = _rows(actual, cols), _rows(expected, cols)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    order = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0)
                     for x in (r[i] for i in order))
    a_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r}\nrow {ra}\nvs  {re_}"


def compare_with_sql(spark_df, sql: str, base_dir: str, key: list[str] | None,
                     rel: float = 1e-9) -> int:
    actual = spark_df.toPandas()
    expected = run_sql(sql, base_dir)
    assert_same(actual, expected, key, rel)
    return len(actual)
