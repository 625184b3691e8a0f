"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["event_pages", "team_pages", "match_pages", "ranking_pages",
          "stored_events", "stored_teams", "stored_matches", "stored_rankings"]


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(sf_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v + 0.0, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, (list, dict)) and pd.isna(x))) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows(pdf, list(pdf.columns))


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.execute(sql).df()
    pdf.columns = [c.lower() for c in pdf.columns]
    return rows(pdf, columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark rows {len(a)}, sql rows {len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
