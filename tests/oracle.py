"""Compare a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("observations", "weather_responses", "places", "wh_country", "wh_city",
          "wh_condition", "wh_temperature", "reply_archive", "reply_stage", "history_lines")


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return ("3list", tuple(v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        text = v.isoformat(sep=" ")
        return ("4val", text[:-9] if text.endswith(" 00:00:00") else text)
    if isinstance(v, dt.date):
        return ("4val", v.isoformat())
    return ("4val", str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None) if len(df) else df
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for v in rec:
            if isinstance(v, float) and math.isnan(v):
                row.append(float("nan"))
            else:
                row.append(v)
        out.append(tuple(_norm(v) for v in row))
    return sorted(out, key=lambda r: tuple((x[0], str(x[1:])) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    whole = [c for c, t in spark_df.dtypes if t in ("int", "bigint") and got[c].isna().any()]
    got = got.astype(dict.fromkeys(whole, "Int64"))  # pandas reads whole numbers with gaps as floats
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = _rows(got), _rows(duck_df)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x[0] == "2num" and y[0] == "2num" and rel > 0:
                assert math.isclose(float(x[1]), float(y[1]), rel_tol=rel, abs_tol=1e-12), (ra, rb)
            else:
                assert x == y, (ra, rb)
