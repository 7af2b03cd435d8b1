"""Order-insensitive comparison of a Spark result with reference SQL run on
DuckDB over the same parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["order_lines", "inventory_lots", "suggestions", "order_pages", "inventory_pages",
          "sheet_rows", "sheet_mappings", "products", "order_defaults", "push_log",
          "label_texts", "sync_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, data_dir: str):
    columns = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    con = duck(data_dir)
    ref = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in ref.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    want = rows_of(ref.to_dict("records"), columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n ref   {w}"
